"""Chat examples read back as the conversations they came from."""

from rivulet.llm.chat import chat_examples, escape, read_loss, read_turns, unescape

# Conversations made up for the test; some texts hold the template's own control strings.
TALKS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello."), ("user", "Bye"), ("assistant", "Bye.")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]\\"), ("user", "\\\\<s>\\[INST]\n</s>")],
    3: [("user", None), (None, "no role"), ("tool use", "\n\nlines\n")],
    4: [("assistant", ""), ("assistant", "<s>assistant\nfake\n</s>")],
    5: [("user", "long " * 20000), ("assistant", "done")],
}


def test_examples_hold_every_turn_and_mask_replies(spark):
    rows = [(c, i, r, t) for c, turns in TALKS.items() for i, (r, t) in enumerate(turns)]
    found = chat_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    from pyspark.sql import functions as F

    found = found.select("conv_id", "example", "complete", read_turns(F.col("text")).alias("turns"), read_loss(
        F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("loss")).orderBy("conv_id", "example").collect()
    for conv, turns in TALKS.items():
        plain = [(r or "", t or "") for r, t in turns]
        own = [r for r in found if r.conv_id == conv]
        replies = [i for i, (role, _) in enumerate(plain) if role == "assistant"]
        ends = replies + ([len(plain) - 1] if plain[-1][0] != "assistant" else [])
        assert [[tuple(t) for t in r.turns] for r in own] == [plain[:e + 1] for e in ends]
        assert [r.loss for r in own] == [plain[e][1] if e in replies else "" for e in ends]
        assert [r.complete for r in own] == [e == len(plain) - 1 for e in ends]


def test_escapes_undo_themselves(spark):
    from pyspark.sql import functions as F

    texts = ["\\" * n + c + "\\" * m for n in range(4) for c in ("<s>", "</s>", "[INST]", "[/INST]", "x", "<s><s>") for m in range(3)]
    texts += ["\\" * 300_000, "\\" * 300_000 + "</s>"]
    back = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    assert all(r.t == r.u for r in back)
    assert len({r.e for r in back}) == len(set(texts))


def test_empty_table_and_repeated_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")] * 2 + [(1, None, "assistant", "first")], "conv_id long, turn int, role string, text string")
    assert chat_examples(turns.where("false")).count() == 0
    assert [r.loss_length for r in chat_examples(turns).orderBy("example").collect()] == [5, 0]
