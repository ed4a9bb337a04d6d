"""Simple-8b words and files of token ids, read back and compared."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rivulet.llm.simple8b import BLOCK, pack, unpack
from rivulet.llm.token_files import PieceEncoder, read_token_files, write_token_files
from rivulet.session import new_run_dir

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made up to hold special tokens, odd white space, combining marks and long words.
TEXTS = ["", None, " ", "The cat's hat, 2024!", "<|endoftext|>a<|startoftext|> <|endoftext|", "é ́x y z",
         "a\tb\nc\x0bd\x0ce\rf\x1cg\x85h", "ΟΔΟΣ İstanbul ǅ ﬁ 漢字 🙂", "x" * 5000, "don't  can't " * 3000, "0" * 300 + " 1",
         "e.'s we'll.'re h\u0331. İ; x='s <|startoftext|>. a<b>c|d '''s *a* ☺. ​."]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=200), max_size=6),
       st.integers(0, 2 * BLOCK))
def test_packed_numbers_read_back(lists, zeros):
    lists = [*lists, [0] * zeros]
    numbers = np.array([x for part in lists for x in part], np.uint64)
    words, blocks = pack(numbers, np.array([len(part) for part in lists]))
    assert unpack(words).tolist() == numbers.tolist()
    assert blocks.sum() == len(words) and len(blocks) == sum(-(-len(part) // BLOCK) for part in lists)


def test_any_block_reads_alone():
    numbers = np.random.default_rng(1).integers(0, 49_000, 3 * BLOCK).astype(np.uint64)
    words, blocks = pack(numbers, np.array([len(numbers)]))
    ends = np.cumsum(blocks)
    assert unpack(words[ends[0]:ends[1]]).tolist() == numbers[BLOCK:2 * BLOCK].tolist()
    assert len(words) * 8 < 3 * len(numbers)


def test_forgotten_pieces_are_encoded_again():
    tokenizer = Tokenizer.from_file(PATH)
    encoder = PieceEncoder(tokenizer, remembered=2)
    for text in ["one two three", "three two one", "", "one four"]:
        ids, lengths = encoder.encode(pa.array([text, text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids * 2 and lengths.tolist() == [len(ids) // 2] * 2


def _write(spark, rows, **options):
    folder = new_run_dir(spark, "test_token_files")
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, start int").repartition(3)
    write_token_files(docs, PATH, folder, **options)
    return folder


@pytest.mark.parametrize("files", [None, 1, 9])
def test_files_hold_the_ids_of_whole_texts(spark, files):
    rows = [(i * 7 % 50 - 3, text, "extra", 1) for i, text in enumerate(TEXTS * 2)]
    folder = _write(spark, rows, end_id=2, files=files)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(PATH)
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for _, text, _, _ in sorted(rows, key=lambda r: r[0])]
    assert [r["id"] for r in found] == sorted(r[0] for r in rows)
    assert [r["tokens"] for r in found] == expected
    sizes = np.array(list(map(len, expected)))
    assert [r["n_tokens"] for r in found] == sizes.tolist() and [r["start"] for r in found] == (np.cumsum(sizes) - sizes).tolist()
    assert [r["ids_crc32"] for r in found] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected]


def test_shared_and_missing_ids_stay_apart(spark):
    folder = _write(spark, [(1, "one", "", 0), (1, "two two", "", 0), (None, "none", "", 0), (1, "one", "", 0)])
    found = sorted(read_token_files(spark, folder, with_tokens=False).collect(), key=lambda r: r["start"])
    assert [r["id"] for r in found] == [None, 1, 1, 1] and sorted(r["n_tokens"] for r in found) == [1, 1, 1, 2]


def test_no_documents(spark):
    assert read_token_files(spark, _write(spark, [])).count() == 0
    assert [r["n_tokens"] for r in read_token_files(spark, _write(spark, [(5, "", "", 0)])).collect()] == [0]


def test_files_of_lost_tasks_are_not_read(spark):
    folder = _write(spark, [(1, "one", "", 0)])
    with open(os.path.join(folder, "files", "part-000000-lost.tokens"), "wb") as file:
        file.write(b"half written")
    assert read_token_files(spark, folder).count() == 1
