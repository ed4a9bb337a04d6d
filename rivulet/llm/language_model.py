"""A hierarchical Pitman-Yor language model, trained on and scoring a corpus.

Every word has a context restaurant, which seats the words that follow it.
The context restaurants share a parent, whose customers are their tables; it
holds every word of the corpus and also keeps a place for words never seen.
Seating is sampled by Gibbs sweeps, and the table counts of the sweeps are
averaged into predictive probabilities.

Words are told apart by 64-bit hashes, and contexts are dealt into groups by
ranges of them, as many as the size of the corpus asks for.  One task seats the
contexts of a group for several sweeps while the parent's probabilities stand
still; then the groups and the parent exchange table counts.  A pair of words
that the whole corpus holds once has one table or none, as its own text tells,
so only pairs that occur again are kept.

To score the corpus, slices of it ask the groups for the chances of their pairs
and add them up by text when all answers are back.  What is sent for a text thus
does not grow with the number of groups.  The texts take turns, so that only a
part of the corpus is under way at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.arrow_text import split_words, text_slices
from rivulet.llm.labelled import held_out
from rivulet.session import new_run_dir

END = xxhash.xxh3_64_intdigest(b"") - 2**63  # no word is empty
DISCOUNT, STRENGTH = 0.5, 1.0
BURN_IN, SAMPLES = 10, 20
# Sweeps between two exchanges with the parent.
SWEEPS = 5
# Bytes of text per group of contexts, and pairs that wait in a task before they are added up.
GROUP_BYTES, WAITING = 16 << 20, 1 << 19
# Parts of the corpus that are scored one after the other, and bytes of rows that a task is handed at once.
TURNS, HANDED_BYTES = 4, 8 << 20

# Binary columns hold packed numbers, one array a row.
PAIRS = "group int, before binary, word binary, count binary, others binary"
# Contexts and words (terms) of a group, both sorted, with how often each was learnt.
KNOWN = ("context", "guests", "term", "seen")
# What sweeps use: how many terms lie in each range of words, the steps between their numbers there,
# and the repeated pairs as places in the contexts and terms.
SEATED = ("ranges", "steps", "alone", "lone", "mean", "at", "follows", "customers", "tables", "total")


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words, the index of each token's word, and of its text.
    Every text ends with an end token."""
    words, owners = split_words(texts)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(w) - 2**63 for w in distinct), np.int64, len(distinct))
    places = np.arange(len(words)) + owners
    tokens = np.full(len(words) + len(texts), len(hashes), np.int64)
    tokens[places] = coded.indices.to_numpy(zero_copy_only=False)
    of = np.repeat(np.arange(len(texts)), np.bincount(owners, minlength=len(texts)) + 1)
    return np.append(hashes, END), tokens, of


def _text_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct words; per token its pair, which is the place of the
    preceding word times the number of words plus its own place; and its text.
    An end comes before each text."""
    hashes, tokens, of = word_tokens(texts)
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    words = rank[tokens]
    before = np.concatenate([rank[-1:], words[:-1]])[:len(words)]
    before[np.flatnonzero(np.diff(of, prepend=-1))] = rank[-1]
    return hashes[order], before * len(hashes) + words, of


def _group_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    return ((hashes >> 32) + 2**31) * groups >> 32


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])


def _small(values: np.ndarray) -> np.ndarray:
    """The numbers in the smallest type that holds them (fractions in single
    precision)."""
    if values.dtype.kind == "f":
        return values.astype(np.float32)
    low, high = values.min(initial=0), values.max(initial=0)
    return values.astype(np.int64 if low < 0 else np.min_scalar_type(int(high)))


def _packed(values: np.ndarray) -> bytes:
    """The numbers in the smallest type that holds them, after its code."""
    values = _small(values)
    return values.dtype.char.encode() + values.tobytes()


def _exact(values: np.ndarray) -> bytes:
    """Fractions packed in double precision."""
    return b"d" + values.astype(np.float64).tobytes()


def _split(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Packed parts of ``values``, one from each start."""
    return pa.array([_packed(part) for part in np.split(values, starts[1:])][:len(starts)], pa.binary())


def _row(batch: pa.RecordBatch | pa.Table, name: str, row: int = 0) -> np.ndarray:
    packed = batch.column(name)[row].as_buffer()
    values = np.frombuffer(packed, np.dtype(packed[:1].to_pybytes().decode()), offset=1)
    return values.astype(np.float64 if values.dtype.kind == "f" else np.int64)


def _state_schema(names: tuple[str, ...]) -> str:
    return "group int, opened long, " + ", ".join(f"{name} binary" for name in names)


def _one_row(state: dict, names: tuple[str, ...]) -> pa.Table:
    opened = int(state["tables"].sum() + state["alone"].sum())
    return pa.table(
        [pa.array([state["group"]], pa.int32()), pa.array([opened]),
         *(pa.array([_packed(state[name])], pa.binary()) for name in names)], names=["group", "opened", *names])


def _grouped_pairs(hashes: np.ndarray, pairs: np.ndarray, count: np.ndarray, others: np.ndarray, groups: int) -> pa.RecordBatch:
    """Sorted distinct pairs as one row per group of contexts."""
    before, words = hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]
    group = _group_of(before, groups)
    at = _starts(group)
    return pa.RecordBatch.from_arrays(
        [pa.array(group[at], pa.int32()), *(_split(x, at) for x in (before, words, count, others))],
        names=["group", "before", "word", "count", "others"])


def count_pairs(docs: DataFrame, groups: int) -> DataFrame:
    """How often each word follows each other one in pieces of the corpus: in
    documents to learn from (``count``) and in ``others``.  ``docs`` holds
    ``learn`` (1 or 0) and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            hashes, pairs, of = _text_pairs(texts)
            learn = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            both = np.sort(pairs * 2 + learn[of])
            at = _starts(both >> 1)
            if len(at):
                count = np.add.reduceat(both & 1, at)
                yield _grouped_pairs(hashes, both[at] >> 1, count, np.diff(np.append(at, len(both))) - count, groups)

    return docs.select("learn", "text").mapInArrow(count, PAIRS)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """One array of all ``parts``, which are let go."""
    values = np.concatenate(parts)
    parts.clear()
    return values


def _add_up(before: list[np.ndarray], word: list[np.ndarray], count: list[np.ndarray], others: list[np.ndarray]) -> int:
    """Make all parts of the pairs one sorted part, with their counts added up,
    and return its length.  Columns are replaced one by one, so that few are
    held twice."""
    first, second = _joined(before), _joined(word)
    order = np.lexsort([second, first])
    first = first[order]
    second = second[order]
    at = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][:len(second)])
    before.append(first[at])
    word.append(second[at])
    del first, second
    for counts in (count, others):
        counts.append(_small(np.add.reduceat(_joined(counts)[order], at, dtype=np.int64)))
    return len(at)


def _open(batches: Iterator[pa.RecordBatch], groups: int = 1) -> Iterator[pa.RecordBatch]:
    """The restaurants of one of ``groups`` of contexts before any sweep."""
    columns, waiting, held = ([], [], [], []), 0, 0
    for batch in batches:
        for row in range(len(batch)):
            before, word, count, others = (_row(batch, name, row) for name in ("before", "word", "count", "others"))
            for parts, part in zip(columns, (before, word, _small(count), _small(others))):
                parts.append(part)
            waiting += len(before)
            if waiting > max(held // 2, WAITING):
                waiting, held = 0, _add_up(*columns)
        group = batch.column("group")[0].as_py() if len(batch) else group
    _add_up(*columns)
    before = columns[0].pop()
    first = _starts(before)
    context, at = before[first], np.repeat(np.arange(len(first)), np.diff(np.append(first, len(before))))
    del before
    word = columns[1].pop()
    term, follows = np.unique(word, return_inverse=True)
    del word
    count, others = (parts.pop().astype(np.int64) for parts in columns[2:])
    again = count + others > 1
    once = np.where(again, 0, count)

    def totals(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(places, values, size).astype(np.int64)

    customers = count[again]
    yield from _one_row({
        "group": group, "ranges": np.bincount(_group_of(term, groups), minlength=groups), "steps": np.zeros(0, np.int64),
        "context": context, "guests": totals(at, count, len(context)), "alone": totals(at, once, len(context)),
        "term": term, "seen": totals(follows, count, len(term)), "lone": totals(follows, once, len(term)), "mean": np.zeros(len(term)),
        "at": at[again], "follows": follows[again], "customers": customers,
        "tables": np.minimum(customers, 1), "total": np.zeros(len(customers), np.int64)}, KNOWN + SEATED).to_batches()


def _seat(customers: np.ndarray, new: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after seating its customers one after another.

    ``new`` is the weight of opening a table.  Customers are seated in groups
    that double in size, each by the tables open when it comes.
    """
    tables, seated = (customers > 0).astype(np.int64), 1
    left = np.flatnonzero(customers > seated)
    while len(left):
        group = np.minimum(customers[left] - seated, seated)
        share = new[left] / (new[left] + np.maximum(seated - DISCOUNT * tables[left], 1e-9))
        tables[left] += rng.binomial(group, np.clip(share, 0, 1))
        seated *= 2
        left = left[customers[left] > seated]
    return tables


def _sent_by_range(states: DataFrame, word: str, value: Callable[[pa.RecordBatch, int], np.ndarray]) -> DataFrame:
    """The ``word`` column and a ``value`` of each group's words, one row for
    each range of words."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ranges = _row(batch, "ranges", row)
                to = np.flatnonzero(ranges)
                at = (np.cumsum(ranges) - ranges)[to]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int32()), pa.array(np.full(len(to), batch.column("group")[row].as_py()), pa.int32()),
                     _split(_row(batch, word, row), at), _split(value(batch, row), at)], names=["to", "group", "word", "value"])

    return states.mapInArrow(send, "to int, group int, word binary, value binary")


def _added_up(sent: pa.Table, places: np.ndarray) -> np.ndarray:
    """The values sent for each word of a range, whose ``places`` are given in
    the order of the rows."""
    return np.bincount(places, np.concatenate([_row(sent, "value", row) for row in range(len(sent))])).astype(np.int64)


def _number_words(opened: DataFrame) -> DataFrame:
    """Number the words of each range in their order, and tell every group the
    ``steps`` between the numbers of its words and how often all groups have
    ``seen`` them.  ``learnt`` adds up to the number of tokens, ``known`` to that
    of distinct words.  Steps are small numbers, so later exchanges send these
    in place of hashes."""

    def number(sent: pa.Table) -> pa.Table:
        terms = [_row(sent, "word", row) for row in range(len(sent))]
        starts = np.cumsum([0, *map(len, terms[:-1])])
        places = np.unique(np.concatenate(terms), return_inverse=True)[1]
        seen, steps = _added_up(sent, places), np.diff(places, prepend=0)
        steps[starts] = places[starts]
        rest = [0] * (len(sent) - 1)
        return pa.table([sent.column("group"), sent.column("to"), _split(seen[places], starts), _split(steps, starts),
                         pa.array([int(seen.sum()), *rest]), pa.array([int(np.count_nonzero(seen)), *rest])],
                        names=["group", "to", "seen", "steps", "learnt", "known"])

    return _sent_by_range(opened, "term", lambda batch, row: _row(batch, "seen", row)).groupBy("to").applyInArrow(
        number, "group int, to int, seen binary, steps binary, learnt long, known long")


def _ask_parent(states: DataFrame, answer: Callable[[int, np.ndarray], tuple[np.ndarray, int]]) -> DataFrame:
    """Add up the tables of each word over all groups, and send every group
    the ``answer`` to the sums of its words, in their order (``own``).
    ``amount`` adds up to the total that the answers give."""

    def reply(sent: pa.Table) -> pa.Table:
        places = [np.cumsum(_row(sent, "word", row)) for row in range(len(sent))]
        starts = np.cumsum([0, *map(len, places[:-1])])
        places = np.concatenate(places)
        values, amount = answer(sent.column("to")[0].as_py(), _added_up(sent, places))
        return pa.table([sent.column("group"), sent.column("to"), _split(values[places], starts),
                         pa.array([amount] + [0] * (len(sent) - 1))], names=["group", "to", "own", "amount"])

    return _sent_by_range(states, "steps", _tables_by_word).groupBy("to").applyInArrow(
        reply, "group int, to int, own binary, amount long")


def _told(states: DataFrame, answers: DataFrame, names: tuple[str, ...], told: tuple[str, ...],
          change: Callable[..., None]) -> DataFrame:
    """The arrays ``names`` of each group after it has changed them by the
    columns ``told`` of the answers it got."""

    def update(state: pa.Table, answer: pa.Table) -> pa.Table:
        now = {"group": state.column("group")[0].as_py()} | {name: _row(state, name) for name in names}
        order = np.argsort(answer.column("to").to_numpy())
        change(now, *(np.concatenate([_row(answer, name, int(row)) for row in order]) for name in told))
        return _one_row(now, names)

    return states.select("group", *names).groupBy("group").cogroup(
        answers.select("group", "to", *told).groupBy("group")).applyInArrow(update, _state_schema(names))


def _tables_by_word(batch: pa.RecordBatch, row: int) -> np.ndarray:
    lone = _row(batch, "lone", row)
    return lone + np.bincount(_row(batch, "follows", row), _row(batch, "tables", row), len(lone)).astype(np.int64)


def _total(rows: DataFrame, column: str) -> float:
    return float(rows.agg(F.sum(column)).first()[0] or 0)


def _drop(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _kept(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as written to a new folder."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _by_group(rows: DataFrame, groups: int) -> DataFrame:
    """``rows`` dealt out by group, always to the same places.  Spark deals out
    anew what a join finds in fewer partitions than the session asks for."""
    return rows.repartition(max(groups, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "group")


@contextmanager
def _large_rows(spark: SparkSession) -> Iterator[None]:
    """Hand rows to tasks by size, as each may hold many numbers, and remove the
    shuffle files of each query when it ends: every step here is written out, so
    none is read again."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.execution.arrow.maxBytesPerBatch": str(HANDED_BYTES)}
    earlier = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in earlier.items():
            spark.conf.set(name, value)


def seat_restaurants(pairs: DataFrame, groups: int) -> tuple[DataFrame, int, int, float]:
    """The restaurants of all groups of contexts after the last sweep, the
    number of tokens and of distinct words learnt from, and the probability of
    a word never seen.  ``pairs`` is what ``count_pairs`` returns."""
    spark = pairs.sparkSession
    folder = new_run_dir(spark, "restaurants")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        return _kept(rows, f"{folder}/{name}")

    def open_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _open(batches, groups)

    def take_numbers(state: dict, seen: np.ndarray, steps: np.ndarray) -> None:
        state["seen"], state["steps"] = seen, steps

    with _large_rows(spark):
        opened = kept(pairs.groupBy("group").applyInArrow(open_group, _state_schema(KNOWN + SEATED)), "opened")
        numbers = kept(_number_words(opened), "numbers")
        tokens, known = int(_total(numbers, "learnt")), int(_total(numbers, "known"))
        # Sweeps leave out what they don't change or need; it is joined back after the last one.
        states = first = kept(_told(opened, numbers, KNOWN + SEATED, ("seen", "steps"), take_numbers), "first")
        _drop(spark, f"{folder}/opened")
        _drop(spark, f"{folder}/numbers")
        size, top, floors = known + 1, float(known), 0.0
        for start in range(0, BURN_IN + SAMPLES, SWEEPS):
            # Tables of the context restaurants are the parent's customers.
            sent = STRENGTH + _total(states, "opened")
            opening = (STRENGTH + DISCOUNT * top) / size

            def seat_parent(group: int, customers: np.ndarray, start=start, sent=sent, opening=opening) -> tuple[np.ndarray, int]:
                tables = _seat(customers, np.full(len(customers), opening), np.random.default_rng([start, 0, group]))
                return (customers - DISCOUNT * tables) / sent, int(tables.sum())

            own = kept(_ask_parent(states, seat_parent), f"own{start}")
            top = _total(own, "amount")
            floor = (STRENGTH + DISCOUNT * top) / size / sent
            share = 1 / SAMPLES if start >= BURN_IN else 0.0
            floors += SWEEPS * share * floor

            def seat_contexts(state: dict, own: np.ndarray, start=start, floor=floor, share=share) -> None:
                rng = np.random.default_rng([start, 1, state["group"]])
                at, chance = state["at"], own[state["follows"]] + floor
                for _ in range(SWEEPS):
                    opening = STRENGTH + DISCOUNT * (state["alone"] + np.bincount(at, state["tables"], len(state["alone"])))
                    state["tables"] = _seat(state["customers"], opening[at] * chance, rng)
                    state["total"] = state["total"] + (state["tables"] if share else 0)
                state["mean"] = state["mean"] + SWEEPS * share * own

            states = kept(_told(states, own, SEATED, ("own",), seat_contexts), f"states{start + SWEEPS}")
            _drop(spark, f"{folder}/own{start}")
            if start:
                _drop(spark, f"{folder}/states{start}")
    seated = states.drop("opened", "ranges", "steps", "lone", "tables")
    states = _by_group(first.select("group", *KNOWN), groups).hint("merge").join(_by_group(seated, groups), "group")
    return states, tokens, known, floors


class _Chances:
    """Probabilities of the pairs of one group of contexts."""

    def __init__(self, batch: pa.RecordBatch, row: int, floor: float):
        self.context, self.term, self.seen = (_row(batch, name, row) for name in ("context", "term", "seen"))
        at, total = _row(batch, "at", row), _row(batch, "total", row) / SAMPLES
        self.pairs = at * len(self.term) + _row(batch, "follows", row)
        self.left = _row(batch, "customers", row) - DISCOUNT * total
        self.opening = STRENGTH + DISCOUNT * (_row(batch, "alone", row) + np.bincount(at, total, len(self.context)))
        self.guests = STRENGTH + _row(batch, "guests", row)
        self.parent = _row(batch, "mean", row) + floor

    def of(self, before: np.ndarray, word: np.ndarray, once: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word was seen, and its probability after ``before``.
        ``once`` is the count of a pair that the corpus holds a single time."""
        at, follows = np.searchsorted(self.context, before), np.searchsorted(self.term, word)
        pairs = at * len(self.term) + follows
        place = np.searchsorted(self.pairs, pairs)
        left = (1 - DISCOUNT) * once
        again = np.flatnonzero(np.append(self.pairs, -1)[place] == pairs)
        left[again] = self.left[place[again]]
        return self.seen[follows], (left + self.opening[at] * self.parent[follows]) / self.guests[at]

    def learnt_after(self, before: np.ndarray) -> np.ndarray:
        """How many words were learnt after each of the words."""
        return (self.guests[np.searchsorted(self.context, before)] - STRENGTH).astype(np.int64)


def _with_chances(rows: DataFrame, states: DataFrame, groups: int, floor: float,
                  use: Callable[[_Chances, pa.RecordBatch, int], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``use`` makes of each of the ``rows``, given the chances of its group."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                if batch.column("context")[row].is_valid:
                    chances = _Chances(batch, row, floor)
                else:
                    yield use(chances, batch, row)

    # The outer call moves nothing where both tables are dealt out by group already.
    both = _by_group(states.unionByName(_by_group(rows, groups), allowMissingColumns=True), groups)
    # The state of a group comes before its other rows.
    return both.sortWithinPartitions("group", F.col("context").isNull()).mapInArrow(look_up, schema)


def sample_restaurants(pairs: DataFrame) -> DataFrame:
    """``pairs`` (``before``, ``word``, ``count``, each pair once) with ``seen``,
    the count of the word after all others, and ``chance``, its averaged
    probability after this one.  Words never seen are one event."""
    groups = 1 + pairs.count() * 8 // GROUP_BYTES

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word, count = (batch.column(name).to_numpy() for name in ("before", "word", "count"))
            hashes, places = np.unique(np.concatenate([before, word]), return_inverse=True)
            keys = places[:len(before)] * len(hashes) + places[len(before):]
            order = np.argsort(keys)
            if len(order):
                yield _grouped_pairs(hashes, keys[order], count[order], (count[order] == 0).astype(int), groups)

    def chances(found: _Chances, batch: pa.RecordBatch, row: int) -> pa.RecordBatch:
        before, word, count = (_row(batch, name, row) for name in ("before", "word", "count"))
        seen, chance = found.of(before, word, count.astype(float))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (before, word, count, seen, chance)],
                                          names=["before", "word", "count", "seen", "chance"])

    rows = pairs.select("before", "word", "count").mapInArrow(split, PAIRS)
    states, _, _, floor = seat_restaurants(rows, groups)
    return _with_chances(rows, states, groups, floor, chances, "before long, word long, count long, seen long, chance double")


def _ask_pairs(docs: DataFrame, groups: int) -> DataFrame:
    """The distinct pairs of each slice of the texts, one row per group of
    contexts.  One row of a slice also carries its ids and, in the order of all
    its pairs, in how many ``texts`` each occurs, which (``of``) and how often
    (``n``)."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, texts in text_slices(batches):
            hashes, pairs, of = _text_pairs(texts)
            keys = np.sort(pairs * len(texts) + of)
            each = _starts(keys)
            n, pairs, of = np.diff(np.append(each, len(keys))), keys[each] // len(texts), keys[each] % len(texts)
            at = _starts(pairs)
            # Every word of a text, its end included, also comes before another one.
            follow = np.bincount(pairs[at] // len(hashes), minlength=len(hashes))
            group = _group_of(hashes, groups)
            first = _starts(group)
            cuts = (np.cumsum(follow) - follow)[first]
            learn = batch.column(1).to_numpy(zero_copy_only=False)[of[at]]
            carrier = number % len(first)
            carried = [pa.array([_packed(x) if row == carrier else None for row in range(len(first))], pa.binary())
                       for x in (np.diff(np.append(at, len(of))), of, n)]
            ids = pa.ListArray.from_arrays(pa.array(np.where(np.arange(len(first) + 1) > carrier, len(texts), 0), pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[first], pa.int32()), pa.array(np.full(len(first), number)), _split(hashes, first), _split(follow, first),
                 _split(hashes[pairs[at] % len(hashes)], cuts), _split(learn, cuts), ids, *carried],
                names=["group", "slice", "before", "follow", "word", "learn", "ids", "texts", "of", "n"])
            number += 1

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "learn", "text").mapInArrow(
        ask, "group int, slice long, before binary, follow binary, word binary, learn binary, "
             f"ids array<{kind}>, texts binary, of binary, n binary")


def _answer_pairs(chances: _Chances, batch: pa.RecordBatch, row: int) -> pa.RecordBatch:
    """The same row with the chances of its pairs, and how often each preceding
    word was learnt, in place of the words."""
    before, follow, word, learn = (_row(batch, name, row) for name in ("before", "follow", "word", "learn"))
    _, chance = chances.of(np.repeat(before, follow), word, learn.astype(float))
    same = batch.slice(row, 1)
    return pa.RecordBatch.from_arrays(
        [*(same.column(name) for name in ("group", "slice", "follow", "ids", "texts", "of", "n")),
         pa.array([_packed(chances.learnt_after(before))], pa.binary()), pa.array([_exact(chance)], pa.binary())],
        names=["group", "slice", "follow", "ids", "texts", "of", "n", "seen", "chance"])


def score_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 folds: int = 5, fold: int = 1) -> DataFrame:
    """Train on the documents that are not held out and score all of them.

    One row per document: the id, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-half
    unigrams) and ``score``, both log10 probabilities of the text, in which
    all words never seen are one event; the perplexity is
    10 ^ (-score / n_tokens).  A null or empty text is an end alone.  Rows that repeat an id are scored as one
    text per row and added up; other columns are ignored.
    """
    spark = docs.sparkSession
    learn = F.when(F.coalesce(held_out("id", folds, fold), F.lit(False)), 0).otherwise(1)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("id", learn.alias("learn"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    groups = 1 + int(_total(rows.select(F.octet_length("text").alias("size")), "size")) // GROUP_BYTES
    states, tokens, known, floor = seat_restaurants(count_pairs(rows, groups), groups)
    base_total = float(np.log10(tokens + 0.5 * (known + 1)))

    def add_up(answers: pa.Table) -> pa.Table:
        # Groups are ranges of preceding words, so in their order the pairs are sorted as in the slice.
        order = np.argsort(answers.column("group").to_numpy())
        seen, follow, chance = (np.concatenate([_row(answers, name, int(row)) for row in order]) for name in ("seen", "follow", "chance"))
        carrier = answers.column("of").is_valid().to_pylist().index(True)
        texts, of, n = (_row(answers, name, carrier) for name in ("texts", "of", "n"))
        ids = answers.column("ids")[carrier].values
        # A text has the same words before others as after others, so its base score may be summed over either.
        seen = np.repeat(seen, follow)
        sums = [np.bincount(of, n * np.repeat(x, texts), len(ids)) for x in (
            np.ones(len(seen)), seen > 0, np.log10(seen + 0.5) - base_total, np.log10(chance))]
        return pa.table([ids, *(pa.array(x.astype(np.int64)) for x in sums[:2]), *(pa.array(x) for x in sums[2:])],
                        names=["id", "n_tokens", "n_known", "base_score", "score"])

    answer = (f"group int, slice long, follow binary, ids array<{kind}>, texts binary, of binary, n binary, "
              "seen binary, chance binary")
    folder, turns = new_run_dir(spark, "scores"), min(groups, TURNS)
    with _large_rows(spark):
        # Every turn asks the same restaurants, so they are dealt out once and stay on disk.
        states = states.persist(StorageLevel.DISK_ONLY)
        try:
            for turn in range(turns):
                asked = _ask_pairs(rows.where(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn), groups)
                scores = _with_chances(asked, states, groups, floor, _answer_pairs, answer).groupBy("slice").applyInArrow(
                    add_up, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
                _kept(scores, f"{folder}/turn={turn}")
        finally:
            states.unpersist()
    found = spark.read.schema(scores.schema).parquet(*(f"{folder}/turn={turn}" for turn in range(turns)))
    totals = found.groupBy("id").agg(*(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")))
    return totals.select(
        F.col("id").alias(id_col), F.coalesce(held_out("id", folds, fold), F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
