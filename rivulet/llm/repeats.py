"""Passages that repeat across documents, found with merged suffix orders.

Each text's windows are cut into short strings by a marker, the smallest hash
inside a window, so that equal windows meet under one marker.  Strings whose
marker occurs in one document only are dropped.  Where several different
strings have one marker they are shuffled by it, and each task sorts the
suffixes of its strings by merging Burrows-Wheeler transforms of shards.  A
repeated interval of that order is a window that several documents hold; all
but the first of them lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrow_text import text_slices
from rivulet.llm.bitmaps import key_bitmaps, mark
from rivulet.llm.suffixes import first_owners
from rivulet.session import new_run_dir

LENGTH = 50
GRAM = 24
# Shared markers are kept as two bitmaps of 16 MB, whatever the size of the input.
MARKER_BITS = 27
BUCKET_BITS = 8
KEY_BITS = 40
# Markers with this share of all runs at least, so 5,000 at most, are split up.
HOT_SHARE = 1 / 5_000
# Windows hashed at a time, so that the steps between stay in the processor's cache.
HASH_BLOCK = 1 << 15
# Bytes of strings whose suffixes a task sorts at a time, few enough for the processor's cache.
SORT_BYTES = 96 << 10

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * _B
    return hashes ^ hashes >> np.uint64(32)


def _window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per 50-byte window the smallest hash of the 24-byte strings in it, and
    a hash of the whole window."""
    hashes, step, factor = data.astype(np.uint64) + np.uint64(1), 1, int(_A)
    while step < 16:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor, step = (factor * factor + 2 * step) % 2**64, 2 * step
    # Two overlapping strings of 16 or 32 bytes cover a longer one.
    double = hashes[:-16] * np.uint64(factor) + hashes[16:]
    whole_window = _mixed(double[:len(data) - LENGTH + 1] * _B + double[LENGTH - 32:])
    hashes = _mixed(hashes[:16 - GRAM] * np.uint64(factor) + hashes[GRAM - 16:])
    span, step = LENGTH - GRAM + 1, 1
    while 2 * step <= span:
        hashes, step = np.minimum(hashes[:-step], hashes[step:]), 2 * step
    if step < span:
        hashes = np.minimum(hashes[:step - span], hashes[span - step:])
    return hashes, whole_window


def window_runs(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Cut the windows of some texts into runs that share a marker.

    ``data`` holds the texts' bytes one after another and ``ends`` where each
    ends.  A window's marker stems from the smallest hash of the 24-byte
    strings in it, so equal windows have equal markers, wherever they stand.
    A run has ``LENGTH`` windows at most.  Gives each run's first window, number of windows, marker and text, a hash
    of the bytes it covers, and one of every window.
    """
    windows = max(0, len(data) - LENGTH + 1)
    hashes, whole_window = np.empty(windows, np.uint64), np.empty(windows, np.uint64)
    for at in range(0, windows, HASH_BLOCK):
        stop = min(at + HASH_BLOCK, windows)
        hashes[at:stop], whole_window[at:stop] = _window_hashes(data[at:stop + LENGTH - 1])
    new = np.ones(windows, bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    new[ends[ends < windows]] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(ends, starts, side="right")
    stops = np.minimum(np.append(starts[1:], windows)[:len(starts)], ends[text] - LENGTH + 1)
    filled = stops > starts
    starts, stops, text = starts[filled], stops[filled], text[filled]
    # Text that repeats itself keeps one marker for long, so runs end after LENGTH windows.
    parts = (stops - starts + LENGTH - 1) // LENGTH
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, stops, text = (np.repeat(values, parts) for values in (starts, stops, text))
    starts = starts + place * LENGTH
    stops = np.minimum(stops, starts + LENGTH)
    # The first and the last window cover all bytes of a run.
    digests = _mixed(whole_window[starts] * _A + whole_window[stops - 1]) + (stops - starts).astype(np.uint64)
    # Smallest hashes are small numbers; mixed again they use all bits evenly.
    return {"start": starts, "count": stops - starts, "marker": _mixed(hashes[starts]), "digest": digests,
            "text": text, "windows": whole_window}


def _joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts' bytes one after another, and where each ends."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    return b"".join(texts.cast(pa.binary()).to_pylist()), ends


def _first_of(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def shared_markers(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of markers that occur in several documents and of those with
    several different strings, and a list of hot ones.  ``docs`` holds ``text``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            data, ends = _joined(texts)
            runs = window_runs(np.frombuffer(data, np.uint8), ends)
            order = np.lexsort((runs["text"], runs["marker"]))
            if not len(order):
                continue
            markers, of, digests = (runs[name][order] for name in ("marker", "text", "digest"))
            at = _first_of(markers)
            several = of[np.append(at[1:], len(of)) - 1] != of[at]
            varied = np.minimum.reduceat(digests, at) != np.maximum.reduceat(digests, at)
            counts = np.diff(np.append(at, len(of))) << 2 | several << 1 | varied
            markers, digests = markers[at], digests[at]
            cuts = np.searchsorted(markers >> np.uint64(64 - BUCKET_BITS), np.arange((1 << BUCKET_BITS) + 1))
            columns = [(markers >> np.uint64(64 - KEY_BITS)).astype(np.uint32), (digests >> np.uint64(32)).astype(np.uint32),
                       (digests & np.uint64(255)).astype(np.uint8), counts.astype(np.uint32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(1 << BUCKET_BITS), pa.int32()),
                 *[pa.array([c[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for c in columns]],
                names=["bucket", "keys", "digests", "more", "counts"])

    def meet(key: tuple, parts: pa.Table) -> pa.Table:
        keys, digests, more, counts = (np.frombuffer(b"".join(parts[i].to_pylist()), kind) for i, kind in enumerate(
            (np.uint32, np.uint32, np.uint8, np.uint32), 1))
        order = np.argsort(keys, kind="stable")
        keys, counts, digests = keys[order], counts[order], (digests.astype(np.uint64) << np.uint64(8) | more)[order]
        at = _first_of(keys)
        bits = np.zeros((2, 1 << (MARKER_BITS - BUCKET_BITS)), bool)
        hot, total = b"", 0
        if len(at):
            flags, sums = np.bitwise_or.reduceat(counts, at), np.add.reduceat(counts.astype(np.int64) >> 2, at)
            shared = (np.diff(np.append(at, len(keys))) > 1) | (flags & 2 > 0)
            varied = shared & ((np.minimum.reduceat(digests, at) != np.maximum.reduceat(digests, at)) | (flags & 1 > 0))
            for slots in _slots(keys[at]):
                bits[0, slots[shared]], bits[1, slots[varied]] = True, True
            total = int(sums.sum())
            top = np.flatnonzero(sums >= HOT_SHARE * total)
            hot = np.stack([keys[at][top].astype(np.int64), sums[top]]).tobytes()
        return pa.table([[key[0].as_py()], [np.packbits(bits[0]).tobytes()], [np.packbits(bits[1]).tobytes()], [total], [hot]], schema=schema)

    schema = pa.schema([("bucket", pa.int32()), ("shared", pa.binary()), ("varied", pa.binary()), ("total", pa.int64()), ("hot", pa.binary())])
    packed = docs.mapInArrow(pack, "bucket int, keys binary, digests binary, more binary, counts binary")
    found = packed.groupBy("bucket").applyInArrow(
        meet, "bucket int, shared binary, varied binary, total long, hot binary").toArrow().to_pylist()
    bitmaps = np.zeros((2, 1 << BUCKET_BITS, 1 << (MARKER_BITS - BUCKET_BITS - 3)), np.uint8)
    total, hot = sum(r["total"] for r in found), []
    for r in found:
        bitmaps[0, r["bucket"]], bitmaps[1, r["bucket"]] = (np.frombuffer(r[n], np.uint8) for n in ("shared", "varied"))
        keys, counts = np.frombuffer(r["hot"], np.int64).reshape(2, -1)
        hot.append(keys[counts >= HOT_SHARE * total] + (r["bucket"] << (KEY_BITS - BUCKET_BITS)))
    return bitmaps[0].reshape(-1), bitmaps[1].reshape(-1), np.concatenate([np.zeros(0, np.int64), *hot]).astype(np.uint64)


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a marker in its bucket's bitmap: the first
    and the last ones of its key.  With two, few other markers look shared."""
    width = MARKER_BITS - BUCKET_BITS
    return keys >> (KEY_BITS - MARKER_BITS), keys & ((1 << width) - 1)


def _holds(bitmap: np.ndarray, markers: np.ndarray) -> np.ndarray:
    held = np.ones(len(markers), bool)
    keys = (markers >> np.uint64(64 - KEY_BITS)).astype(np.int64)
    inside = KEY_BITS - BUCKET_BITS
    for slots in _slots(keys & ((1 << inside) - 1)):
        slots = slots | keys >> inside << (MARKER_BITS - BUCKET_BITS)
        held &= bitmap[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1 > 0
    return held


def _marked_runs(data: bytes, ends: np.ndarray, shared: np.ndarray, varied: np.ndarray, hot: np.ndarray) -> dict[str, np.ndarray]:
    """Runs with a shared marker; ``compare`` says whether different strings
    have it.  Under a hot marker with several strings each window becomes a
    run of its own, with its own hash as marker, and needs no comparing."""
    runs = window_runs(np.frombuffer(data, np.uint8), ends)
    windows = runs.pop("windows")
    kept = _holds(shared, runs["marker"])
    runs = {name: values[kept] for name, values in runs.items()}
    runs["compare"] = _holds(varied, runs["marker"])
    split = runs["compare"] & np.isin(runs["marker"] >> np.uint64(64 - KEY_BITS), hot)
    times = np.where(split, runs["count"], 1)
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    runs = {name: np.repeat(values, times) for name, values in runs.items()}
    single = np.repeat(split, times)
    runs["start"] = runs["start"] + place
    runs["count"] = np.where(single, 1, runs["count"])
    runs["compare"] &= ~single
    for name in ("marker", "digest"):
        runs[name] = np.where(single, windows[runs["start"]] if len(windows) else 0, runs[name]).view(np.int64)
    return runs


def _pieces(rows: pa.Table) -> Iterator[pa.Table]:
    """Rows sorted by marker in pieces of about ``SORT_BYTES`` of strings.
    The rows of a marker stay together."""
    markers = rows["marker"].to_numpy()
    sizes = pc.fill_null(pc.binary_length(rows["string"]), 0).to_numpy()
    at = _first_of(markers)
    cuts = at[_first_of((np.cumsum(sizes, dtype=np.int64) - sizes)[at] // SORT_BYTES)]
    for start, stop in zip(cuts, np.append(cuts[1:], len(markers))):
        yield rows.slice(start, stop - start)


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """First owners of the windows of some strings, sorted by marker and
    digest, for strings that a later document may hold."""
    markers, digests, low, high = (rows[name].to_numpy() for name in ("marker", "digest", "low", "high"))
    at = _first_of(markers, digests)
    low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
    strings = rows["string"].take(pa.array(at)).to_pylist()
    same = markers[at][1:] == markers[at][:-1]
    several = [i for i in np.flatnonzero(np.r_[same, False] | np.r_[False, same]) if strings[i] is not None]
    several = np.array(several, int)
    least, first = low.copy(), {}
    if len(several):
        owners = first_owners([strings[i] for i in several], low[several], LENGTH)
        every, ends = np.concatenate(owners), np.cumsum([0, *map(len, owners)])[:-1]
        least[several] = np.minimum.reduceat(every, ends)
        mixed = least[several] != np.maximum.reduceat(every, ends)
        first = {several[i]: owners[i].tobytes() for i in np.flatnonzero(mixed)}
    kept = np.flatnonzero(least < high)
    # One owner stands for all windows where they agree.
    each = [first[i] if i in first else least[i].tobytes() for i in kept]
    return pa.RecordBatch.from_arrays([pa.array(digests[at][kept]), pa.array(each, pa.binary())], names=["digest", "first"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` of the documents that repeat earlier ones.

    Spans are the bytes covered by a 50-byte string that also starts in a
    document with a smaller id: an array of ``start`` and ``end`` in order,
    neither overlapping nor touching.  Null texts count as empty.  A document
    without an id is left whole and takes nothing from others.  Rows that
    repeat an id should repeat its text; they do not count as repeats.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    shared = spark.sparkContext.broadcast(shared_markers(rows))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            data, ends = _joined(texts)
            runs = _marked_runs(data, ends, *shared.value)
            ids = batch.column(0).to_numpy(zero_copy_only=False)[runs["text"]]
            order = np.lexsort((ids, runs["digest"], runs["marker"]))
            if not len(order):
                continue
            at = _first_of(runs["marker"][order], runs["digest"][order])
            first = order[at]
            strings = [data[a:a + n + LENGTH - 1] if c else None for a, n, c in zip(
                *(runs[name][first].tolist() for name in ("start", "count", "compare")))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs["marker"][first]), pa.array(runs["digest"][first]), pa.array(strings, pa.binary()),
                 pa.array(np.minimum.reduceat(ids[order], at)), pa.array(np.maximum.reduceat(ids[order], at))],
                names=["marker", "digest", "string", "low", "high"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < SORT_BYTES:
                continue
            table = pa.Table.from_batches(held)
            markers = table["marker"].to_numpy()
            whole = int(np.searchsorted(markers, markers[-1]))  # the last marker may go on
            if whole:
                yield from map(_compare, _pieces(table.slice(0, whole)))
                held, size = table.slice(whole).to_batches(), 0
        if held:
            yield from map(_compare, _pieces(pa.Table.from_batches(held)))

    strings = rows.mapInArrow(cut, "marker long, digest long, string binary, low long, high long")
    strings.repartition("marker").sortWithinPartitions("marker", "digest").mapInArrow(
        compare, "digest long, first binary").write.parquet(f"{folder}/first")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            data, ends = _joined(texts)
            runs = _marked_runs(data, ends, *shared.value)
            at = runs["start"] - np.concatenate([[0], ends])[runs["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(runs["text"])), pa.array(at << 8 | runs["count"]), pa.array(runs["digest"])],
                names=["id", "place", "digest"])

    places = rows.mapInArrow(place, "id long, place long, digest long")
    found = places.join(spark.read.parquet(f"{folder}/first"), "digest")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = (batch.column(i).to_numpy() for i in range(2))
            start, end = places >> 8, (places >> 8) + (places & 255) + LENGTH - 1
            single = pc.equal(pc.binary_length(batch.column(2)), 8)
            owners = np.frombuffer(b"".join(batch.column(2).filter(single).to_pylist()), np.int64)
            single = single.to_numpy(zero_copy_only=False)
            whole = np.flatnonzero(single)[owners < ids[single]]
            out = []
            for i, first in zip(np.flatnonzero(~single), batch.column(2).filter(pa.array(~single)).to_pylist()):
                taken = np.frombuffer(first, np.int64) < ids[i]
                hit = np.flatnonzero(np.diff(taken, prepend=False, append=False))
                out += [(ids[i], start[i] + a, start[i] + b + LENGTH - 1) for a, b in hit.reshape(-1, 2).tolist()]
            parts = np.array(out, np.int64).reshape(-1, 3).T
            columns = [np.concatenate(pair) for pair in zip((ids[whole], start[whole], end[whole]), parts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int32))],
                names=["id", "start", "end"])

    covered = found.select("id", "place", "first").mapInArrow(cover, "id long, start int, end int")
    pieces = covered.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return pieces.mapInArrow(_grow_together, "id long, spans array<struct<start:int,end:int>>").withColumnRenamed("id", id_col)


def _grow_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping and touching spans of each row, sorted by start."""
    for batch in batches:
        spans = batch.column(1)
        owners = pc.list_parent_indices(spans).to_numpy().astype(np.int64)
        start, end = (spans.flatten().field(i).to_numpy() + (owners << 32) for i in range(2))
        reached = np.maximum.accumulate(end)
        new = np.flatnonzero(np.r_[len(start) > 0, start[1:] > reached[:-1]])
        last = np.append(new[1:], len(start)) - 1
        low, owner = (1 << 32) - 1, owners[new]
        joined = pa.StructArray.from_arrays(
            [pa.array((start[new] & low).astype(np.int32)), pa.array((reached[last] & low).astype(np.int32))], names=["start", "end"])
        ends = np.cumsum(np.bincount(owner, minlength=batch.num_rows))
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), joined)
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_bytes``, ``spans`` that repeat an
    earlier document (see ``repeated_spans``) and ``kept``, the other bytes."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")
    repeated_spans(docs, id_col, text_col).write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    texts = docs.select(
        id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"), F.xxhash64(id_col).alias("key"))
    # Only texts that may have spans are shuffled to meet them.
    marked = mark(texts, "key", key_bitmaps(spans.select(F.xxhash64(id_col).alias("key"))), "marked")
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = marked.where("marked").join(spans, id_col, "left").select(
        id_col, "data", F.coalesce("spans", none).alias("spans")).unionByName(
        marked.where("not marked").select(id_col, "data", none.alias("spans")))
    stops = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.octet_length("data")))
    starts = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["end"]))
    left = F.zip_with(starts, stops, lambda a, b: F.hex(F.substring(F.col("data"), a + 1, b - a)))
    kept = F.when(F.size("spans") == 0, F.col("data")).otherwise(F.unhex(F.array_join(left, "")))
    return joined.select(id_col, F.octet_length("data").cast("long").alias("n_bytes"), "spans", kept.alias("kept"))
