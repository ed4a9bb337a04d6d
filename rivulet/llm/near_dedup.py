"""Near-duplicates by SimHash, compared exactly in tiles.

Two fingerprints within the radius agree in at least one of ``radius + 1``
bands of bits, and their numbers of set bits differ by the radius at most.
So fingerprints are laid out in tiles by band value and bit count; only
tiles that can hold a linked pair meet, and within them every pair is
compared with numpy.  Equal fingerprints are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrow_text import split_words, text_slices
from rivulet.llm.components import connected_components, forest
from rivulet.llm.rows import ROW, with_row_keys, without_rows
from rivulet.session import new_run_dir

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE = 512
# Each bit of a byte in a byte of its own, so 255 hashes add up without a carry.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 shingles of all texts and the index of each one's text."""
    words, owners = split_words(texts)
    counts = np.bincount(owners, minlength=len(texts))
    short = [i for i in np.flatnonzero((counts > 0) & (counts < size))]
    first = np.cumsum(counts) - counts
    shingles, of = [" ".join(words.slice(first[i], counts[i]).to_pylist()).encode() for i in short], np.array(short, int)
    n = len(words) - size + 1
    if n > 0:
        whole = owners[:n] == owners[size - 1:]
        joined = pc.binary_join_element_wise(*[words.slice(k, n) for k in range(size)], " ").filter(pa.array(whole))
        long = joined.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        shingles, of = long + shingles, np.concatenate([owners[:n][whole], of])
    return shingles, of


def fingerprints_of(texts: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text (see ``simhash``)."""
    shingles, of = _shingles(texts, size)
    prints = np.zeros(len(texts), np.uint64)
    if not shingles:
        return prints
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, len(shingles))
    order = np.argsort(of, kind="stable")
    hashes, of = hashes[order], of[order]
    counts = np.bincount(of, minlength=len(texts))
    place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.flatnonzero(place % 255 == 0)
    sums = np.add.reduceat(SPREAD[hashes.view(np.uint8)].reshape(-1, 8), starts, axis=0).view(np.uint8).astype(np.int64)
    blocks = of[starts]
    first = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
    ones = np.add.reduceat(sums, first, axis=0)
    texts_with = blocks[first]
    bits = (2 * ones > counts[texts_with][:, None]).astype(np.uint8)
    prints[texts_with] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return prints


def simhash(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (a long) of every document.

    Words are lower-cased (A-Z) and cut into shingles of ``size`` words,
    repeats included; a text with fewer words is one shingle.  A bit is set
    if it is set in more than half of the shingles' hashes.  Null, empty and
    blank texts have fingerprint zero.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            prints = pa.array(fingerprints_of(texts, size).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=["id", "fingerprint"])

    return rows.mapInArrow(of_batches, f"id {kind}, fingerprint long")


def _pairs_in_tiles(prints: np.ndarray, keys: np.ndarray, radius: int) -> np.ndarray:
    """Links among rows sorted by key and bit count: pairs (node, root)."""
    counts = np.bitwise_count(prints).astype(np.int16)
    links = []
    for i in range(0, len(prints), TILE):
        a, rows, last = prints[i:i + TILE], [], keys[min(i + TILE, len(keys)) - 1]
        most = counts[i:i + TILE][keys[i:i + TILE] == last].max()
        for j in range(i, len(prints), TILE):
            if keys[j] > last or (j > i and keys[j] == last and counts[j] - most > radius):
                break
            near = np.bitwise_count(a[:, None] ^ prints[None, j:j + TILE]) <= radius
            near &= keys[i:i + TILE, None] == keys[None, j:j + TILE]
            x, y = np.nonzero(near)
            x, y = x + i, y + j
            rows.append(np.stack([x, y], axis=1)[x < y])
        pairs = np.concatenate(rows)
        if len(pairs):
            links.append(forest(prints[pairs]))
    return forest(np.concatenate(links)) if links else np.zeros((0, 2), np.uint64)


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``radius`` bits of
    one another into the right components, from distinct ``fingerprint``s.

    Within a group of near-copies the links form trees, not all pairs.
    """
    edges = np.linspace(0, 64, radius + 2).astype(int)
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fingerprint", int(lo)).bitwiseAND(
            F.lit((1 << int(hi - lo)) - 1)).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    step = F.floor(F.bit_count("fingerprint") / (radius + 1))
    placed = prints.select("fingerprint", F.explode(bands).alias("b"), step.alias("step")).select(
        "fingerprint", F.explode(F.array("step", F.col("step") + 1)).alias("step"), "b.band", "b.value")
    # Bit counts of a linked pair lie in the same step or in neighbouring ones.
    key = (F.col("value") * 64 + F.col("step")) * (radius + 1) + F.col("band")
    tiles = placed.select(key.alias("key"), "fingerprint", F.bit_count("fingerprint").alias("ones"))
    tiles = tiles.repartition("key").sortWithinPartitions("key", "ones", "fingerprint").select("key", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(keys, prints):
            found = _pairs_in_tiles(prints, keys, radius).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        for batch in batches:
            held_keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            held = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(held_keys, held_keys[-1])) if len(held_keys) else 0
            if whole:  # the last key may go on in the next batch
                yield links(held_keys[:whole], held[:whole])
                held_keys, held = held_keys[whole:], held[whole:]
        if len(held):
            yield links(held_keys, held)

    return tiles.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that a chain of links reaches.

    Fingerprints that differ in ``radius`` bits or fewer are linked.  Texts
    without words share fingerprint zero and are linked like any other.  Rows
    that repeat an id are each returned; other columns are ignored, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_dedup")
    simhash(docs, id_col, text_col, size).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(near_links(distinct.select("fingerprint"), radius), folder)
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted.write.parquet(f"{folder}/rooted")
    rooted = spark.read.parquet(f"{folder}/rooted")
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    rooted.join(firsts, "root").select("fingerprint", "component_id").write.parquet(f"{folder}/components")
    return prints.join(spark.read.parquet(f"{folder}/components"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per component of near-duplicates: the one with the smallest id.

    Rows are told apart by keys of their own, so a repeated or missing id takes
    no other text with it; a row with an id goes before one without.
    """
    rows = with_row_keys(docs, id_col)
    found = near_duplicates(rows, ROW, text_col, size, radius)
    return without_rows(rows, found.where(F.col("component_id") != F.col(ROW)))
