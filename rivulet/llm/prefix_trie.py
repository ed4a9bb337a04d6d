"""A trie of conversation prefixes: what conversations share from the start.

Every distinct sequence of first turns is a node.  Totals over a node's subtree
are rolled up in bands of a fixed height.  A node is sent only to its ancestors
within its band; then the totals of the bands' top nodes pass from band to
band, twice as far each round; and last each completed total is sent to the
ancestors in the band above.  So neither the copies of a node nor the rounds
grow with the depth of the longest conversation, but for its logarithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.spread import join_spread
from rivulet.session import new_run_dir

BAND_HEIGHT = 16
KEY_BYTES = 16
ROOT = bytes(KEY_BYTES)
# Members whose ids lie this close together are listed by one group.
LIST_BITS = 16


def _key_at(path: Column, place: Column | int) -> Column:
    """The key at a place in a path, counted from 0 or, if negative, from its end."""
    place = F.lit(place) if isinstance(place, int) else place
    return F.substring(path, place * KEY_BYTES + F.when(place < 0, 0).otherwise(1), F.lit(KEY_BYTES))


def _keys(path: Column, but_last: int = 0) -> Column:
    """All keys of a path, or all but its last ones."""
    count = (F.octet_length(path) / KEY_BYTES).cast("int") - but_last
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: _key_at(path, i))


def turn_steps(turns: DataFrame, conversations: DataFrame | None, height: int) -> DataFrame:
    """One row per conversation and node on its way: ``conv_id``, ``depth``,
    ``chars`` of the node's last text, ``path`` and ``last``, set at its end.

    A node's key is a digest of its parent's key, role and text.  ``path``
    holds the keys from the nearest band top above the node down to itself.
    The turns of a conversation are read in order, one by one.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"),
                        F.char_length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "depth", "chars", "path", "last"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.bool_()]
        pack = lambda steps: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*steps), kinds)], names=names)
        steps, now, path, depth = [], None, [], 0
        for batch in batches:
            for conv, digest, chars in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv != now:
                    if steps:
                        steps[-1][4] = True
                    now, path, depth = conv, [ROOT], 0
                    steps.append([conv, 0, 0, ROOT, False])
                if digest is not None:
                    if depth % height == 0:
                        path = path[-1:]
                    path.append(hashlib.blake2b(path[-1] + digest, digest_size=KEY_BYTES).digest())
                    depth += 1
                    steps.append([conv, depth, chars, b"".join(path), False])
            if len(steps) > 1:  # whether the last step ends its conversation shows in the next batch
                yield pack(steps[:-1])
                steps = steps[-1:]
        if steps:
            steps[-1][4] = True
            yield pack(steps)

    return rows.mapInArrow(walk, "conv_id long, depth int, chars long, path binary, last boolean")


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id``s of each ``key``.

    Ids are first listed in groups of a bounded range.  The digest of a node
    reads its lists one after another, as this hash can't be computed in parts.
    """
    lists = ends.groupBy("key", F.shiftright("conv_id", LIST_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for of, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if of == key:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((key, state.hexdigest()))
                key, state = of, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["key", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])

    ordered = lists.repartition("key").sortWithinPartitions("key", "range").select("key", "ids")
    return ordered.mapInArrow(digest, "key binary, ends_sha256 string")


def _pass_across_bands(tops: DataFrame, folder: str) -> DataFrame:
    """Add to each band top the totals of all tops below it.

    ``tops`` holds ``key``, ``up`` (the next top above, null at the root),
    ``n_leaves`` and ``saved``.  After each round a total covers twice as many
    bands, and ``up`` reaches twice as far.
    """
    spark, step = tops.sparkSession, 0
    while True:
        tops.write.parquet(f"{folder}/tops_{step}")
        tops = spark.read.parquet(f"{folder}/tops_{step}")
        below = tops.where("up is not null")
        count = below.count()
        if not count:
            return tops
        sums = below.groupBy(F.col("up").alias("key")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"), F.count("*").alias("tops"))
        summed = tops.join(sums, "key", "left").select(
            "key", "up", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), "tops")
        summed.write.parquet(f"{folder}/summed_{step}")
        summed = spark.read.parquet(f"{folder}/summed_{step}")
        above = summed.where("tops is not null").select(F.col("key").alias("up"), F.col("up").alias("next"), "tops")
        tops = join_spread(summed.where("up is not null").drop("tops"), above, "up", "tops", count).select(
            "key", F.col("next").alias("up"), "n_leaves", "saved").unionByName(summed.where("up is null").drop("tops"))
        step += 1


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id, turn, role, text``).

    A node stands for one sequence of first turns, the root for none, and the
    conversations that start with it are its members.  Per node: ``conv_id``
    (the smallest member), ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree,
    itself included), ``saved_tokens`` (characters of last texts in its subtree
    that need not be stored or processed again, as earlier members hold them)
    and ``ends_sha256`` (a digest of the ids of members that end here).

    ``conversations`` may name further ids, so that those without turns count
    at the root.  Turns are ordered by number, null first, and turns of equal
    number by a digest of role and text.  Null roles and texts are empty,
    repeated rows are turns of their own, rows without an id belong to no
    conversation, other columns are ignored, and no rows give no nodes.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "prefix_trie")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    steps = kept(turn_steps(turns, conversations, height), "steps")
    distinct = kept(steps.groupBy("path", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).withColumn("key", _key_at(F.col("path"), -1)), "distinct")
    children = distinct.where("depth > 0").groupBy(_key_at(F.col("path"), -2).alias("key")).agg(F.count("*").alias("n_children"))
    nodes = kept(distinct.join(children, "key", "left").select(
        "key", "path", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("own")), "nodes")

    is_top = F.col("depth") % height == 0
    in_band = F.when(is_top, F.array("key")).otherwise(_keys(F.col("path")))
    bands = kept(nodes.select(F.explode(in_band).alias("key"), "leaf", "own").groupBy("key").agg(
        F.sum("leaf").alias("n_leaves"), F.sum("own").alias("saved")), "bands")
    up = F.when(F.col("depth") > 0, _key_at(F.col("path"), 0))
    tops = _pass_across_bands(nodes.where(is_top).select("key", up.alias("up")).join(bands, "key"), folder)
    passed = nodes.where(is_top & (F.col("depth") > 0)).select("key", "path").join(tops, "key").select(
        F.explode(_keys(F.col("path"), but_last=1)).alias("key"), "n_leaves", "saved")
    totals = bands.unionByName(passed).groupBy("key").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    parents = nodes.where("n_children > 0").select(
        F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("size"))
    below = nodes.where("depth > 0").withColumn("parent", _key_at(F.col("path"), -2))
    placed = join_spread(below, parents, "parent", "size", nodes.count()).drop("parent").unionByName(
        nodes.where("depth = 0"), allowMissingColumns=True)
    ends = member_digests(steps.where("last").select(_key_at(F.col("path"), -1).alias("key"), "conv_id"))
    return placed.join(totals, "key").join(ends, "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
