"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Texts count as equal when they are identical after removing white space
(space and U+0009 to U+000D).  Each level looks only at documents that share
the key of the level before, so the costly full hash is computed for likely
copies alone.  What one level tells the next is a bitmap of fixed size, so
texts are never shuffled and nothing that is broadcast grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.bitmaps import key_bitmaps, mark
from rivulet.llm.rows import ROW, with_row_keys, without_rows
from rivulet.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARS = 64


def without_white_space(text: Column) -> Column:
    """The text (null as empty) with every white space character removed."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _shared_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Bitmaps that mark every key held by two or more rows."""
    return key_bitmaps(rows.groupBy(key.alias("key")).count().where("count > 1"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: the id, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the one with the most code points in its original form
    stays, then the smallest id.  ``carry`` names further columns to compute
    from ``docs`` and return.  A null text counts as empty, and all texts
    without other characters are equal.  Rows that repeat an id and text
    share one decision, and each counts in ``group_size``.  Other columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact_dedup")
    carry = carry or {}
    text = without_white_space(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.char_length(text_col), F.lit(0)).alias("chars"),
        text.alias("text"), *[c.alias(f"carry_{name}") for name, c in carry.items()],
    ).withColumn("length", F.char_length("text").cast("long"))
    rows = rows.withColumn("prefix_key", F.xxhash64("length", F.substring("text", 1, PREFIX_CHARS)))

    # The first two levels compare short keys, so the texts are read once for both.
    rows.select("length", "prefix_key").write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    lengths = _shared_keys(keys, F.col("length"))
    candidates = mark(keys, "length", lengths, "same_length").where("same_length")
    same_length = mark(rows, "length", lengths, "same_length").withColumn(
        "prefix_key", F.when(F.col("same_length"), F.col("prefix_key")))
    same_prefix = mark(same_length, "prefix_key", _shared_keys(candidates, F.col("prefix_key")), "same_prefix")
    # A document without a likely copy is a group of its own, under its id.
    hashed = same_prefix.withColumn("group_key", F.when(F.col("same_prefix"), F.sha2("text", 256)))
    hashed.select("id", "chars", "group_key", *[f"carry_{name}" for name in carry]).write.parquet(f"{folder}/hashed")

    hashed = spark.read.parquet(f"{folder}/hashed")
    hashed.where("group_key is not null").groupBy("group_key").agg(
        F.count("*").alias("group_size"), F.min(F.struct((-F.col("chars")).alias("chars"), "id")).alias("first"),
    ).where("group_size > 1").select("group_key", "group_size", F.col("first.id").alias("keep_id")).write.parquet(
        f"{folder}/groups")
    alone = F.concat(F.lit("alone "), F.xxhash64("id").cast("string"))
    grouped = hashed.withColumn("group_key", F.coalesce("group_key", alone)).join(
        spark.read.parquet(f"{folder}/groups"), "group_key", "left")
    in_group = F.col("group_size").isNotNull()
    return grouped.select(
        F.col("id").alias(id_col),
        F.when(in_group, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (~in_group | F.col("keep_id").eqNullSafe(F.col("id"))).alias("kept"),
        *[F.col(f"carry_{name}").alias(name) for name in carry],
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, as ``exact_duplicates`` chooses.

    Rows are told apart by keys of their own, so a repeated or missing id takes
    no other text with it; a row with an id goes before one without.
    """
    rows = with_row_keys(docs, id_col)
    found = exact_duplicates(rows, ROW, text_col)
    return without_rows(rows, found.where("not kept"))
