"""Delimited player lines: typing by position, enrichment and windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.numbers import truncated_int
from rivulet.functions.text import split_text
from rivulet.functions.time import parse_utc_datetime

# The player line layout: field name and type by position.
PLAYER_SCHEMA = (
    ("Id", "int"),
    ("PlayerId", "int"),
    ("PlayerName", "string"),
    ("Player_Fifa_Id", "int"),
    ("Birthday", "string"),
    ("Height", "int"),
    ("Weight", "int"),
)
PLAYER_COLUMNS = tuple(n for n, _ in PLAYER_SCHEMA)


def body_lines(lines: DataFrame) -> DataFrame:
    """Lines of each landed file without its header (line 1) and without
    empty lines; lines of spaces and repeated lines stay."""
    return lines.where((F.col("line_no") != 1) & (F.col("value") != ""))


def decode_delimited(tokens: Column, schema=PLAYER_SCHEMA) -> list[Column]:
    """Token i typed as field i: strings as written, integers truncated
    toward zero; missing or unreadable tokens give null."""
    out = []
    for i, (name, kind) in enumerate(schema):
        token = F.get(tokens, i)
        value = token if kind == "string" else truncated_int(token, kind)
        out.append(value.alias(name))
    return out


def decode_player_lines(body: DataFrame, sep: str = ",", keep=("source_file", "line_no")) -> DataFrame:
    """Type each player line by position; quotes are not interpreted and
    extra tokens are ignored."""
    tokens = body.select(*keep, split_text(F.col("value"), sep).alias("_t"))
    return tokens.select(*keep, *decode_delimited(F.col("_t")))


def player_line_rejects(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Data lines that cannot be typed completely, with the first reason:
    'empty', 'field_count' (not seven tokens) or 'bad_value'."""
    data = lines.where(F.col("line_no") != 1)
    tokens = data.select("source_file", "line_no", "value", split_text(F.col("value"), sep).alias("_t"))
    typed = tokens.select("*", *decode_delimited(F.col("_t")))
    ints = [n for n, k in PLAYER_SCHEMA if k != "string"]
    texts = [n for n, k in PLAYER_SCHEMA if k == "string"]
    bad = F.lit(False)
    for n in ints:
        bad = bad | F.col(n).isNull()
    for n in texts:
        bad = bad | F.coalesce(F.col(n) == "", F.lit(True))
    reason = (
        F.when(F.col("value") == "", F.lit("empty"))
        .when(F.size("_t") != len(PLAYER_SCHEMA), F.lit("field_count"))
        .when(bad, F.lit("bad_value"))
    )
    return typed.select("source_file", "line_no", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def prefix_clashing(left: DataFrame, right: DataFrame, prefix: str = "attr_") -> DataFrame:
    """Rename right-side columns whose names equal a left-side name when
    compared case-insensitively, so the joined table stays unambiguous."""
    taken = {c.lower() for c in left.columns}
    return right.select(*[F.col(c).alias(prefix + c if c.lower() in taken else c) for c in right.columns])


def enrich(left: DataFrame, table: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join of a (streaming or static) frame to a static table.

    Keeps both keys and all columns; repeated keys fan out; null and
    unmatched keys drop.  Catalyst picks the join: a broadcast when the
    table's estimated size is under the broadcast threshold, otherwise a
    sort-merge join whose skewed partitions adaptive execution splits.
    """
    right = prefix_clashing(left, table)
    return left.join(right, F.col(left_key) == F.col(right_key), "inner")


def unmatched(decoded: DataFrame, table: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Lines the enrichment join drops: reason 'no_key' for a null key,
    'no_match' when no table row has it."""
    keys = table.select(F.col(right_key).alias("_k"))
    reason = F.when(F.col(left_key).isNull(), "no_key").otherwise("no_match")
    return decoded.join(keys, F.col(left_key) == F.col("_k"), "left_anti").select(
        "source_file", "line_no", left_key, reason.alias("reason"))


def birthday_window(df: DataFrame, text_col: str = "Birthday", duration: str = "30 days") -> DataFrame:
    """Add ``window`` (start, end) of the UTC tumbling window aligned to
    1970-01-01 that holds the parsed ``text_col``; rows whose text is null or
    not 'yyyy-MM-dd HH:mm:ss' are dropped."""
    ts = parse_utc_datetime(F.col(text_col))
    with_ts = df.select("*", ts.alias("_ts")).where(F.col("_ts").isNotNull())
    return with_ts.select("*", F.window("_ts", duration).alias("window")).drop("_ts")


def window_max(df: DataFrame, value: str = "Height", alias: str = "max_height", text_col: str = "Birthday",
               duration: str = "30 days") -> DataFrame:
    """Largest non-null ``value`` per window of ``text_col``."""
    windowed = birthday_window(df, text_col, duration)
    agg = windowed.groupBy("window").agg(F.max(value).alias(alias))
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), alias
    )


ASSESSED = ("date", "overall_rating", "potential", "preferred_foot", "sprint_speed")


def current_profiles(players: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per distinct decoded player, with the latest assessment.

    Assessments are the ``attributes`` with the player's fifa id, ordered by
    date as text (null first), then id.  Added columns: ``assessments`` (their
    number), ``attr_id`` and the fields of the latest one, ``rating_change``
    since the one before it, and ``best_rating`` of all.  Players without
    assessments stay, as do all who share a fifa id.
    """
    key = "player_fifa_api_id"
    known = attributes.where(F.col(key).isNotNull())
    latest_first = Window.partitionBy(key).orderBy(F.desc_nulls_last("date"), F.desc("id"))
    # Each task keeps only its own two latest per player before the shuffle.
    last_two = known.withColumn("_place", F.row_number().over(latest_first)).where("_place <= 2")
    current = F.struct(F.col("id").alias("attr_id"), *ASSESSED)
    latest = last_two.groupBy(key).agg(
        F.max(F.when(F.col("_place") == 1, current)).alias("_now"), F.max(F.when(F.col("_place") == 2, F.col("overall_rating"))).alias("_before"))
    totals = known.groupBy(key).agg(F.count("*").alias("assessments"), F.max("overall_rating").alias("best_rating"))
    profiles = totals.join(latest, key).select(
        F.col(key).alias("_key"), "assessments", "_now.*", (F.col("_now.overall_rating") - F.col("_before")).alias("rating_change"), "best_rating")
    fields = players.columns
    joined = players.distinct().join(profiles, F.col("Player_Fifa_Id") == F.col("_key"), "left").drop("_key")
    return joined.select(*fields, F.coalesce("assessments", F.lit(0)).alias("assessments"), *joined.columns[len(fields) + 1:])
