"""Tokens and word counts over text messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import split_text
from rivulet.functions.time import MICROS_PER_SECOND, floor_micros


def explode_tokens(df: DataFrame, text: Column, sep: str = " ", alias: str = "word", keep=()) -> DataFrame:
    """One row per token of ``text`` split on every ``sep``.

    Empty tokens are kept as ''; a null text gives no token, an empty text one
    '' token.  No trimming, case folding or normalization.
    """
    return df.select(*keep, F.explode(split_text(text, sep)).alias(alias))


def token_counts(tokens: DataFrame, token: str = "word") -> DataFrame:
    """Count per distinct token; partial counts combine before the shuffle,
    so a very frequent token does not overload one task."""
    return tokens.groupBy(token).agg(F.count(F.lit(1)).alias("count"))


def bucketed_counts(tokens: DataFrame, ts: str, seconds: int, bucket: str, token: str = "word") -> DataFrame:
    """Token counts per epoch-aligned bucket of ``seconds`` of time ``ts``."""
    start = floor_micros(F.col(ts), seconds * MICROS_PER_SECOND)
    return tokens.groupBy(start.alias(bucket), token).agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int, key: str = "word", count: str = "count") -> DataFrame:
    """The ``k`` highest counts, ties to the smaller key in code-point order,
    with a gapless 1-based rank.  Each task keeps only its own top ``k``."""
    order = [F.desc(count), F.asc(key)]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, count)


def approx_distinct(tokens: DataFrame, token: str = "word", rsd: float = 0.005, alias: str = "words") -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens."""
    return tokens.agg(F.approx_count_distinct(token, rsd).alias(alias))
