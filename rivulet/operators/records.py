"""Generic record operators: flattening, renaming, completeness, JSON
encoding, fitting to a declared schema and time windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.time import parse_utc_datetime, utc_text


def flatten_struct(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Promote every field of struct ``col`` to a column, dropping the struct."""
    return df.select(*keep, f"{col}.*")


def pick_fields(df: DataFrame, col: str, *fields: str, keep: Sequence[str] = ()) -> DataFrame:
    """Promote the named fields of struct ``col``."""
    return df.select(*keep, *[F.col(col)[f].alias(f) for f in fields])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection, keeping their order."""
    return df.withColumnsRenamed(dict(mapping))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (all columns when None);
    empty strings count as present."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def encode_json(df: DataFrame, cols: Sequence[str] | None = None, alias: str = "value") -> DataFrame:
    """Each row as a UTF-8 JSON object message, null fields written as
    JSON null rather than left out."""
    payload = F.struct(*(cols or df.columns))
    return df.select(F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias(alias))


def conform_records(df: DataFrame, col: str, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Fit the JSON documents in text column ``col`` to ``schema`` by field
    name, in schema order.  Values are converted with ``try`` casts, so a
    value that does not convert, an absent field or a document that is not
    a JSON object gives null; other fields are ignored."""
    from rivulet.functions.json import parse_document, variant_field, variant_type
    from rivulet.operators.once import select_once

    parsed = select_once(df, keep, _v=parse_document(F.col(col)))
    is_object = F.coalesce(variant_type(F.col("_v")) == "OBJECT", F.lit(False))
    out = []
    for f in schema.fields:
        field = variant_field(F.col("_v"), f.name)
        out.append(F.when(is_object, F.try_variant_get(field, "$", f.dataType.simpleString())).alias(f.name))
    return parsed.select(*keep, *out)


def tumbling_window(text: Column, duration: str) -> Column:
    """Half-open event-time window of ``duration`` aligned to 1970-01-01
    UTC holding a 'yyyy-MM-dd HH:mm:ss' text time; null when the text is
    null or of another form (such rows drop out of a grouping on it when
    filtered)."""
    return F.window(parse_utc_datetime(text), duration)


def window_bounds(df: DataFrame, col: str = "window", as_text: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Window start and end as columns, optionally as UTC text."""
    start, end = F.col(f"{col}.start"), F.col(f"{col}.end")
    if as_text:
        return df.select(*keep, utc_text(start).alias("start"), utc_text(end).alias("end"))
    return df.select(*keep, start.alias("start"), end.alias("end"))
