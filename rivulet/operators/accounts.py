"""Landed CSV files (one row per line) read as typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import parse_utc_datetime
from rivulet.operators.once import select_once

# Types tried by inference, narrowest first; a column takes the first type
# every non-null value fits, else string.
INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "boolean")


def header_columns(header_line: str) -> list[str]:
    """Column names of a CSV header line (quotes around a name removed)."""
    names = []
    for raw in header_line.split(","):
        raw = raw.strip()
        if len(raw) >= 2 and raw[0] == raw[-1] == '"':
            raw = raw[1:-1]
        names.append(raw)
    return names


def first_header(lines: DataFrame) -> str:
    """The header text of the landed files (line 1 of a file; every file
    repeats it).  Reads a single row."""
    row = lines.where(F.col("line_no") == 1).select("value").limit(1).collect()
    if not row:
        raise ValueError("no header line found")
    return row[0]["value"]


def _ddl(columns: Sequence[str]) -> str:
    return ", ".join("`" + c.replace("`", "``") + "` STRING" for c in columns)


def csv_fields(lines: DataFrame, columns: Sequence[str], keep=()) -> DataFrame:
    """Data lines (line_no > 1) split into string fields with CSV rules.

    Quoted fields may hold commas and lose their quotes; surplus trailing
    fields are ignored; missing and empty fields are null.
    """
    data = lines.where(F.col("line_no") > 1)
    parsed = select_once(data, keep, _r=F.from_csv(F.col("value"), _ddl(columns), {"mode": "PERMISSIVE"}))
    return parsed.select(*keep, *[F.col("_r")[c].alias(c) for c in columns])


# Text shapes a cast can accept.  Casting is tried only on text of the right
# shape: under ANSI rules a failed cast costs an exception per value.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DOUBLE_TEXT = (
    r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?\s*$"
    r"|^\s*[+-]?(?:NaN|Infinity|Inf)\s*$"
)
BOOLEAN_TEXT = r"^(?i:true|false)$"


def _fits(value: Column, kind: str) -> Column:
    if kind == "timestamp":
        return parse_utc_datetime(value).isNotNull()
    if kind == "boolean":
        return value.rlike(BOOLEAN_TEXT)
    shape = INTEGER_TEXT if kind in ("int", "bigint") else DOUBLE_TEXT
    return F.when(value.rlike(shape), value.try_cast(kind).isNotNull()).otherwise(F.lit(False))


def infer_types(fields: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Per column the narrowest type all its non-null values fit.

    One aggregate pass over the data; only one row of flags reaches the
    driver.
    """
    checks = []
    for i, c in enumerate(columns):
        v = F.col(c)
        checks.append(F.max(v.isNotNull()).alias(f"any_{i}"))
        for kind in INFERRED_TYPES:
            checks.append(F.min(v.isNull() | _fits(v, kind)).alias(f"{kind}_{i}"))
    flags = fields.agg(*checks).collect()[0]
    types = {}
    for i, c in enumerate(columns):
        chosen = "string"
        if flags[f"any_{i}"]:
            for kind in INFERRED_TYPES:
                if flags[f"{kind}_{i}"]:
                    chosen = kind
                    break
        types[c] = chosen
    return types


def apply_types(fields: DataFrame, types: dict[str, str], keep=()) -> DataFrame:
    """Cast string fields to their types; text that does not fit gives null.
    Timestamps are read in UTC from 'yyyy-MM-dd HH:mm:ss'."""
    out = []
    for c, kind in types.items():
        v = F.col(c)
        if kind == "timestamp":
            v = parse_utc_datetime(v)
        elif kind != "string":
            v = v.try_cast(kind)
        out.append(v.alias(c))
    return fields.select(*keep, *out)


def read_csv_lines(lines: DataFrame, types: dict[str, str] | None = None, keep=()) -> DataFrame:
    """Typed table of landed CSV lines with header names and, unless
    ``types`` is given, inferred types."""
    columns = list(types) if types else header_columns(first_header(lines))
    fields = csv_fields(lines, columns, keep)
    return apply_types(fields, types or infer_types(fields, columns), keep)


def csv_field_count(value: Column) -> Column:
    """Number of fields of a CSV line: commas outside double quotes, plus one."""
    unquoted = F.regexp_replace(value, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def ragged_rows(lines: DataFrame, expected: int) -> DataFrame:
    """Data lines whose field count differs from ``expected``."""
    counted = lines.where(F.col("line_no") > 1).select(
        "source_file", "line_no", csv_field_count(F.col("value")).alias("fields")
    )
    return counted.where(F.col("fields") != expected)
