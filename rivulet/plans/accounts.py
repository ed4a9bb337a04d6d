"""Jobs over the landed account CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import accounts as A
from rivulet.plans.common import ACCOUNT_CSV
from rivulet.sources.tables import read_table


def account_table(spark: SparkSession, base: str) -> DataFrame:
    """Typed account table with header names and inferred types."""
    return A.read_csv_lines(read_table(spark, base, ACCOUNT_CSV))


def customer_filter(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with Years below 8 and Age exactly 37.

    Types are inferred for the two compared columns only.  They are compared
    as doubles even where inference settles on text for a landing, so a value
    that is not a number simply fails.
    """
    lines = read_table(spark, base, ACCOUNT_CSV)
    fields = A.csv_fields(lines, A.header_columns(A.first_header(lines)))
    inferred = A.infer_types(fields, ["Age", "Years"])
    accounts = A.apply_types(fields, {"Names": "string", **inferred, "Company": "string"})
    accounts = accounts.withColumns({c: F.col(c).try_cast("double") for c in inferred}).select("Names", "Age", "Years", "Company")
    return accounts.where((F.col("Years") < 8) & (F.col("Age") == 37))


def account_ragged_rows(spark: SparkSession, base: str) -> DataFrame:
    """Account lines whose field count differs from the header's."""
    lines = read_table(spark, base, ACCOUNT_CSV)
    expected = len(A.header_columns(A.first_header(lines)))
    return A.ragged_rows(lines, expected)


# Reference statement over the landed tables (DuckDB dialect): fields are
# counted after removing double-quoted sections, which may hold commas.
ACCOUNT_RAGGED_ROWS_SQL = """
SELECT source_file, line_no, fields
FROM (
    SELECT source_file, line_no,
           CAST(len(string_split(regexp_replace(value, '"[^"]*"', '', 'g'), ',')) AS INTEGER) AS fields
    FROM account_csv
    WHERE line_no > 1
)
WHERE fields <> 9
"""
