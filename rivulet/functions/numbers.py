"""Numeric tokens of delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces and sign, then digits, a fraction (.digits) or both, then
# optional spaces.  Group 1 is the sign, group 2 the whole-number digits.
INTEGER_TOKEN = r"^\s*([+-]?)([0-9]*)(?:\.[0-9]+)?\s*$"
HAS_DIGIT = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*$"


def truncated_int(token: Column, target: str = "int") -> Column:
    """A number token truncated toward zero ('181.37' -> 181, '.5' -> 0,
    '-3.9' -> -3); anything else, or a value out of range, gives null."""
    sign = F.regexp_extract(token, INTEGER_TOKEN, 1)
    digits = F.regexp_extract(token, INTEGER_TOKEN, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(token.rlike(HAS_DIGIT), whole.try_cast(target))
