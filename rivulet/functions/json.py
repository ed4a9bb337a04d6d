"""JSON text: whole values, numbers as they were written, and JSON types."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARK = "end of text"
# Numbers with a larger exponent stay as they were written.
LONGEST_EXPONENT = 1000


def marked_text(text: Column) -> Column:
    """The text as first element of a JSON array that ends with a mark.

    A parser stops after the first value; with a mark behind the text, what
    follows that value would stand before the mark.
    """
    return F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))


def is_whole(marked: Column) -> Column:
    """Whether the variant of a ``marked_text`` holds exactly one value.  An
    object that repeats a key has no single meaning and does not parse."""
    return (F.try_variant_get(marked, "$[1]", "string") == END_MARK) & F.try_variant_get(marked, "$[2]", "variant").isNull()


def single_value(text: Column) -> Column:
    """The variant of a ``marked_text``, or null when the text is not exactly
    one JSON value."""
    marked = F.try_parse_json(marked_text(text))
    return F.when(is_whole(marked), marked)


def _number_pattern(field: str) -> str:
    return f'(?<!\\\\)"{re.escape(field)}"' + r"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)"


def written_as_integer(source: Column, field: str, value: Column) -> Column:
    """Whether the JSON ``source`` holds the number ``value`` under ``field``
    without fraction and exponent, whatever its size."""
    number = F.try_variant_get(value, "$", "double")
    found = F.regexp_extract_all(source, F.lit(_number_pattern(field)), F.lit(1))
    whole = F.exists(found, lambda n: n.rlike(r"^-?[0-9]+\z") & (n.try_cast("double") == number))
    return F.coalesce((variant_type(value) != "STRING") & whole, F.lit(False))


def number_as_written(source: Column, field: str, value: Column) -> Column:
    """The number under ``field`` in the JSON ``source`` as plain decimal text,
    or null when ``value``, the field's text as parsed, is not a number there.

    A parsed number may have lost digits; zeros that end a fraction are left
    out, but for the first place.  A text without escapes
    stands between quotes in the source, so only other values are looked up.
    """
    quoted = value.isNull() | F.contains(source, F.concat(F.lit('"'), value, F.lit('"')))
    pattern = _number_pattern(field)
    first, parsed = F.regexp_extract(source, pattern, 1), value.try_cast("double")
    # An object within may hold the same key, and few numbers have an exponent.
    same = F.filter(F.regexp_extract_all(source, F.lit(pattern), F.lit(1)), lambda n: n.try_cast("double") == parsed)
    number = F.when((first.try_cast("double") == parsed) & ~F.contains(F.lower(first), F.lit("e")), first).otherwise(
        F.get(F.transform(same, plain_number), F.lit(0)))
    return F.when(~quoted & (first != ""), F.regexp_replace(number, r"(\.[0-9]+?)0+\z", "$1"))


def plain_number(number: Column) -> Column:
    """A JSON number as plain decimal text, its exponent written out."""
    exponent = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("int")
    digits = F.regexp_replace(number, r"[eE].*|[-.]", "")
    point = F.char_length(F.regexp_extract(number, r"^-?([0-9]+)", 1)) + exponent
    padded = F.when(point < 1, F.concat(F.repeat(F.lit("0"), 1 - point), digits)).otherwise(
        F.rpad(digits, F.greatest(point, F.char_length(digits)), "0"))
    whole = F.greatest(point, F.lit(1))
    rest = F.substring(padded, whole + 1, F.lit(2**31 - 1))
    moved = F.concat(
        F.when(F.startswith(number, F.lit("-")), "-").otherwise(""),
        F.regexp_replace(F.substring(padded, F.lit(1), whole), "^0+(?=[0-9])", ""), F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    return F.when(F.abs(exponent) <= LONGEST_EXPONENT, moved).otherwise(number)


def strip_document(text: Column) -> Column:
    """Drop one leading U+FEFF byte-order mark and surrounding JSON white space."""
    no_bom = F.regexp_replace(text, "^\uFEFF", "")
    return F.regexp_replace(no_bom, "^[ \t\r\n]+|[ \t\r\n]+$", "")


def variant_type(v: Column) -> Column:
    """The variant's type name: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, VOID..."""
    return F.regexp_extract(F.schema_of_variant(v), "^([A-Z_]+)", 1)


def variant_path(key: str) -> str:
    """The step to ``key`` in the path of a variant."""
    return "." + key if key.isidentifier() else "['" + key.replace("'", "\\'") + "']"


def variant_field(v: Column, key: str) -> Column:
    """The value under ``key`` of a variant object (SQL null when absent)."""
    return F.try_variant_get(v, "$" + variant_path(key), "variant")


def json_members(v: Column) -> Column:
    """The members of a variant object as a map from key to variant, or null
    when it is not an object."""
    return F.when(variant_type(v) == "OBJECT", F.try_variant_get(v, "$", "map<string,variant>"))


def is_json_string(field: Column) -> Column:
    return variant_type(field) == "STRING"


def json_int32(field: Column) -> Column:
    """The value of a JSON number without fraction or exponent that fits 32
    bits, else null."""
    return F.when(variant_type(field) == "BIGINT", F.try_variant_get(field, "$", "int"))


def parse_document(text: Column) -> Column:
    """The single JSON value of ``text`` as a variant, or null when the text
    is not exactly one JSON value (surrounding JSON white space allowed)."""
    return F.try_variant_get(single_value(text), "$[0]", "variant")
