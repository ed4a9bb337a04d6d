"""Reading JSON text with one parse per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import is_whole, marked_text, number_as_written
from rivulet.operators.once import select_once

NUMBER_AFTER_KEY = r'"[ \t\r\n]*:[ \t\r\n]*-?[0-9]'


def with_json(df: DataFrame, text: Column, keep: Sequence[str], name: str = "_text", doc: str = "_doc") -> DataFrame:
    """``keep``, the text as ``name``, and its single JSON value as variant
    ``doc``, null when the text is not exactly one JSON value."""
    once = select_once(df, keep, **{name: text})
    parsed = select_once(once, [*keep, name], _marked=F.try_parse_json(marked_text(F.col(name))))
    marked = F.col("_marked")
    return select_once(parsed, [*keep, name], **{doc: F.when(is_whole(marked), F.try_variant_get(marked, "$[0]", "variant"))})


def decode_json(df: DataFrame, text: Column, fields: Sequence[str], keep: Sequence[str] = (), name: str = "_text") -> DataFrame:
    """JSON objects decoded into text columns, nothing dropped.

    Columns: ``keep``, the text as ``name``, the ``fields`` and ``is_object``,
    false when the text is null or not exactly one JSON object (arrays, scalars,
    cut-off input, anything after the object); then all fields are null.

    Keys match case-sensitively; absent keys and JSON null give null; other keys
    are ignored.  A number gives the digits it was written with, without an
    exponent; an array or object gives its JSON text.
    """
    once = select_once(df, keep, **{name: text})
    parsed = select_once(once, [*keep, name], _marked=F.try_parse_json(marked_text(F.col(name))))
    marked, source = F.col("_marked"), F.col(name)
    # One whole JSON value is an object if it begins like one.
    is_object = F.coalesce(is_whole(marked) & F.startswith(F.ltrim(source, F.lit(" \t\r\n")), F.lit("{")), F.lit(False))
    values = F.try_variant_get(marked, "$[0]", f"struct<{', '.join(f'`{f}`: string' for f in fields)}>")
    found = select_once(parsed, [*keep, name], is_object=is_object, _found=F.when(is_object, values))
    numbers = F.struct(*[number_as_written(source, f, F.col("_found")[f]).alias(f) for f in fields])
    read = select_once(found, [*keep, name, "is_object", "_found"], _numbers=F.when(source.rlike(NUMBER_AFTER_KEY), numbers))
    return read.select(*keep, name, *[F.coalesce(F.col("_numbers")[f], F.col("_found")[f]).alias(f) for f in fields], "is_object")
