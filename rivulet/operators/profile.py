"""Which fields the messages of JSON topics carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import json_members, parse_document, variant_type
from rivulet.functions.text import utf8_text
from rivulet.operators.once import select_once
from rivulet.sources.topics import POSITION


def json_type(value: Column) -> Column:
    """string, number, boolean, null, object or array."""
    name = variant_type(value)
    return (
        F.when(value.isNull() | (name == "VOID"), "null")
        .when(name.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(name))
        .otherwise("number")
    )


def field_profile(envelope: DataFrame) -> DataFrame:
    """Per topic, field and JSON type: how many messages carry the field with
    that type, and their first and last timestamp.

    Copies at one position count once; they are removed after parsing, so the
    shuffle carries field names and types in place of payloads.  An object
    that repeats a key is not read as an object.
    """
    parsed = select_once(envelope, [*POSITION, "timestamp"], _members=json_members(parse_document(utf8_text("value"))))
    fields = F.transform(
        F.map_entries("_members"), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    seen = parsed.where(F.col("_members").isNotNull()).select(*POSITION, "timestamp", fields.alias("_fields"))
    return (
        seen.dropDuplicates(POSITION)
        .select("topic", "timestamp", F.inline("_fields"))
        .groupBy("topic", "field", "json_type")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )
