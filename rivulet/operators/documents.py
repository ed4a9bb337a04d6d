"""Dropped JSON files: republishing, rejects and typed intake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import (
    json_members,
    strip_document,
    variant_field,
    variant_type,
)
from rivulet.functions.payments import PAYMENT_KEYS
from rivulet.functions.text import glob_to_regex
from rivulet.operators.json_fields import decode_json, with_json
from rivulet.operators.users import users_to_avro

EMPTY = "empty"
NOT_JSON = "not_json"
DOCUMENT_TOPIC = "documents"
LOSSY_NUMBER = r"[0-9][eE][+-]?[0-9]|[0-9.]{38}"


def with_document(drops: DataFrame) -> DataFrame:
    """Add ``_text`` (without byte-order mark and surrounding white space)
    and ``_doc`` (its JSON value or null)."""
    return with_json(drops, strip_document(F.col("content")), drops.columns)


def publish_documents(drops: DataFrame) -> DataFrame:
    """Each file holding exactly one JSON value as a one-line JSON message:
    file_path and value.

    The message is written anew from the parsed value.  Where the file may hold
    a number that a parsed value can't keep (an exponent, or very many digits),
    it is the file's own text without its line breaks, which JSON only allows
    between values.
    """
    docs = with_document(drops).where(F.col("_doc").isNotNull())
    own = F.regexp_replace("_text", r"[ \t]*[\r\n]\s*", "")
    return docs.select("file_path", F.when(F.col("_text").rlike(LOSSY_NUMBER), own).otherwise(F.to_json("_doc")).alias("value"))


def document_messages(drops: DataFrame, topic: str = DOCUMENT_TOPIC) -> DataFrame:
    """The documents of ``publish_documents`` as messages for ``topic``, with
    the path each came from."""
    return publish_documents(drops).select("file_path", F.lit(topic).alias("topic"), F.col("value").cast("binary").alias("value"))


def quiz_questions(drops: DataFrame) -> DataFrame:
    """Questions of the files whose one JSON object has a ``quiz``: an object
    of subjects, each an object of questions by id.

    One row per file, subject and question id.  Absent keys and JSON null
    give null; subjects and entries of another shape give no row.
    """
    subjects = json_members(variant_field(F.col("_doc"), "quiz"))
    by_subject = with_document(drops).select("file_path", F.explode(subjects).alias("subject", "_questions"))
    by_id = by_subject.select("file_path", "subject", F.explode(json_members(F.col("_questions"))).alias("question_id", "_q"))

    def field(key: str, kind: str) -> Column:
        return F.try_variant_get("_q", f"$.{key}", kind).alias(key)

    return by_id.where(variant_type(F.col("_q")) == "OBJECT").select(
        "file_path", "subject", "question_id", field("question", "string"), field("options", "array<string>"), field("answer", "string"))


def document_rejects(drops: DataFrame) -> DataFrame:
    """Files that are not one JSON document: reason 'empty' or 'not_json'."""
    docs = with_document(drops)
    reason = F.when(F.col("_text") == "", F.lit(EMPTY)).when(F.col("_doc").isNull(), F.lit(NOT_JSON))
    return docs.select("file_path", reason.alias("reason")).where(F.col("reason").isNotNull())


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, "([^/]*)$", 1)


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def select_files(files: DataFrame, folder: str | None = None, glob: str | None = None) -> DataFrame:
    """Files lying directly in ``folder`` (any folder when None) whose name
    matches ``glob`` case-sensitively.  No match is an empty result."""
    cond = F.lit(True)
    if folder is not None:
        cond = cond & (parent_folder(F.col("file_path")) == folder.rstrip("/"))
    if glob is not None:
        cond = cond & file_name(F.col("file_path")).rlike(glob_to_regex(glob))
    return files.where(cond)


def payment_documents(drops: DataFrame, folder: str | None = None, glob: str = "payment_*.json") -> DataFrame:
    """Named multi-line payment files as payment records under the wire
    keys; a file that does not parse as an object gives eight nulls."""
    picked = select_files(drops, folder, glob)
    return decode_json(picked, strip_document(F.col("content")), PAYMENT_KEYS, ["file_path"]).select("file_path", *PAYMENT_KEYS)


def documents_to_avro(drops: DataFrame) -> DataFrame:
    """'.json' files validated against the user schema and encoded as bare
    Avro datums; invalid files keep a null value and their reason."""
    picked = drops.where(F.col("file_path").endswith(".json"))
    return users_to_avro(picked, strip_document(F.col("content")), keep=("file_path",))
