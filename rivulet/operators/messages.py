"""XML messages inside inbound files."""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

ROOT = "msg"
FIELDS = "is_message boolean, msg_id string, amt string, ref string"


def _child_text(message: ElementTree.Element, name: str) -> str | None:
    child = message.find(name)
    return None if child is None else "".join(child.itertext())


def read_message(content: bytes | None) -> tuple[bool, str | None, str | None, str | None]:
    """Whether the bytes are one XML message, its id, amount and reference."""
    try:
        message = ElementTree.fromstring((content or b"").decode("utf-8", "replace"))
    except (ElementTree.ParseError, ValueError):
        return False, None, None, None
    if message.tag != ROOT:
        return False, None, None, None
    return True, message.get("id"), _child_text(message, "amt"), _child_text(message, "ref")


def read_messages(files: DataFrame) -> DataFrame:
    """The message in each file: file_path, is_message, msg_id, amt and ref.

    A message is one well-formed XML document with the root ``msg``; anything
    else gives false and nulls.  Absent attributes and elements are null, empty
    ones ''; of several equal elements the first counts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.bool_(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            found = [read_message(c.as_py()) for c in batch.column(1)]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["file_path", "is_message", "msg_id", "amt", "ref"])

    return files.select("file_path", "content").mapInArrow(read, f"file_path string, {FIELDS}")
