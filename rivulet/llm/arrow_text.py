"""Helpers for tasks that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one step of a task holds in Python at a time.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batches in pieces of about ``limit`` bytes of text, each with its
    text column (null read as empty).  A longer text is a piece of its own."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and the index of each word's text.

    A-Z are lower-cased; words are runs of characters other than space and
    U+0009 to U+000D.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, owners = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), owners[filled.to_numpy(zero_copy_only=False)]
