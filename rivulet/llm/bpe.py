"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut in half again and again, the pieces are encoded on their
own, and neighbours are joined as a tree.  At each join a window around the
seam is encoded anew and grown until its outer tokens agree with both sides;
from there on both sides are what encoding the whole text would give.  Texts
beyond ``SPREAD_CHARS`` are cut into pieces for several tasks.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrow_text import text_slices
from rivulet.session import new_run_dir

LEAF_CHARS = 8192
SPREAD_CHARS = 1 << 20
# Outer tokens of a window that must agree on each side of a seam.
AGREE = 3
# How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places where a cut falls between two pieces of that pattern, or well inside one.
SEAM = regex.compile(r"(?<=\S)(?=[ \n])")
INSIDE = regex.compile(
    r"(?<=\p{L}{4})(?=\p{L})|(?<=\p{N}{2})(?=\p{N})|(?<=[^\s\p{L}\p{N}]{2})(?=[^\s\p{L}\p{N}])|(?<=\s{2})(?=\s{2})")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file:
    printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Encoder and decoder for a vocabulary file of the tokenizers library
    whose token ids follow the order of merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.special_text = re.compile("|".join(map(re.escape, self.special)) or "(?!)")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text.  Special tokens written in it are read as such."""
        if len(text) <= LEAF_CHARS:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        cut = self.cut_near(text, len(text) // 2)
        if not 0 < cut < len(text):
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        return self.join(self.encode(text[:cut]), self.encode(text[cut:]))

    def cut_near(self, text: str, place: int) -> int:
        """A place to cut at, near ``place``: between words, else within a long one."""
        found = SEAM.search(text, place, place + LEAF_CHARS // 2) or INSIDE.search(text, place)
        cut = found.start() if found else len(text)
        reach = max(map(len, self.special), default=0)
        for token in self.special_text.finditer(text, max(0, cut - reach), cut + reach):
            if token.start() < cut < token.end():
                return token.end()
        return cut

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring texts together, from those of each."""
        size = 2 * AGREE
        while size < max(len(left), len(right)):
            a, b = left[-size:], right[:size]
            try:
                window = self.encoding.decode_bytes([*a, *b]).decode()
            except UnicodeDecodeError:  # a token at the edge holds part of a character
                size += 1
                continue
            ids = self.encoding.encode_to_numpy(window, allowed_special="all").astype(np.int32)
            starts = size >= len(left) or np.array_equal(ids[:AGREE], a[:AGREE])
            ends = size >= len(right) or np.array_equal(ids[-AGREE:], b[-AGREE:])
            if starts and ends and len(ids) >= 2 * AGREE:
                return np.concatenate([left[:-size], ids, right[size:]])
            size *= 2
        whole = self.encoding.decode_bytes([*left, *right]).decode()
        return self.encoding.encode_to_numpy(whole, allowed_special="all").astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode(errors="replace")


_loaded: dict[str, Tokenizer] = {}


def load(path: str) -> Tokenizer:
    """The tokenizer of a file, read once per process."""
    if path not in _loaded:
        _loaded[path] = Tokenizer(path)
    return _loaded[path]


def _id_lists(each: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, each)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *each])))


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 spread_chars: int = SPREAD_CHARS) -> DataFrame:
    """``id`` and ``tokens`` (an array of ids) of every text.

    ``path`` names the vocabulary file, which every executor must have.  Null
    and empty texts have no tokens.  Repeated rows are each returned; other
    columns are ignored.  Texts of over ``spread_chars`` characters are encoded
    in pieces by several tasks.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    is_long = F.coalesce(F.char_length("text") > spread_chars, F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(path)
        for batch, texts in text_slices(batches):
            ids = _id_lists([tokenizer.encode(t) for t in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(path)
        for batch, texts in text_slices(batches):
            for name, text in zip(batch.column(0), texts.to_pylist()):
                start, piece, row = 0, 0, uuid.uuid4().hex
                while start < len(text):
                    end = tokenizer.cut_near(text, start + spread_chars) if len(text) - start > spread_chars else len(text)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row]), pa.array([name.as_py()], name.type), pa.array([piece], pa.int32()), pa.array([text[start:end]])],
                        names=["row", "id", "piece", "text"])
                    start, piece = end, piece + 1

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(path)
        for batch, texts in text_slices(batches):
            ids = _id_lists([tokenizer.encode(t) for t in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], ids], names=["row", "id", "piece", "tokens"])

    def join(key: tuple, pieces: pa.Table) -> pa.Table:
        tokenizer = load(path)
        found = dict(zip(pieces["piece"].to_pylist(), pieces["tokens"].combine_chunks()))
        each = [found[i].values.to_numpy(zero_copy_only=False) for i in sorted(found)]
        while len(each) > 1:
            each = [tokenizer.join(*each[i:i + 2]) if i + 1 < len(each) else each[i] for i in range(0, len(each), 2)]
        return pa.table({"id": pieces["id"].slice(0, 1), "tokens": _id_lists(each)})

    short = rows.where(~is_long).mapInArrow(encode, f"id {kind}, tokens array<int>")
    # Ids may repeat, so each row gets a key of its own; once written, a task that runs again finds the same.
    folder = new_run_dir(docs.sparkSession, "long_texts")
    rows.where(is_long).mapInArrow(cut, f"row string, id {kind}, piece int, text string").write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder).repartition("row", "piece")
    long = pieces.mapInArrow(encode_pieces, f"row string, id {kind}, piece int, tokens array<int>").groupBy("row").applyInArrow(
        join, f"id {kind}, tokens array<int>")
    return short.unionByName(long).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``encode_texts`` with the decoded ``text`` added."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [tokenizer.decode(t.values.to_numpy(zero_copy_only=False)) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["id", "tokens", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), "tokens")
    return rows.mapInArrow(decode, f"id {kind}, tokens array<int>, text string").withColumnRenamed("id", id_col)
