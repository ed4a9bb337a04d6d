"""Token ids of a corpus in binary files, in the order of document ids.

A file holds the ids of its documents as Simple-8b words (see ``simple8b``), and
after them, so that it can be written in one go:

- the documents: an Arrow stream with ``id`` and ``n_tokens``,
- the blocks: for each the number of words before it, as unsigned 64-bit numbers,
- the number of words, the bytes of the documents part and the number of blocks,
  as unsigned 64-bit numbers, and the eight bytes ``MAGIC``.

Every document begins a block, so a reader can fetch any document, or any part
of one, without the rest.  All numbers are little-endian.

Beside the files lies a table ``index`` with a row per file.  A task that runs
again writes a new file, and only files that the table names belong to the
corpus, so lost executors leave no copies in it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.arrow_text import text_slices
from rivulet.llm.simple8b import BLOCK, pack, unpack

MAGIC = b"TOKENS8B"
# Distinct pieces of text whose ids a process remembers, and pieces encoded by one call.
REMEMBERED = 1 << 19
TOGETHER = 1000
# A letter that stays one in lower case, and a punctuation mark that is no part of a special token.
MARK_AFTER_LETTER = r"([A-Z\p{Ll}])([!-&(-;=?@\[-`{}~])"
# Ids that a reader holds at a time, but for longer documents.
READ_IDS = 1 << 20

class PieceEncoder:
    """Encodes texts with each distinct piece of text encoded once.

    For tokenizers that drop white space, never join what it parts, and part
    letters from the punctuation marks after them.
    """

    def __init__(self, tokenizer: Tokenizer, remembered: int = REMEMBERED):
        self.tokenizer, self.remembered = tokenizer, remembered
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]

    def _encode_together(self, pieces: list[str]) -> None:
        """Encode pieces as the lines of one text; offsets tell whose each id is."""
        found = self.tokenizer.encode("\n".join(pieces), add_special_tokens=False)
        starts = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        at = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        self.ids.append(np.array(found.ids, np.int64))
        self.ends.append(self.ends[-1][-1] + np.searchsorted(at, starts[1:]))

    def _places_of(self, pieces: list[str]) -> np.ndarray:
        if len(self.places) > self.remembered:
            self._forget()
        new = [p for p in pieces if p not in self.places]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        for first in range(0, len(new), TOGETHER):
            self._encode_together(new[first:first + TOGETHER])
        return np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        pieces = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, MARK_AFTER_LETTER, r"\1 \2"))
        coded = pieces.flatten().dictionary_encode()
        places = self._places_of(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        known, known_ends = np.concatenate(self.ids), np.concatenate(self.ends)
        self.ids, self.ends = [known], [known_ends]
        taken = known_ends[places + 1] - known_ends[places]
        ends = np.concatenate([[0], np.cumsum(taken)])
        ids = known[np.repeat(known_ends[places] - ends[:-1], taken) + np.arange(ends[-1])]
        return ids, np.diff(ends[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()])


_loaded: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept by each process from task to task.
    Spark runs one task per core, so the library is kept from starting threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _loaded:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[path] = PieceEncoder(tokenizer)
    return _loaded[path]


def write_token_files(docs: DataFrame, path: str, folder: str, end_id: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text", files: int | None = None) -> None:
    """Encode every text and write the ids to files under ``folder``.

    ``path`` names a file of the tokenizers library, which every executor must
    have, for a tokenizer of the kind that ``PieceEncoder`` describes; special tokens
    written in a text are read as such.  ``end_id`` is added to each document.  ``folder``
    must be new and reachable from every executor.  Each task writes one file;
    ``files`` sets their number, which is left to Spark otherwise.

    Null texts count as empty; documents that share an id, or have none, follow
    one another as separate documents, those without an id first; other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("place"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written, offsets, index = _encoder(path), 0, [], []
        part = TaskContext.get().partitionId()
        store, root = FileSystem.from_uri(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
        store.create_dir(f"{root}/files")
        with store.open_output_stream(f"{root}/files/{name}") as file:
            for batch, texts in text_slices(batches):
                ids, lengths = encoder.encode(texts)
                if end_id is not None:
                    ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                words, sizes = pack(ids, lengths)
                file.write(words.tobytes())
                offsets.append(written + np.cumsum(sizes) - sizes)
                written += len(words)
                index.append(pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths)], names=["id", "n_tokens"]))
            if not index:
                return
            documents = pa.BufferOutputStream()
            with pa.ipc.new_stream(documents, index[0].schema) as stream:
                for batch in index:
                    stream.write_batch(batch)
            documents, offsets = documents.getvalue(), np.concatenate(offsets).astype(np.uint64)
            for piece in (documents, offsets.tobytes(), np.array([written, len(documents), len(offsets)], np.uint64).tobytes(), MAGIC):
                file.write(piece)
        tokens = sum(pc.sum(batch.column(1)).as_py() for batch in index)
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([name]), pa.array([tokens])], names=["part", "name", "n_tokens"])

    ordered = rows.repartitionByRange(*[files] * (files is not None), "id", "place").sortWithinPartitions("id", "place")
    ordered.select("id", "text").mapInArrow(write, "part long, name string, n_tokens long").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long", with_tokens: bool = True) -> DataFrame:
    """The documents of ``write_token_files``: the id, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (checksum of its ids as
    unsigned 32-bit numbers) and, if wanted, ``tokens``.
    """
    files = spark.read.parquet(f"{folder}/index")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("name", F.coalesce(before, F.lit(0)).alias("start")).repartition(max(files.count(), 1))
    names = ["id", "start", "n_tokens", "ids_crc32", *["tokens"] * with_tokens]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for name, start in ((n, s) for b in batches for n, s in zip(*(c.to_pylist() for c in b.columns))):
            with store.open_input_file(f"{root}/files/{name}") as file:
                tail = file.read_at(32, file.size() - 32)
                if tail[24:] != MAGIC:
                    raise ValueError(f"{name} is not a complete file of token ids")
                words, index_bytes, blocks = map(int, np.frombuffer(tail[:24], np.uint64))
                documents = pa.ipc.open_stream(file.read_at(index_bytes, 8 * words)).read_all().combine_chunks()
                offsets = np.frombuffer(file.read_at(8 * blocks, 8 * words + index_bytes), np.uint64).astype(np.int64)
                offsets, lengths = np.append(offsets, words), documents["n_tokens"].to_numpy()
                ends = np.concatenate([[0], np.cumsum(lengths)])
                block_ends = np.concatenate([[0], np.cumsum(-(-lengths // BLOCK))])
                at = 0
                while at < len(lengths):
                    to = max(at + 1, int(np.searchsorted(ends, ends[at] + READ_IDS, side="right")) - 1)
                    low, high = offsets[block_ends[at]], offsets[block_ends[to]]
                    ids = unpack(np.frombuffer(file.read_at(8 * (high - low), 8 * low), np.uint64))
                    cuts = ends[at:to + 1] - ends[at]
                    narrow = ids.astype("<u4")
                    sums = [zlib.crc32(narrow[a:b]) for a, b in zip(cuts, cuts[1:])]
                    columns = [documents["id"].slice(at, to - at).combine_chunks(), pa.array(start + ends[at:to]),
                               pa.array(lengths[at:to]), pa.array(sums, pa.int64())]
                    if with_tokens:
                        columns.append(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.astype(np.int64))))
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    at = to

    return files.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long" + ", tokens array<long>" * with_tokens)
