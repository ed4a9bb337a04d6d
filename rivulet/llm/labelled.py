"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training: its id's checksum decides."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents that are
    not held out, chosen by the hash of their id.  Null labels are left out.

    The chosen labels are bounded by ``rows``, so they are broadcast and the
    texts stay where they are read.
    """
    chosen = labels.select(F.col(id_col).alias("label_id"), F.col(label).cast("double").alias("label")).where(
        F.col("label").isNotNull() & F.col("label_id").isNotNull() & ~held_out("label_id"))
    chosen = chosen.orderBy(F.xxhash64("label_id"), "label_id", "label").limit(rows)
    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "label_id").select("text", "label")
