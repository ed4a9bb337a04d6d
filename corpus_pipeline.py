"""The corpus pipeline: from raw documents to the token ids of a training mix.

Each stage works on what the one before it kept, written as Parquet in
between, so a lost executor costs a stage's own work at most.  All stages but
the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import encode_texts
from rivulet.llm.exact_dedup import drop_exact_duplicates
from rivulet.llm.near_dedup import drop_near_duplicates
from rivulet.llm.queries import mixture, vocabulary_path
from rivulet.llm.toxicity import drop_toxic
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, read_table(spark, base, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents drawn to the target weights, each once.  Rows that share
    an id, or have none, stay or go together."""
    chosen = mixture(docs, max_epochs=1).select(F.col("doc_id").alias("chosen")).distinct()
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every document."""
    return encode_texts(docs, vocabulary_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("source mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents under ``base``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, base, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
