"""Named jobs over the landed text tables under ``base``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import decode_tokens, encode_texts
from rivulet.llm.exact_dedup import exact_duplicates, without_white_space
from rivulet.llm.language_model import score_corpus
from rivulet.llm.mixing import mix_sources
from rivulet.llm.near_dedup import near_duplicates
from rivulet.llm.quality import score_quality, train_quality
from rivulet.llm.repeats import remove_repeats
from rivulet.llm.token_files import read_token_files, write_token_files
from rivulet.llm.top_k import exact_top_k, scaled_vector
from rivulet.llm.toxicity import score_toxicity, train_toxicity
from rivulet.llm.whitening import grid_vector, whiten
from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 2
QUERY_EVERY = 100
# The large crawl is one domain, the smaller sources the other.
DOMAINS = {"src0": "crawl"}
MIX_WEIGHTS = {"domain": {"crawl": 1.0, "curated": 3.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
MIX_SHARE = 0.9


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which document of each group of equal texts stays, with text digests."""
    docs = read_table(spark, base, "documents")
    return exact_duplicates(docs, carry={"text_sha256": F.sha2(without_white_space(F.col("text")), 256)})


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    path = vocabulary_path()
    decoded = decode_tokens(encode_texts(read_table(spark, base, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, base, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, base, "labels")))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, base, "documents")
    return score_quality(docs, train_quality(docs, read_table(spark, base, "labels")))


def mixture(docs: DataFrame, max_epochs: int) -> DataFrame:
    """Documents drawn to the target weights, up to a share of all tokens."""
    domain = F.coalesce(F.create_map(*[F.lit(x) for p in DOMAINS.items() for x in p])[F.col("source")], F.lit("curated"))
    return mix_sources(
        docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIX_WEIGHTS,
        F.col("tokens") * MIX_SHARE, max_epochs, seed=17)


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Documents to train on, each up to four times, by domain, language and source."""
    return mixture(read_table(spark, base, "documents"), max_epochs=4)


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = read_table(spark, base, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), scaled_vector(F.col("embedding")).alias("vector"))
    return exact_top_k(rows, rows.where(F.col("id") % QUERY_EVERY == 0), k=10)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, base, "documents"))


def corpus_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus."""
    return score_corpus(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    length = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", length.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one row each.

    ``deviation`` is null where the exact number needs more than 64 bits.
    """
    vectors = read_table(spark, base, "embeddings").select(
        F.col("vec_id").alias("id"), grid_vector(F.col("embedding"), scale=64, offset=1_000_000).alias("x"))
    rows, fit, error = whiten(vectors, components=32)
    explained = F.array(*[F.lit(float(x)) for x in fit.explained]).cast("array<double>")
    each = rows.select("id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's token ids lie in the files written for training,
    with their checksum, as read back from the files."""
    folder = new_run_dir(spark, "token_files")
    docs = read_table(spark, base, "documents")
    write_token_files(docs, vocabulary_path(WORD_VOCABULARY), folder, end_id=END_OF_TEXT)
    return read_token_files(spark, folder, docs.schema["doc_id"].dataType.simpleString(), with_tokens=False).withColumnRenamed(
        "id", "doc_id")
