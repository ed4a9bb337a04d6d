"""Toxicity scores from a factorization machine over hashed terms.

The machine learns a weight per term and, through factors per term, a weight
for every pair of terms, so it can tell an insult beside a group's name from
either word alone.  Terms are words and their first letters, which lets
inflected forms share what is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrow_text import split_words, text_slices
from rivulet.llm.labelled import held_out, labelled_sample

TERM_BITS = 20
STEM_LETTERS = 5
MARKS = """.,;:!?"'()[]{}<>|/\\*&%$#@~^_+=-`"""
TRAINING_ROWS = 20_000
LEAST_RATIO = 16.0
THRESHOLD = 0.3


@dataclass
class FactorizationMachine:
    """Score of a text: bias + weights of its terms + weights of their pairs."""

    slots: np.ndarray  # place of each hashed term in the tables; the last place holds zeros
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    @property
    def known(self) -> np.ndarray:
        return self.slots < len(self.weights) - 1

    def scores(self, terms: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
        """``terms`` are known ones, as ``terms_of(texts, self.known)`` gives them."""
        logits, _ = _logits(self, self.slots[terms], owners, texts)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def terms_of(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, and the index of each one's text.
    With ``known``, only terms for which it holds true."""
    words, owners = split_words(texts)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    coded = words.dictionary_encode()
    codes, owners = coded.indices.to_numpy(), owners.astype(np.int64) << TERM_BITS
    digest, mask = xxhash.xxh3_64_intdigest, (1 << TERM_BITS) - 1
    plain = [w.strip(MARKS) for w in coded.dictionary.to_pylist()]
    found = []
    for of_word in (np.fromiter((digest(w) & mask for w in plain), np.int64, len(plain)),
                    np.fromiter((digest("stem " + w[:STEM_LETTERS]) & mask for w in plain), np.int64, len(plain))):
        wanted = slice(None) if known is None else known[of_word][codes]
        found.append(owners[wanted] | of_word[codes[wanted]])
    pairs = np.unique(np.concatenate(found))
    return pairs & mask, pairs >> TERM_BITS


def _logits(m: FactorizationMachine, place: np.ndarray, owners: np.ndarray, texts: int):
    add = lambda values: np.bincount(owners, values, minlength=texts)
    sums = np.stack([add(f[place]) for f in m.factors.T], axis=1)
    squares = add((m.factors ** 2).sum(axis=1)[place])
    return m.bias + add(m.weights[place]) + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums


def telling_terms(terms: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Terms whose texts' labels differ from the rest by more than chance
    (likelihood ratio of at least ``LEAST_RATIO``)."""
    texts = np.bincount(terms, minlength=1 << TERM_BITS).astype(float)
    ones = np.bincount(terms, labels[owners], minlength=1 << TERM_BITS)
    n, all_ones = len(labels), labels.sum()

    def fit_of(ones, texts):
        share = np.clip(ones / np.maximum(texts, 1), 1e-12, 1 - 1e-12)
        return ones * np.log(share) + (texts - ones) * np.log(1 - share)

    ratio = 2 * (fit_of(ones, texts) + fit_of(all_ones - ones, n - texts) - fit_of(all_ones, np.float64(n)))
    return np.flatnonzero((ratio >= LEAST_RATIO) & (texts > 0))


def fit(terms: np.ndarray, owners: np.ndarray, labels: np.ndarray, rank: int = 4, steps: int = 300,
        rate: float = 0.05, shrink: float = 1e-3) -> FactorizationMachine:
    """Fit by Adam steps over all rows on the logistic loss.  Terms that tell
    nothing about the labels keep zero weights, as do terms never seen."""
    used = telling_terms(terms, owners, labels)
    slots = np.full(1 << TERM_BITS, len(used), np.int32)
    slots[used] = np.arange(len(used), dtype=np.int32)
    place = slots[terms]
    place, owners = place[place < len(used)], owners[place < len(used)]
    n, rng = len(labels), np.random.default_rng(7)
    rate_of_ones = (labels.sum() + 0.5) / (n + 1)
    factors = rng.normal(0, 0.01, (len(used) + 1, rank))
    factors[-1] = 0
    m = FactorizationMachine(slots, np.zeros(len(used) + 1), factors, float(np.log(rate_of_ones / (1 - rate_of_ones))))
    if not len(place) or labels.min() == labels.max():
        m.factors[:] = 0
        return m
    moments = [np.zeros((2, *x.shape)) for x in (m.weights, m.factors)]
    size = len(used) + 1
    for step in range(1, steps + 1):
        logits, sums = _logits(m, place, owners, n)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / n
        each = error[owners]
        by_term = np.bincount(place, each, minlength=size)
        pull = np.stack([np.bincount(place, each * s[owners], minlength=size) for s in sums.T], axis=1)
        gradients = (by_term + shrink * m.weights, pull - by_term[:, None] * m.factors + shrink * m.factors)
        for x, g, v in zip((m.weights, m.factors), gradients, moments):
            v[0] += 0.1 * (g - v[0])
            v[1] += 0.01 * (g ** 2 - v[1])
            x -= rate * (v[0] / (1 - 0.9 ** step)) / (np.sqrt(v[1] / (1 - 0.99 ** step)) + 1e-6)
        m.weights[-1], m.factors[-1] = 0, 0
        m.bias -= rate * error.sum()
    return m


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """A machine fitted on at most ``rows`` labelled documents, none of them
    held out.  Their hashed terms are all that reaches the driver."""
    sample = labelled_sample(docs, labels, label, rows, id_col, text_col)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            terms, owners = terms_of(texts)
            ends = np.searchsorted(owners, np.arange(len(texts) + 1))
            packed = [terms[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], names=["terms", "label"])

    found = sample.mapInArrow(hashed, "terms binary, label double").toArrow().sort_by([("terms", "ascending"), ("label", "ascending")])
    each = [np.frombuffer(b, np.int32) for b in found["terms"].to_pylist()]
    if not each:
        return fit(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1))
    owners = np.repeat(np.arange(len(each)), [len(t) for t in each])
    return fit(np.concatenate(each).astype(np.int64), owners, (found["label"].to_numpy() > 0.5).astype(float))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id",
                   text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: the id, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored.  Null and empty texts have no terms and get the
    base rate.  Repeated rows are each returned; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.known
        for batch, texts in text_slices(batches):
            scores = shared.value.scores(*terms_of(texts, known), len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["id", "score"])

    return rows.mapInArrow(scored, f"id {kind}, score double").select(
        F.col("id").alias(id_col), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose toxicity score lies below ``threshold``.

    Each row is judged by its own text where it is read, whatever its id."""
    shared = docs.sparkSession.sparkContext.broadcast(train_toxicity(docs, labels, id_col=id_col, text_col=text_col))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.known
        for batch, texts in text_slices(batches, text_col):
            scores = shared.value.scores(*terms_of(texts, known), len(texts))
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(clean, docs.schema)
