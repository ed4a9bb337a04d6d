"""Text quality from random Fourier features of document statistics.

A dozen statistics describe how a text is written.  Random cosine features
turn ridge regression over them into a Gaussian kernel method whose normal
equations are sums over rows, so partitions add up their parts.  Isotonic
regression on rows kept aside turns the regression's output into a
probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.arrow_text import text_slices
from rivulet.llm.labelled import held_out, labelled_sample

TRAINING_ROWS = 20_000
FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-2
PARTS = 8
THRESHOLD = 0.7
STATISTICS = 15

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, [32, 9, 13]), _BYTES == 10, _BYTES >= 128, np.isin(_BYTES, list(b".,;:?'\"-()")),
    np.isin(_BYTES, list(b"|<>{}[]\\/_=~^")), np.isin(_BYTES, list(b"!#$%&*@+")),
]).astype(float)


def statistics_of(text: str) -> np.ndarray:
    """Length, shares of character classes, and how much the text repeats."""
    raw = text.encode()
    shares = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    words, sentences = raw.split(), raw.replace(b"\n", b".").split(b".")
    distinct = set(words)
    return np.array([
        np.log1p(len(raw)), *shares, np.log1p(len(raw) / (1 + len(words))),
        len(distinct) / (1 + len(words)), len(set(sentences)) / len(sentences),
        np.log1p(len(words) / len(sentences)), sum(map(len, distinct)) / max(1, len(raw)),
    ])


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # outputs at which the calibrated probability is known
    levels: np.ndarray

    def outputs(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.centre) / self.spread) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.outputs(statistics), self.steps, self.levels)


def fourier_features(scaled: np.ndarray) -> np.ndarray:
    """Cosines whose inner products approximate a Gaussian kernel, and a
    constant.  The directions are drawn from a fixed seed."""
    rng = np.random.default_rng(11)
    directions = rng.normal(0, 1 / KERNEL_WIDTH, (scaled.shape[1], FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos(np.clip(scaled, -8, 8) @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(scaled), 1))])


def isotonic(outputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the labels, by pooling neighbours
    that fall; half a label of either kind is added to each pool."""
    order = np.lexsort((labels, outputs))
    pools: list[list[float]] = []
    for x, y in zip(outputs[order], labels[order]):
        pools.append([x, x, y, 1.0])
        while len(pools) > 1 and (pools[-2][2] / pools[-2][3] >= pools[-1][2] / pools[-1][3] or pools[-2][1] == pools[-1][0]):
            _, high, ones, n = pools.pop()
            pools[-1][1:] = [high, pools[-1][2] + ones, pools[-1][3] + n]
    steps = np.array([x for low, high, _, _ in pools for x in (low, high)])
    levels = np.repeat([(ones + 0.5) / (n + 1) for _, _, ones, n in pools], 2)
    return steps, np.maximum.accumulate(levels)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", rows: int = TRAINING_ROWS) -> QualityModel:
    """A model fitted on at most ``rows`` labelled documents, none held out;
    one in five calibrates.  Without labels every score is one half."""
    columns = [f"s{i}" for i in range(STATISTICS)]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            each = np.array([statistics_of(t) for t in texts.to_pylist()])
            part = [zlib.crc32(row.tobytes()) % 5 for row in each]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, each.T), batch.column(1), pa.array(part, pa.int32())], names=[*columns, "label", "part"])

    schema = ", ".join(f"{c} double" for c in columns) + ", label double, part int"
    described_rows = labelled_sample(docs, labels, label, rows, id_col, text_col).mapInArrow(described, schema).persist()
    shape = described_rows.agg(*[f(c) for f in (F.avg, F.stddev_pop) for c in columns]).first()
    if shape[0] is None:
        described_rows.unpersist()
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    centre, spread = np.array(shape[:STATISTICS]), np.maximum(np.array(shape[STATISTICS:]), 1e-6)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for frame in frames:
            x = fourier_features((frame[columns].to_numpy() - centre) / spread)
            total += x.T @ np.column_stack([x, frame["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    # A fixed number of parts, so what reaches the driver stays the same size.
    parts = described_rows.where("part > 0").repartition(PARTS).mapInPandas(sums, "sums binary").collect()
    total = sum(np.frombuffer(p[0]).reshape(FEATURES + 1, -1) for p in parts)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    model = QualityModel(centre, spread, weights, np.zeros(1), np.full(1, 0.5))
    aside = described_rows.where("part = 0").toPandas()
    described_rows.unpersist()
    if len(aside):
        model.steps, model.levels = isotonic(model.outputs(aside[columns].to_numpy()), aside["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: the id, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on).

    Whole texts are described.  A null text counts as empty and is scored by
    its statistics like any other.  Repeated rows are each returned; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            scores = shared.value.scores(np.array([statistics_of(t) for t in texts.to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["id", "score"])

    return rows.mapInArrow(scored, f"id {kind}, score double").select(
        F.col("id").alias(id_col), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
