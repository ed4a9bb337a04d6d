"""Whitening, compared with numpy over all rows at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.whitening import grid_vector, whiten

SCHEMA = "id long, embedding array<float>, x string"


def _rows(count: int = 60, size: int = 5) -> list[tuple]:
    """Made-up vectors; a third of the rows hold the same one."""
    rng = np.random.default_rng(3)
    made = rng.normal(0, 1, (count, size)) @ rng.normal(0, 1, (size, size))
    made[::3] = made[0]
    return [(i, [float(np.float32(x)) for x in v], "extra") for i, v in enumerate(made)]


def _vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return table.select("id", grid_vector(F.col("embedding"), 64, 1_000_000).alias("x"))


def _grid(rows) -> np.ndarray:
    return np.floor(64 * np.array([r[1] for r in rows], np.float64)).astype(np.int64) + 1_000_000


def _plain(fitted: np.ndarray, vectors: np.ndarray):
    near = fitted - fitted.sum(axis=0) / len(fitted)
    values, directions = np.linalg.eigh(near.T @ near / len(fitted))
    order = np.argsort(-values)
    return (vectors - fitted.sum(axis=0) / len(fitted)) @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum()


@pytest.mark.parametrize("count_copies", [True, False])
def test_components_match_numpy(spark, count_copies):
    rows = _rows()
    odd = [(100, None, ""), (101, [1.0, None, 2.0, 3.0, 4.0], ""), (102, [1.0, float("nan"), 2.0, 3.0, 4.0], ""),
           (103, [float("inf"), 1.0, 2.0, 3.0, 4.0], "")]
    found, fit, error = whiten(_vectors(spark, rows + odd + rows[:1]), 4, count_copies)
    found = sorted(found.collect())
    grid = _grid(rows + rows[:1])
    fitted = grid if count_copies else np.unique(grid, axis=0)
    expected, explained = _plain(fitted, _grid(rows))
    assert [r["id"] for r in found] == sorted([r[0] for r in rows] + [0])
    got = np.array([r["whitened"] for r in found[1:]])
    signs = np.sign((got * expected[:, :4]).sum(axis=0))
    assert np.allclose(got, expected[:, :4] * signs, atol=1e-7)
    assert np.allclose(fit.explained, explained[:4]) and fit.rows == len(fitted) and error < 1e-9
    total = fitted.sum(axis=0).astype(object)
    assert [int(r["deviation"]) for r in found[1:]] == [
        int(((len(fitted) * v.astype(object) - total) ** 2).sum()) for v in _grid(rows)]


def test_deviation_is_exact_beyond_64_bits(spark):
    rows = spark.createDataFrame([(1, [0, 2**40]), (2, [2**41 + 1, 5]), (3, [7, 7])], "id long, x array<long>")
    found, _, _ = whiten(rows)
    sums = [2**41 + 8, 2**40 + 12]
    assert {r["id"]: int(r["deviation"]) for r in found.collect()} == {
        i: sum((3 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in ((1, [0, 2**40]), (2, [2**41 + 1, 5]), (3, [7, 7]))}


def test_constant_dimensions_have_no_component(spark):
    rows = spark.createDataFrame([(i, [i, 5, 2 * i]) for i in range(4)], "id long, x array<long>")
    found, fit, error = whiten(rows)
    assert len(fit.explained) == 1 and error < 1e-9
    assert np.allclose(np.abs([r["whitened"][0] for r in sorted(found.collect())]), np.abs(np.arange(4) - 1.5) / np.sqrt(1.25))
    same, fit, _ = whiten(rows.where("id = 1"))
    assert [(r["id"], r["whitened"], int(r["deviation"])) for r in same.collect()] == [(1, [], 0)]


def test_empty_and_ragged_tables(spark):
    empty, fit, error = whiten(_vectors(spark, []))
    assert empty.count() == 0 and error == 0
    with pytest.raises(ValueError, match="same number"):
        whiten(spark.createDataFrame([(1, [1]), (2, [1, 2])], "id long, x array<long>"))
