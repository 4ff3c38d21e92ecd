"""Vectors turned and scaled so that their components are uncorrelated and vary alike.

The principal axes are those of the different vectors, so copies don't pull them.
No covariance matrix is formed, because that would square the rounding errors.
Instead every task reduces its centred vectors to a triangular matrix by blockwise QR, a few
tasks merge these, and one finds the axes in the last, whose size depends only on the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bidiagonal import principal_axes
from eventlens.llm.storage import kept
from eventlens.llm.vector_search import whole_weights
from eventlens.sources.tables import read_table

COMPONENTS = 16
STEPS = 64
OFFSET = 1_000_000
BLOCK_CELLS = 1 << 20
MERGERS = 64


@dataclass(frozen=True)
class Whitening:
    """``sums`` are the totals of ``count`` different vectors; each column of ``axes`` belongs to one of ``variances``."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apart(self, vectors: np.ndarray) -> np.ndarray:
        """How far whole-number vectors lie from the mean, times ``count``, without rounding."""
        return vectors * self.count - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (self.apart(vectors) / self.count) @ (self.axes / np.sqrt(self.variances))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their ``vector`` as a matrix of ``width`` columns, filled up with zeros."""
    rows = max(BLOCK_CELLS // max(width, 1), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            column = part.column("vector")
            lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
            matrix = np.zeros((part.num_rows, width), dtype=np.int64)
            matrix[np.arange(width) < lengths[:, None]] = values
            yield part, matrix


def _totals(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all vectors, for which it must give an array of one length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix) for _, matrix in _blocks(batches, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    totals = vectors.mapInArrow(add, f"place bigint, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([row["total"] for row in totals.orderBy("place").collect()])


def _triangle(blocks: Iterator[np.ndarray], width: int) -> np.ndarray:
    """The triangular factor of all rows of ``blocks`` taken together."""
    found = np.zeros((width, width))
    for block in blocks:
        found = np.linalg.qr(np.vstack([found, block]), mode="r")
    return found


def _row(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([matrix.ravel()], pa.list_(pa.float64()))], ["cells"])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Find the ``components`` axes along which the rows of ``vectors`` (``vector``: array<bigint>) vary most.

    Every row counts, so leave out copies before. Shorter vectors are filled up with zeros. Axes without any variance are left
    out: there are fewer than ``components`` if the vectors are few, short or all alike.
    """
    count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not count or not width:
        return Whitening(count, np.zeros(width, dtype=np.int64), np.zeros((width, 0)), np.zeros(0), 0.0)
    sums = _totals(vectors, width, lambda matrix: matrix.sum(axis=0), "bigint")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(_triangle(((m * count - sums) / count for _, m in _blocks(batches, width)), width))

    def merged(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rows = (row for batch in batches for row in batch.column("cells"))
        return _triangle((np.array(row.values).reshape(width, width) for row in rows), width)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = merged(batches)
        squares, axes = principal_axes(triangle, components)
        yield _row(np.concatenate([[(triangle ** 2).sum()], squares, axes.ravel()]))

    cells = "cells array<double>"
    solved = (
        vectors.select("vector").mapInArrow(reduce, cells)
        .repartition(MERGERS).mapInArrow(lambda batches: iter([_row(merged(batches))]), cells)
        .repartition(1).mapInArrow(solve, cells).first()["cells"]
    )
    found = (len(solved) - 1) // (width + 1)
    return Whitening(count, sums, np.array(solved[found + 1:]).reshape(width, found),
                     np.array(solved[1:found + 1]) / count, solved[0] / count)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, measured on ``vectors``."""
    k = len(whitening.variances)
    if not k:
        return 0.0

    def measure(matrix: np.ndarray) -> np.ndarray:
        white = whitening.apply(matrix)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    totals = _totals(vectors, len(whitening.sums), measure, "double") / whitening.count
    covariance = totals[k:].reshape(k, k) - np.outer(totals[:k], totals[:k])
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Rows ``vec_id``, ``deviation`` and ``whitened`` (array<double>) for ``vectors`` (``vec_id``, ``vector``: array<bigint>).

    ``deviation`` is the squared distance from the mean times the squared number of fitted vectors, exact;
    it is null where 64 bits can't hold it. Every row comes back, copies and repeated ids too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _blocks(batches, len(whitening.sums)):
            apart = whitening.apart(matrix)
            rough = (apart.astype(np.float64) ** 2).sum(axis=1)
            fits = rough < 2.0 ** 63 * (1 - 1e-9)
            white = whitening.apply(matrix)
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id"), pa.array((apart ** 2).sum(axis=1), mask=~fits),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
            ], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id bigint, deviation bigint, whitened array<double>")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first components of every whitened embedding, one row each, with how much of the variance they explain.

    Embeddings that are null or hold a null or non-finite number are left out. The others are
    rounded down to steps of 1/64 and moved above zero.
    """
    embeddings = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    vectors = whole_weights(embeddings, STEPS).select(
        "vec_id", F.transform("weights", lambda x: x + OFFSET).alias("vector"))
    different = kept(vectors.select("vector").distinct())
    whitening = fit(different)
    explained = (whitening.variances / (whitening.total_variance or 1.0)).tolist()
    return whiten(vectors, whitening).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(whitening.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(identity_error(different, whitening)).alias("identity_error"))
