"""Exact nearest vectors by inner product.

Every query is compared with every vector. Both sides are cut into blocks of a
fixed size, and each pair of blocks is one piece of work. Within it, a query adds
its weights, term by term, to an array with a score for each candidate, guided by
lists of the candidates that have the term. The best of each block are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.tables import read_table

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048
STEPS = 256


def whole_weights(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``vec_id`` and ``weights``: each component times ``steps``, rounded down.

    Leaves out vectors that are null or hold a null or non-finite component.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("weights"))
    )


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, the place of each vector's weights, and all weights. A repeated id keeps its largest vector."""
    ids = table["vec_id"].to_numpy()
    column = table["weights"].combine_chunks()
    offsets, weights = column.offsets.to_numpy(), column.values.to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = sorted(order, key=lambda i: (ids[i], weights[offsets[i]:offsets[i + 1]].tolist()))
        order = np.array([i for i, after in zip(order, [*order[1:], None]) if after is None or ids[after] != ids[i]])
    return ids[order], np.stack([offsets[order], offsets[order + 1]], axis=1), weights


def _postings(places: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, the candidates that have it and their weights."""
    lengths = places[:, 1] - places[:, 0]
    out = []
    for term in range(int(lengths.max(initial=0))):
        rows = np.flatnonzero(lengths > term)
        values = weights[places[rows, 0] + term]
        if (values != 0).mean() > 0.5:
            out.append((slice(None) if len(rows) == len(places) else rows, values))
        else:
            out.append((rows[values != 0], values[values != 0]))
    return out


def _scorer(k: int):
    def score(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and candidates.num_rows:
            ids, places, weights = _rows(candidates)
            postings = _postings(places, weights)
            query_ids, query_places, query_weights = _rows(queries)
            for query, (start, stop) in zip(query_ids, query_places):
                scores = np.zeros(len(ids), dtype=np.int64)
                for (rows, values), weight in zip(postings, query_weights[start:stop]):
                    if weight:
                        scores[rows] += weight * values
                others = ids != query
                kept, scores = (ids, scores) if others.all() else (ids[others], scores[others])
                if len(kept) > k:
                    least = np.partition(scores, len(kept) - k)[len(kept) - k]
                    better = np.flatnonzero(scores > least)
                    chosen = np.concatenate([better, np.flatnonzero(scores == least)[:k - len(better)]])
                    kept, scores = kept[chosen], scores[chosen]
                found.append((np.full(len(kept), query), kept, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return score


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``weights`` (array<bigint>), where a weight
    stands for the term at its position and missing terms count as zero. A query
    isn't compared with the row of its own id. Ties go to the smaller id, and a
    query with fewer than ``k`` others gets them all. Rows that repeat an id are
    one vector, the largest. Scores must fit 64 bits.
    """
    queries, candidates = queries.select("vec_id", "weights"), candidates.select("vec_id", "weights")
    query_blocks = max(math.ceil(queries.count() / QUERY_BLOCK), 1)
    candidate_blocks = max(math.ceil(candidates.count() / CANDIDATE_BLOCK), 1)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("query_block", block(query_blocks)).withColumn("candidate_block", every(candidate_blocks))
    right = candidates.withColumn("candidate_block", block(candidate_blocks)).withColumn("query_block", every(query_blocks))
    best = left.groupBy("query_block", "candidate_block").cogroup(
        right.groupBy("query_block", "candidate_block")
    ).applyInArrow(_scorer(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = whole_weights(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"]))
    return top_matches(vectors.filter("vec_id % 50 = 0"), vectors)


# The same result as nearest_embeddings
NEAREST_EMBEDDINGS_SQL = """
WITH weights AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS w
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum(list_transform(list_zip(q.w, c.w), lambda p: p[1] * p[2]))::BIGINT AS score
    FROM weights q JOIN weights c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, rank, vec_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank FROM scored)
WHERE rank <= 5
"""
