"""Sampling documents towards target shares of their tokens.

Iterative proportional fitting scales the sampling probability of every
combination of source, language and topic until the expected tokens meet the
target share of each. Each document is then kept or left out by a hash of its id,
so that a second run takes the same ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import kept
from eventlens.llm.topics import learn_topics
from eventlens.session import checkpoint_dir
from eventlens.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
TEMPER = {"source": 0.5, "lang": 0.7, "topic": 0.8}
KEPT_TOKENS = 0.7
# More cells than this are fitted by Spark jobs, which take longer but have no limit
CELLS_IN_MEMORY = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def rake(tokens: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], share: float,
         rounds: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Sampling probability of each cell.

    ``codes`` has a row per cell with its place in each dimension, ``targets``
    the shares of each dimension's values. The expected tokens add up to ``share``
    of all and meet the targets as far as probabilities up to 1 allow.
    """
    chances = np.full(len(tokens), share)
    for _ in range(rounds):
        before = chances.copy()
        for dimension, target in enumerate(targets):
            now = np.bincount(codes[:, dimension], tokens * chances, len(target))
            factor = np.divide(target * share * tokens.sum(), now, out=np.ones(len(target)), where=now > 0)
            chances = np.minimum(chances * factor[codes[:, dimension]], 1.0)
        if np.abs(chances - before).max(initial=0) < tolerance:
            break
    return chances


def _fitted_here(cells: DataFrame, temper: Mapping[str, float], share: float) -> DataFrame:
    """``cells`` with their ``chance``, fitted in memory."""
    rows = cells.collect()
    tokens = np.array([row["tokens"] for row in rows], dtype=float)
    codes = np.empty((len(rows), len(DIMENSIONS)), dtype=np.int64)
    targets = []
    for place, d in enumerate(DIMENSIONS):
        values: dict[str | None, int] = {}
        codes[:, place] = [values.setdefault(row[d], len(values)) for row in rows]
        sums = np.bincount(codes[:, place], tokens, len(values))
        tempered = np.where(sums > 0, sums / max(tokens.sum(), 1), 0) ** temper[d]
        targets.append(tempered / max(tempered.sum(), 1e-300))
    chances = rake(tokens, codes, targets, share)
    return cells.sparkSession.createDataFrame(
        [(*(row[d] for d in DIMENSIONS), float(chance)) for row, chance in zip(rows, chances)],
        ", ".join(f"{d} string" for d in DIMENSIONS) + ", chance double")


def _with_sums(cells: DataFrame, dimension: str, amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all cells that have the same value in ``dimension``."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum(amount).alias(name))
    return cells.join(sums, F.col(dimension).eqNullSafe(F.col("value"))).drop("value")


def fitted_in_tables(cells: DataFrame, temper: Mapping[str, float], share: float,
                     rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with their ``chance``, by the steps of ``rake`` on any number of cells.

    Each step reads the cells from one folder and writes them to another, both
    made here beside the checkpoints. Unlike checkpoints, files tell Spark their real size, by which it
    plans the next step's join.
    """
    spark = cells.sparkSession
    folder = f"{checkpoint_dir(spark)}/mixing-{uuid.uuid4().hex}"
    steps = 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal steps
        steps += 1
        path = f"{folder}/{steps % 2}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = stored(cells.withColumns({"chance": F.lit(float(share)), "before": F.lit(float(share))}))
    for d in DIMENSIONS:
        tempered = F.pow(F.col("tokens") / F.lit(float(max(total, 1))), F.lit(temper[d]))
        whole = cells.groupBy(d).agg(F.sum("tokens").alias("tokens")).agg(F.sum(tempered)).first()[0] or 1.0
        goal = F.pow(F.col("sum") / F.lit(float(max(total, 1))), F.lit(temper[d])) * F.lit(share * total / whole)
        cells = stored(_with_sums(cells, d, F.col("tokens"), "sum").withColumn(f"{d}_goal", goal).drop("sum"))
    for _ in range(rounds):
        for d in DIMENSIONS:
            factor = F.when(F.col("now") > 0, F.col(f"{d}_goal") / F.col("now")).otherwise(1.0)
            changed = {"chance": F.least(F.col("chance") * factor, F.lit(1.0))}
            if d == DIMENSIONS[0]:
                changed["before"] = F.col("chance")
            cells = stored(_with_sums(cells, d, F.col("tokens") * F.col("chance"), "now").withColumns(changed).drop("now"))
        if (cells.agg(F.max(F.abs(F.col("chance") - F.col("before")))).first()[0] or 0) < tolerance:
            break
    return cells.select(*DIMENSIONS, "chance")


def sampling_chances(docs: DataFrame, temper: Mapping[str, float] = TEMPER, share: float = KEPT_TOKENS) -> DataFrame:
    """One row per document: ``doc`` (all its columns), ``topic``, ``tokens``, ``chance`` and ``kept``.

    The target share of a value is its present share to the power ``temper``,
    which lifts rare values and lowers common ones. Every source and language has
    a target of its own, however rare; null counts as a value. Topics are learned
    from the words of ``docs`` and numbered as text. A text without words
    has no tokens and is sampled as its cell is. Rows without an id have a
    chance but are left out. Repeated rows are decided alike; ``docs`` may have
    columns of any other name.
    """
    tokens = word_count(F.col("text")).alias("tokens")
    marked, topic_of = learn_topics(docs.select("text", "source", "lang", tokens))
    cells = kept(marked.withColumn("topic", F.col("topic").cast("string")).groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    counted = docs.select(
        F.struct("*").alias("doc"), "doc_id", "source", "lang", tokens,
        topic_of(F.col("text")).cast("string").alias("topic"))
    if cells.count() <= CELLS_IN_MEMORY:
        table = F.broadcast(_fitted_here(cells, temper, share))
    else:
        table = fitted_in_tables(cells, temper, share)
    table = table.withColumnsRenamed({d: f"{d}_cell" for d in DIMENSIONS})
    same = [F.col(d).eqNullSafe(F.col(f"{d}_cell")) for d in DIMENSIONS]
    number = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / float(1 << 53)
    return counted.join(table, same).select(
        "doc", "topic", "tokens", "chance",
        (F.col("doc_id").isNotNull() & (number < F.col("chance"))).alias("kept"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling chance and decision for every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "source", "lang"])
    return sampling_chances(docs).select("doc.doc_id", "doc.source", "doc.lang", "topic", "tokens", "chance", "kept")
