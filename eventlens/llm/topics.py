"""Topics found in the words of a corpus.

Every text becomes a short vector: its words are hashed into a few columns, each word
with a random sign and a weight that falls with the number of texts that use it. Spark's
k-means groups the vectors of all texts. Words aren't translated, so topics of
different languages stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shingles import mix, text_slices, word_hashes
from eventlens.llm.storage import kept

WORD_CELLS = 1 << 16
COLUMNS = 64
TOPICS = 16
SEED = 11
# Vectors have this length and whole numbers as entries, so that distances are exact and a text has one topic wherever it is read
LENGTH = 4096


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's text and cell; a word that a text repeats is listed once."""
    hashes, starts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    cell = (mix(hashes) % np.uint64(WORD_CELLS)).astype(np.int64)
    return np.divmod(np.unique(owner * WORD_CELLS + cell), WORD_CELLS)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task use each cell."""
    counts = np.zeros(WORD_CELLS, dtype=np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            counts += np.bincount(_cells(part.column("text"))[1], minlength=WORD_CELLS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "texts"])


def word_weights(texts: DataFrame) -> np.ndarray:
    """Weight of every cell: the logarithm of how rare it is among all texts."""
    counts = texts.mapInArrow(_count_texts, "cell bigint, texts bigint").groupBy("cell").agg(F.sum("texts").alias("texts"))
    found = counts.toPandas()  # at most WORD_CELLS rows
    weights = np.zeros(WORD_CELLS)
    weights[found["cell"]] = np.log((1 + texts.count()) / found["texts"])
    return weights


def text_vectors(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """A row for each text; zeros for a text without words that tell it from others."""
    owner, cell = _cells(texts)
    spread = mix(cell.astype(np.uint64) + np.uint64(1))
    column = (spread % np.uint64(COLUMNS)).astype(np.int64)
    sign = np.where(spread >> np.uint64(63), 1.0, -1.0)
    sums = np.bincount(owner * COLUMNS + column, sign * weights[cell], len(texts) * COLUMNS).reshape(-1, COLUMNS)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.rint(np.divide(sums * LENGTH, length, out=np.zeros_like(sums), where=length > 0))


def learn_topics(docs: DataFrame, topics: int = TOPICS) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Learn up to ``topics`` topics from every ``text`` of ``docs``.

    Returns ``docs`` with a ``topic`` (int) in place of the text, and a function that
    gives the topic of a text column. Texts without words, and null texts, have no
    topic (null). Equal texts have the same one.
    """
    weights = word_weights(docs.select("text"))
    others = [name for name in docs.columns if name != "text"]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = text_vectors(part.column("text"), weights).astype(np.float32)
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * COLUMNS)
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, others), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], [*others, "vector"])

    points = kept(docs.mapInArrow(vectors, docs.select(*others, F.lit(None).cast("array<float>").alias("vector")).schema))
    worded = points.filter(F.exists("vector", lambda x: x != 0))
    centres = np.zeros((1, COLUMNS))
    if not worded.isEmpty():
        model = KMeans(k=topics, seed=SEED, maxIter=10, featuresCol="features").fit(
            worded.select(array_to_vector("vector").alias("features")))
        centres = np.rint(model.clusterCenters())
    half_norms = (centres ** 2).sum(axis=1) / 2

    def nearest(rows: np.ndarray) -> pa.Array:
        return pa.array((rows @ centres.T - half_norms).argmax(axis=1), pa.int32(), mask=~rows.any(axis=1))

    @F.arrow_udf("int")
    def of_vector(vectors: pa.Array) -> pa.Array:
        return nearest(vectors.flatten().to_numpy().astype(np.float64).reshape(-1, COLUMNS))

    @F.arrow_udf("int")
    def of_text(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.concat_arrays(
            [pa.array([], pa.int32()), *(nearest(text_vectors(part.column("text"), weights)) for part in parts)])

    return points.select(*others, of_vector("vector").alias("topic")), of_text
