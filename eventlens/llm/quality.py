"""Quality scores from learned vectors of words and character sequences.

The model gives every hashed word, pair of adjacent words and short character
sequence a vector, averages the vectors of a text and puts a softmax over the
labels on top. It is trained by stochastic gradient descent on a bounded sample
of labelled texts, in one task that returns only the weights, and then scores
every text where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shingles import BASE, mix, text_slices, word_hashes
from eventlens.sources.tables import read_table

KEEP_SCORE = 0.3


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` bounds the labelled texts that training takes to one machine."""

    sample_rows: int = 2000
    buckets: int = 1 << 15
    dimensions: int = 8
    characters: tuple[int, ...] = (2, 3, 4)
    epochs: int = 8
    rate: float = 4.0
    seed: int = 11


def _grams(texts: pa.Array, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text number of every feature, one kind of feature after another."""
    mask = np.uint64(settings.buckets - 1)
    words, starts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    yield (words & mask).astype(np.int64), owner
    together = owner[1:] == owner[:-1]
    # equal neighbours always meet in the same bucket, whatever the word
    yield (mix((words[1:] ^ words[:-1]) + np.uint64(1)) & mask).astype(np.int64)[together], owner[1:][together]
    strings = [text or "" for text in texts.to_pylist()]
    points = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    for n in settings.characters:
        runs = max(len(points) - n + 1, 0)
        rolled = np.full(runs, n, dtype=np.uint64)
        for k in range(n):
            rolled = (rolled + points[k:k + runs]) * np.uint64(BASE)
        within = owner[:runs] == owner[n - 1:n - 1 + runs]
        yield ((rolled >> np.uint64(40)) & mask).astype(np.int64)[within], owner[:runs][within]


def _counter(settings: Settings):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                pairs = [owner * settings.buckets + bucket for bucket, owner in _grams(part.column("text"), settings)]
                found, counts = np.unique(np.concatenate(pairs), return_counts=True)
                cuts = np.searchsorted(found, np.arange(part.num_rows + 1) * settings.buckets).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("label"),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array((found % settings.buckets).astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(counts.astype(np.float32))),
                ], ["label", "buckets", "counts"])

    return count


def _learner(settings: Settings):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, features = [], []
        for counted in _counter(settings)(batches):
            labels += counted.column("label").to_pylist()
            for buckets, counts in zip(counted.column("buckets"), counted.column("counts")):
                counts = np.array(counts.values)
                features.append((np.array(buckets.values), counts / counts.sum()))
        weights = _descend(labels, features, settings)
        yield pa.RecordBatch.from_arrays([pa.array([weights], pa.list_(pa.float64()))], ["weights"])

    return learn


def _descend(labels: list[int], features: list[tuple[np.ndarray, np.ndarray]], settings: Settings) -> np.ndarray:
    random = np.random.default_rng(settings.seed)
    vectors = random.uniform(-1, 1, (settings.buckets, settings.dimensions)).astype(np.float32) / settings.dimensions
    heads = np.zeros((2, settings.dimensions), dtype=np.float32)
    bias = np.zeros(2, dtype=np.float32)
    order = np.array([i for i in range(len(labels)) if len(features[i][0])], dtype=np.int64)
    steps, done = settings.epochs * len(order), 0
    for _ in range(settings.epochs):
        for i in random.permutation(order):
            buckets, shares = features[i]
            rate = np.float32(settings.rate * (1 - done / steps))
            hidden = shares @ vectors[buckets]
            scores = heads @ hidden + bias
            odds = np.exp(scores - scores.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = error @ heads
            heads -= rate * np.outer(error, hidden)
            bias -= rate * np.float32(0.01) * error
            vectors[buckets] -= rate * np.outer(shares, back)
            done += 1
    return np.append(vectors @ (heads[1] - heads[0]), bias[1] - bias[0]).astype(np.float64)


def train(labelled: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Learn from ``labelled`` (``text``, ``label``: 0 or 1) and return a weight per bucket.

    The caller bounds the rows, as one task learns from all of them; only the
    weights come back. The weight of a bucket is what its vector adds to the
    log-odds of label 1; the last entry is the constant part. Rows without a
    label or without any text are skipped, and a row that occurs twice counts
    twice. With no rows every text scores 0.5.
    """
    learned = (
        labelled.filter("label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))
        .coalesce(1).mapInArrow(_learner(settings), "weights array<double>").toArrow()["weights"].combine_chunks()
    )
    return learned.values.to_numpy() if len(learned) else np.zeros(settings.buckets + 1)


def quality_score(weights: np.ndarray, settings: Settings = Settings()):
    """A function that turns a text column into its score from 0 to 1.

    Null and empty texts get the score of the constant part alone.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            total, count = np.zeros(part.num_rows), np.zeros(part.num_rows)
            for bucket, owner in _grams(part.column("text"), settings):
                total += np.bincount(owner, weights[bucket], part.num_rows)
                count += np.bincount(owner, minlength=part.num_rows)
            odds = np.clip(total / np.maximum(count, 1) + weights[-1], -500, 500)
            scores.append(1 / (1 + np.exp(-odds)))
        return pa.array(np.concatenate(scores))

    return score


def labelled_sample(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Text and quality label of up to ``sample_rows`` documents, spread evenly over the ids.

    Documents whose id has a CRC-32 remainder of 0 modulo 5 are held out.
    """
    chosen = (
        labels.filter("quality in (0, 1)").filter(~held_out(F.col("doc_id")))
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(settings.sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # the order decides what is learned, and ids that repeat in docs must not lift the bound
    return texts.orderBy(F.xxhash64("text"), "doc_id", "label").limit(settings.sample_rows).select("text", "label")


def held_out(doc_id):
    """Whether a document is kept from training, to measure the scores on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learned_score(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()):
    """Train on the labelled ones of ``docs`` and return the scoring function.

    Identical documents get the same score. Other columns of ``docs`` are ignored.
    """
    return quality_score(train(labelled_sample(docs, labels, settings), settings), settings)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document and mark those that were held out from training."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    score = learned_score(docs, read_table(spark, base_dir, "labels", ["doc_id", "quality"]))
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
