"""Identical texts, found through an extendible-hash index on shared files.

Texts are filed under a 64-bit hash. A directory maps the leading bits of the hash to
buckets and doubles until no bucket is overfull. Each owner task reads a range of
buckets, chains the entries whose hashes collide, tells them apart by the bytes of their
digests and decides which document stays. Documents then look up their entry.

Copies are counted where they are read: a slice of the input files one entry per text,
so that a text with very many copies makes a short chain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import kept
from eventlens.sources.tables import read_table

BUCKET_ENTRIES = 100_000
DEEPEST = 16
SLICES = 1024


def _leading_bits(depth: int) -> Column:
    """The first ``depth`` bits of the hash, as a number."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("bigint")


def split_buckets(sizes: dict[int, int], capacity: int, deepest: int = DEEPEST) -> dict[int, int]:
    """The bucket of every cell, given the entries in each cell of the deepest directory.

    Starts with one bucket and doubles the directory as long as a bucket holds
    more than ``capacity`` entries. A bucket is named after its first cell.
    """
    buckets: dict[int, int] = {}
    overfull = {0: sizes}
    for depth in range(deepest + 1):
        split: dict[int, dict[int, int]] = {}
        for prefix, cells in overfull.items():
            if sum(cells.values()) <= capacity or depth == deepest:
                buckets |= dict.fromkeys(cells, prefix << (deepest - depth))
                continue
            for cell, size in cells.items():
                split.setdefault(cell >> (deepest - depth - 1), {})[cell] = size
        overfull = split
    return buckets


def _hashed(docs: DataFrame, hash_of: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", hash_of(text).alias("hash"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _chained(entries: Column) -> Column:
    """Join the entries of one hash that agree in every byte; each different text gives one link of the chain."""
    def link(digest: Column) -> Column:
        same = F.filter(entries, lambda entry: entry["digest"] == digest)
        return F.struct(
            digest.alias("digest"), F.array_max(same["last_id"]).alias("keep_id"),
            F.aggregate(same["copies"], F.lit(0).cast("bigint"), lambda total, copies: total + copies).alias("group_size"))

    return F.transform(F.array_distinct(entries["digest"]), link)


def copy_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES,
               hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per different text: ``bucket``, ``hash``, ``digest``, ``keep_id`` and ``group_size``."""
    entries = kept(
        _hashed(docs, hash_of).withColumn("slice", F.spark_partition_id() % SLICES)
        .groupBy("hash", "digest", "slice").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies")))
    # at most 2 ** DEEPEST rows, whatever the number of documents
    cells = entries.groupBy(_leading_bits(DEEPEST).alias("cell")).count().collect()
    buckets = split_buckets({row["cell"]: row["count"] for row in cells}, capacity)
    directory = docs.sparkSession.createDataFrame(list(buckets.items()), "cell bigint, bucket bigint")
    return kept(
        entries.withColumn("cell", _leading_bits(DEEPEST)).join(F.broadcast(directory), "cell")
        .repartitionByRange(max(1, len(set(buckets.values()))), "bucket", "hash")
        .groupBy("bucket", "hash").agg(F.collect_list(F.struct("digest", "last_id", "copies")).alias("entries"))
        .select("bucket", "hash", F.inline(_chained(F.col("entries"))))
    )


def exact_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES,
                 hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of identical texts the one with the largest ``doc_id`` stays. A null text
    counts as an empty one. If rows repeat an id, all of them are counted and
    all rows with the largest id are marked as kept; a group without any id
    keeps none. Other columns are ignored.
    """
    index = copy_index(docs, capacity, hash_of)
    return _hashed(docs, hash_of).join(index, ["hash", "digest"]).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The copy that stays, and the number of copies, for every document."""
    return exact_copies(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


# The same result as document_copies
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
