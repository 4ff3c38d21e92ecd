"""Lines that many documents repeat.

Every line is hashed once. The hashes are range-partitioned and sorted by document
and position, so that one pass over a range meets the first occurrence of a line, the
one to keep, before all others. The few lines that make up a large share of the corpus
would fill a task each; they stay where they are and are judged by a small table.
What goes back to the documents is a bitmap of the lines to keep, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.columns import ascii_lower
from eventlens.llm.storage import kept
from eventlens.sources.tables import read_table

STRIPPED = " \t\n\x0b\x0c\r"
# A line that makes up more than this share of all lines is common; there can't be more than 1 / COMMON_SHARE
COMMON_SHARE = 0.001


def _in_sorted_ranges(hashes: DataFrame, min_documents: int) -> DataFrame:
    """Occurrences to drop, found in one pass over ranges sorted by line, document and position."""
    line = Window.partitionBy("hash_a", "hash_b")
    return (
        hashes.repartitionByRange("hash_a", "hash_b")
        .sortWithinPartitions("hash_a", "hash_b", F.desc("doc_id"), "position")
        .withColumn("place", F.dense_rank().over(line.orderBy(F.desc("doc_id"))))
        .withColumn("documents", F.max("place").over(line))
        .filter((F.col("place") > 1) & (F.col("documents") >= min_documents))
        .select("doc_id", "position")
    )


def _by_table(hashes: DataFrame, min_documents: int) -> DataFrame:
    """Occurrences to drop of common lines, which are too few to make a large table."""
    keepers = (
        hashes.groupBy("hash_a", "hash_b")
        .agg(F.max("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("documents"))
        .filter(F.col("documents") >= min_documents)
    )
    return (
        hashes.join(F.broadcast(keepers), ["hash_a", "hash_b"]).filter("doc_id < keeper")
        .select("doc_id", "position")
    )


def line_bitmaps(docs: DataFrame, *, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Which lines each document keeps, for documents that lose any.

    Two lines are the same if they agree without white space at the ends and
    without regard to the case of A to Z. A line of ``min_length`` characters or
    more that ``min_documents`` documents hold stays only in the one with the
    largest ``doc_id``. Returns ``doc_id``, ``keep`` (array<bigint>: bit p % 64 of
    entry p / 64 tells whether the line at position p stays; lines past the end
    of the array stay) and ``n_dropped``. Rows without a ``doc_id`` take no part.
    """
    hashes = kept(
        docs.filter("doc_id is not null")
        .select("doc_id", F.posexplode(F.split(ascii_lower(F.col("text")), "\n", -1)).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(STRIPPED)))
        .filter(F.char_length("line") >= min_length)
        .select(F.xxhash64("line").alias("hash_a"), F.xxhash64(F.lit(1), "line").alias("hash_b"), "doc_id", "position")
    )
    # at most 1 / COMMON_SHARE numbers; no line above that share is missed
    common = F.col("hash_a").isin(hashes.stat.freqItems(["hash_a"], COMMON_SHARE).first()[0])
    dropped = (
        _in_sorted_ranges(hashes.filter(~common), min_documents)
        .unionByName(_by_table(hashes.filter(common), min_documents))
        .groupBy("doc_id", F.shiftright("position", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position & 63)")).alias("bits"))
        .groupBy("doc_id").agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"),
            F.max("word").alias("last"), F.sum(F.bit_count("bits")).alias("n_dropped"))
    )
    keep = F.transform(
        F.sequence(F.lit(0), F.col("last")), lambda word: F.bitwise_not(F.coalesce(F.col("words")[word], F.lit(0).cast("bigint"))))
    return dropped.select("doc_id", keep.alias("keep"), F.col("n_dropped").cast("bigint").alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """Rows ``doc`` (all columns of ``docs``), ``text`` (what stays), ``n_lines`` and ``n_dropped``.

    Every row comes back, and lines that stay keep their order and spelling. A
    null text counts as one empty line and comes back empty. Identical rows
    are one document; ``docs`` may have columns of any other name. ``limits`` are
    those of ``line_bitmaps``.
    """
    bitmaps = line_bitmaps(docs, **limits).select(F.col("doc_id").alias("id"), "keep", "n_dropped")
    lines = F.split(F.col("before"), "\n", -1)

    def stays(_: Column, position: Column) -> Column:
        word = F.get("keep", F.shiftright(position, 6))
        return F.coalesce(F.getbit(word, position.bitwiseAND(63)) == 1, F.lit(True))

    return (
        docs.select(F.struct("*").alias("doc"))
        .join(bitmaps, F.col("doc.doc_id") == F.col("id"), "left")
        .withColumn("before", F.coalesce("doc.text", F.lit("")))
        .select(
            "doc",
            F.when(F.col("keep").isNull(), F.col("before"))
            .otherwise(F.concat_ws("\n", F.filter(lines, stays))).alias("text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"))
    )


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that stays."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return without_repeated_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# The same result as document_lines
DOCUMENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT doc_id, position, line, coalesce(doc_id < keeper, false) AS dropped
    FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
