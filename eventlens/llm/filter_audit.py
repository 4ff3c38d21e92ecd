"""What each filter of a corpus takes out, alone, after the others, and on average.

Filters overlap, so what one of them removes depends on which ran before it. A
coalition is a set of filters; its value is the number of documents that any of
its filters removes. The values of all coalitions follow from one small count per
part of the corpus, and everything else follows from these values:

* the step of a filter in some order is the difference of two coalitions,
* its Shapley value, the mean of its steps over all orders, is the Hart-Mas-Colell
  potential of all filters less the potential without it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import kept
from eventlens.sources.tables import read_table

FEWEST_WORDS = 50
LEAST_DISTINCT = 65  # percent of the words
MOST_CAPITALS = 5  # percent of the characters
COUNTS = ("documents", "good", "toxic")


def text_failures(text: Column) -> list[Column]:
    """Whether a text is too short, repeats its words, shouts, or holds symbols of markup and tables."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", F.lit("")))
    return [
        F.size(words) < FEWEST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        100 * capitals > MOST_CAPITALS * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]


def _bits(failures: Sequence[Column]) -> Column:
    """One number with bit i set if filter i removes the row."""
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail the same filters: ``part``, ``failed`` and ``COUNTS``.

    Bits 0 to 3 of ``failed`` are the filters of ``text_failures``; bit 4 says that a
    document with a smaller id has the same text. ``part`` is the source. Of each text,
    only the first document travels on its own, so a text with very many copies fills
    no task. Null texts and sources count as empty ones. Rows that repeat an id and its text
    count as copies of each other; a row without an id comes before all others. A
    document with several labels has a mark if one of them gives it. Other columns are ignored.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda name: F.coalesce(name, F.lit(False)).cast("bigint").alias(name)
    judged = kept(
        docs.select(F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"),
                    F.coalesce("text", F.lit("")).alias("text"))
        .select("id", "part", _bits(text_failures(F.col("text"))).alias("failed"),
                F.unhex(F.sha2("text", 256)).alias("digest"))
        .join(marks, "id", "left")
        .select("id", "part", "failed", "digest", F.lit(1).cast("bigint").alias("documents"), flag("good"), flag("toxic"))
    )
    first = judged.groupBy("digest").agg(F.min(F.struct("id", "part", "failed", *COUNTS)).alias("first")).select("first.*")
    count = lambda rows: rows.groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in COUNTS))
    total, firsts = count(judged), count(first)
    is_copy = F.col("failed").bitwiseOR(1 << 4).alias("failed")
    return (
        total.select("part", is_copy, *COUNTS)
        .unionByName(firsts.select("part", is_copy, *((-F.col(name)).alias(name) for name in COUNTS)))
        .unionByName(firsts)
        .groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in COUNTS))
    )


def _potentials(values: Column, filters: int) -> Column:
    """The potential of every coalition, times the number of orders, which makes it a whole number.

    A coalition's number has a bit for each of its filters, so that its subsets come before it.
    """
    def extend(found: Column, coalition: Column) -> Column:
        smaller = sum((
            F.when(coalition.bitwiseAND(1 << i) != 0, F.get(found, coalition - (1 << i))).otherwise(0)
            for i in range(filters)), math.factorial(filters) * F.get(values, coalition))
        return F.array_append(found, F.call_function("div", smaller, F.bit_count(coalition)))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("bigint")), extend)


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``counts`` has ``part``, ``failed`` (bit i: filter i removes the documents) and
    ``COUNTS``, with each ``failed`` once in a part. ``filters`` has one letter for each bit. Returns ``part``,
    ``filter_order``, ``step`` and the counts of ``document_filters``. Meant for a
    handful of filters: the result has a row for each step of each order.
    """
    n, everyone = len(filters), (1 << len(filters)) - 1
    groups = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("groups"))

    def removed_by_any(name: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(everyone)), lambda coalition: F.aggregate(
            "groups", F.lit(0).cast("bigint"), lambda total, group: total + F.when(
                group["failed"].bitwiseAND(coalition) != 0, group[name]).otherwise(0)))

    def coalition_of(letters: Column) -> Column:
        return _bits([F.contains(letters, F.lit(letter)) for letter in filters])

    valued = groups.select(
        "part", F.aggregate("groups", F.lit(0).cast("bigint"), lambda total, g: total + g["documents"]).alias("size"),
        *(removed_by_any(name).alias(name) for name in COUNTS)
    ).withColumn("potential", _potentials(F.col("documents"), n))
    orders = F.split(F.lit(" ".join(map("".join, permutations(filters)))), " ")
    steps = (
        valued.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
        .withColumn("before", coalition_of(F.substr("filter_order", F.lit(1), F.col("step") - 1)))
        .withColumn("own", coalition_of(F.substr("filter_order", "step", F.lit(1))))
        .withColumn("after", F.col("before") + F.col("own"))
    )
    value = lambda name, coalition: F.get(name, coalition)
    step = lambda name: value(name, F.col("after")) - value(name, F.col("before"))
    without = F.lit(everyone) - F.col("own")
    return steps.select(
        "part", "filter_order", "step",
        (F.col("size") - value("documents", F.col("after"))).alias("kept"),
        step("documents").alias("removed"),
        (value("documents", F.col("own")) - step("documents")).alias("redundant"),
        (value("documents", F.lit(everyone)) - value("documents", without)).alias("unique_fails"),
        step("good").alias("good_lost"), step("toxic").alias("toxic_lost"),
        (value("potential", F.lit(everyone)) - value("potential", without)).alias("shapley"))


def document_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from each source, at every step of every order.

    A: under 50 words. B: few different words. C: many capitals. D: symbols. E: copy of an
    earlier document. Each row tells how many documents are ``kept`` after the step and ``removed`` by it,
    how many fail its filter but were gone already (``redundant``) or fail no other (``unique_fails``),
    how many good and toxic ones it removes, and the filter's Shapley value times the 120 orders.
    """
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "source"])
    return audit_orders(failure_counts(docs, read_table(spark, base_dir, "labels")), "ABCDE")


# The same result as document_filters, by running every order
DOCUMENT_FILTERS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), failing AS (
    SELECT doc_id, part, unnest([
        {'filter': 'A', 'fails': len(words) < 50},
        {'filter': 'B', 'fails': 100 * len(list_distinct(words)) < 65 * len(words)},
        {'filter': 'C', 'fails': 100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 5 * length(text)},
        {'filter': 'D', 'fails': regexp_matches(text, '[#$%&*|]')},
        {'filter': 'E', 'fails': doc_id > min(doc_id) OVER (PARTITION BY text)}], recursive := true)
    FROM worded
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), failed AS (
    SELECT doc_id, part, coalesce(string_agg(filter, '') FILTER (fails), '') AS fails FROM failing GROUP BY ALL
), grouped AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM failed LEFT JOIN labels USING (doc_id) GROUP BY ALL
), met AS (
    SELECT part, filter_order, n, good, toxic, fails,
           coalesce(list_min([instr(filter_order, f) FOR f IN string_split(fails, '') IF f <> '']), 6) AS gone_at
    FROM grouped, orders
), steps AS (
    SELECT part, filter_order, step, substr(filter_order, step, 1) AS own,
           coalesce(sum(n) FILTER (gone_at > step), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (gone_at = step), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (gone_at < step AND contains(fails, substr(filter_order, step, 1))), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (fails = substr(filter_order, step, 1)), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (gone_at = step), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (gone_at = step), 0)::BIGINT AS toxic_lost
    FROM met, (SELECT unnest([1, 2, 3, 4, 5])::INTEGER AS step) GROUP BY part, filter_order, step
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley FROM steps
"""
