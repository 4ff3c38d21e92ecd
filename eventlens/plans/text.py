"""Word jobs over stored text lines (``text_lines``).

A line splits on the single space U+0020; trailing empty pieces are removed,
leading and inner empty pieces stay as the empty word, and nothing is trimmed,
case-folded or normalised. Every line counts in full, however long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_pieces
from eventlens.operators.running import running_count
from eventlens.sources.sinks import run_folder, write_and_read
from eventlens.sources.tables import load


def tokens(lines: DataFrame) -> DataFrame:
    """One row per piece of each line: ``line_id, position (0-based), token``."""
    return lines.select("line_id", F.posexplode(split_pieces("value")).alias("position", "token"))


def line_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split every text line into its words, one row per word with its position."""
    return tokens(load(spark, base_dir, "text_lines"))


_TOKENS_SQL = """
WITH p AS (
  SELECT line_id, CASE WHEN value = '' THEN ['']
                       WHEN regexp_replace(value, ' +$', '') = '' THEN []
                       ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS pieces
  FROM text_lines
), t AS (
  SELECT line_id, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS position, unnest(pieces) AS token
  FROM p
)
"""

LINE_TOKENIZE_SQL = _TOKENS_SQL + "SELECT line_id, position, token FROM t"


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct word; partial counts are combined before the shuffle."""
    return tokens(lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def count_words_in_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over plain text files, one line per input line (no line ids needed)."""
    lines = spark.read.text(folder)
    return (lines.select(F.explode(split_pieces("value")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every word over all text lines and write the counts to a table."""
    counts = count_words(load(spark, base_dir, "text_lines"))
    out = out_dir or run_folder(spark, "word_count")
    return write_and_read(counts, f"{out}/counts")


WORD_COUNT_SQL = _TOKENS_SQL + "SELECT token AS word, count(*) AS count FROM t GROUP BY token"


def word_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each word occurrence in (line_id, position) order, the count of that word so far."""
    toks = tokens(load(spark, base_dir, "text_lines")).withColumnRenamed("token", "word")
    counted = running_count(toks, "word", ["line_id", "position"])
    return counted.select("line_id", "position", "word", "running_count")


WORD_RUNNING_COUNT_SQL = _TOKENS_SQL + """
SELECT line_id, position, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM t
"""
