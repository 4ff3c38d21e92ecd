"""Prepares a text corpus for training: good, unrepeated, balanced and encoded.

Each stage takes what the one before has kept and returns the columns of the
documents table; the last returns the ids to train on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import mixing, near_duplicates, pieces, quality, repeated_lines
from eventlens.session import output_root
from eventlens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the limit."""
    score = quality.learned_score(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
    return docs.filter(score("text") >= quality.KEEP_SCORE)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return repeated_lines.without_repeated_lines(docs).select(
        *(changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    others = near_duplicates.near_duplicate_classes(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample towards the target shares of sources, languages and topics."""
    return mixing.sampling_chances(docs).filter("kept").select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return pieces.encode_texts(docs, pieces.read_model()).select("doc_id", "ids")


STAGES = [
    ("quality", good_documents),
    ("repeated_lines", unrepeated_lines),
    ("near_duplicates", one_of_each),
    ("mixing", balanced),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
