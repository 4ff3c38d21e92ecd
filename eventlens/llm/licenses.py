"""Texts and notices of known licences, found by the digest of their canonical wording."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.license_texts import DIGESTS, known_wordings
from eventlens.sources.tables import read_table

# The rest is matched against canonical words. Licences speak of copyright themselves, and any of their words can
# start a line; so beyond the opening lines, only what no licence says counts as a statement of copyright.
STATEMENT = r"(?m)^ ?(?:copyright (?:c |\d{4}|yyyy )|c (?:copyright |\d{4})|all rights reserved ?$).*$"
TITLE_WORDS = (
    "the|mit|isc|expat|x11|bsd|0bsd|zero|free|new|revised|modified|simplified|open|source|software|internet|systems"
    "|consortium|0|2|3|two|three|clause|license")
OPENING_LINE = rf"(?m)\G\s*+(?:(?:copyright|c|all rights reserved)\b.*|(?:(?:{TITLE_WORDS})\b ?){{1,9}})$"
# What differs between editions of the GNU licences, and the line to fill in that they end with
GNU_DETAILS = (
    r"\bcopyright\s+c\s+(?:(?:\d{4}\s+){1,9}free\s+software\s+foundation\s+inc\b(?:\s+http\s+fsf\s+org\b)?"
    r"|(?:year|19yy|yyyy)\s+(?:name\s+of\s+author|your\s+name)\b)"
    r"|\b(?:51\s+franklin|59\s+temple|675\s+mass)\s[\w\s]{1,60}?\susa\b")
# BSD licences name their owner in several places and number their conditions or not. Each pattern has the wording that
# stands for it
WORDS = r"(?:\S+\s+){1,20}?"
BSD_MARK = r"redistribution\s+and\s+use\s+in\s+source\b"
BSD_DETAILS = {
    r"\b(?:[1-4]|[a-d]|i{1,3}|o)\s+(?=(?:redistributions\s+(?:of|in)|neither\s+the\s+names?|the\s+names?\s+of)\b)": "",
    rf"\bneither\s+the\s+names?\s+of\s+{WORDS}nor\s+the\s+names\s+of\s+(?:\S+\s+){{0,3}}?contributors\s+may\b": "no owner may",
    rf"\bthe\s+names?\s+of\s+{WORDS}may\s+not\b": "no owner may",
    rf"\bprovided\s+by\s+{WORDS}as\s+is\b": "provided as is",
    rf"\bin\s+no\s+event\s+shall\s+{WORDS}be\s+liable\b": "no owner is liable",
}
# Spellings that mean the same, each with the one that stands for it. Words are split rather than joined,
# because a line can end at a hyphen
SPELLINGS = {
    r"\blicence": "license",
    r"\bsub-?licen[sc]": "sub-licens",
    r"\bnoninfring": "non-infring",
    r"\bcopyright([^\p{L}\p{N}]+)owner": "copyright$1holder",
    r"\bwhilst\b": "while",
    r"\bfavour": "favor",
    r"\bhttps://": "http://",
    "©": "(c)",
}


def canonical(text: Column) -> Column:
    """Lower-case words without punctuation or variant spellings; line breaks stay."""
    text = F.lower(text)
    words = "|".join(f"(?:{pattern})" for pattern in SPELLINGS)
    changed = text
    for pattern, spelling in SPELLINGS.items():
        changed = F.regexp_replace(changed, pattern, spelling)
    text = F.when(text.rlike(words), changed).otherwise(text)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def body(wording: Column) -> Column:
    """A canonical text without its title, statements of copyright and names of owners, however its lines are broken."""
    text = F.regexp_replace(wording, OPENING_LINE, "")
    for pattern in (GNU_DETAILS, STATEMENT):
        text = F.regexp_replace(text, pattern, "")
    alike = text
    for pattern, common in BSD_DETAILS.items():
        alike = F.regexp_replace(alike, pattern, common)
    # looks at the given text, so that the changed one is worked out only once
    return F.when(wording.contains("redistribution") & wording.rlike(BSD_MARK), alike).otherwise(text)


def _digest(passage: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(passage, r"\s+", " ")), 256)


def known_digests(spark: SparkSession, wordings: Sequence[tuple[str, str]]) -> DataFrame:
    """``license`` and ``digest`` of every known wording, each digest once."""
    known = spark.createDataFrame(list(wordings), "license string, wording string")
    return known.groupBy(_digest(body(canonical(F.col("wording")))).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, wordings: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """One row per match: ``doc_id``, ``line`` and ``license``.

    A document matches as a whole (``line`` is 0) or by a single line, counted
    from 1. Case, punctuation, spacing and variant spellings make no difference, nor
    do titles, copyright statements and line breaks in a whole text. Null and empty texts match nothing. Repeated rows match alike;
    other columns are ignored. ``wordings`` are pairs of a licence and its text.
    """
    spark = docs.sparkSession
    known = known_digests(spark, wordings or known_wordings())
    if not wordings:
        longer = [(digest, license) for license, digests in DIGESTS.items() for digest in digests]
        known = known.unionByName(spark.createDataFrame(longer, "digest string, license string"))
    text = canonical(F.col("text"))
    passages = docs.select("doc_id", text.alias("wording")).select(
        "doc_id", F.posexplode(F.concat(F.array(body(F.col("wording"))), F.split("wording", "\n", -1))).alias("line", "passage"))
    return passages.withColumn("digest", _digest(F.col("passage"))).join(F.broadcast(known), "digest").select(
        "doc_id", "line", "license")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return find_licenses(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
