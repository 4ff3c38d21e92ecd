"""Credentials in texts: known patterns first, then strings that look random.

Three patterns find assignments, access keys and long hexadecimal strings. Every
other long string is judged by two character Markov models, one of random
strings and one of words, names and numbers. It counts as a secret if the random
model explains it much better. Both models learn from fixed examples, so a text
is judged alike in any corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.ordinary_strings import STRINGS
from eventlens.sources.tables import read_table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SEPARATORS = "+/_=-"
LEAST_LOG_RATIO = 15.0

_CODES = np.full(128, len(SYMBOLS), dtype=np.int64)
_CODES[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))

SPANS = "array<struct<start:int,kind:int,end:int>>"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every pattern match, ordered by start and kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return found


def transitions(strings: list[str]) -> np.ndarray:
    """How often each symbol follows each other one in ``strings``."""
    n = len(SYMBOLS) + 1
    codes = _CODES[np.frombuffer("\n".join(strings).encode("ascii"), dtype=np.uint8)]
    pairs = codes[:-1] * n + codes[1:]
    return np.bincount(pairs[(codes[:-1] < n - 1) & (codes[1:] < n - 1)], minlength=n * n)


def random_strings(count: int = 20_000, length: int = 32, seed: int = 5) -> list[str]:
    """Labelled examples of random strings, in the alphabets that keys and tokens use."""
    random = np.random.default_rng(seed)
    alphabets = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", SYMBOLS[:62], SYMBOLS[:64])
    return ["".join(row) for alphabet in alphabets
            for row in random.choice(list(alphabet), (count // len(alphabets), length))]


def _log_chances(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each next symbol; pairs that were never seen follow the single symbols."""
    n = len(SYMBOLS) + 1
    counts = counts.reshape(n, n)[:-1, :-1]
    single = counts.sum(axis=0) + 0.5
    return np.log((counts + 5 * single / single.sum()) / (counts.sum(axis=1, keepdims=True) + 5))


def train(ordinary: Iterable[str] | None = None, random: list[str] | None = None) -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of every pair of adjacent symbols.

    ``ordinary`` and ``random`` are labelled examples; each different ordinary string
    counts once. Pairs with a separator say nothing, and a repeated symbol never
    speaks for a random string, so that rules, paths and fillers do not look random.
    """
    ordinary = sorted(set(ordinary or [*STRINGS, *map(str, range(1000))]))
    ratios = _log_chances(transitions(random or random_strings())) - _log_chances(transitions(ordinary))
    separators = [SYMBOLS.index(c) for c in SEPARATORS]
    ratios[separators, :] = ratios[:, separators] = 0
    np.fill_diagonal(ratios, np.minimum(ratios.diagonal(), 0))
    return ratios


def log_ratio(string: str, ratios: np.ndarray) -> float:
    codes = _CODES[np.frombuffer(string.encode("ascii"), dtype=np.uint8)]
    return float(ratios[codes[:-1], codes[1:]].sum())


def _outside(strings: list[re.Match], known: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Those of ``strings`` that overlap none of the ``known`` spans; both are in order of their start."""
    reach, at = 0, 0
    for string in strings:
        while at < len(known) and known[at][0] < string.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach <= string.start():
            yield string


def _judge(ratios: np.ndarray, least: float):
    def spans(text: str) -> list[tuple[int, int, int]]:
        known, strings = known_secrets(text), list(LONG_STRING.finditer(text))
        for string in strings:  # every long hexadecimal string lies in one of these
            known += [(string.start() + m.start(), 2, string.start() + m.end()) for m in HEX_STRING.finditer(string[0])]
        known.sort()
        return sorted(known + [
            (m.start(), 3, m.end()) for m in _outside(strings, known) if log_ratio(m[0], ratios) >= least])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in spans(text or "")]
                          for text in batch.column("text").to_pylist()],
                         pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
            ], ["doc_id", "spans"])

    return judge


def find_secrets(docs: DataFrame, least: float = LEAST_LOG_RATIO) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``start``, ``kind`` and ``end``.

    ``kind`` is a position in ``KINDS``; ends are exclusive and both bounds count
    code points. Pattern matches of different kinds may overlap; strings found by
    their statistics overlap nothing else. A null or empty text has no spans.
    Repeated rows are judged alike; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_judge(train(), least), f"doc_id bigint, spans {SPANS}")


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and a digest of the pattern matches."""
    found = find_secrets(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"))
