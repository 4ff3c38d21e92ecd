"""Allow and block rules for page addresses.

Rules are wildcard patterns over the canonical address, which is a dot, the host
and the path. ``*`` stands for any characters but a slash, ``**`` for any at all.
All patterns are packed into the bits of a few 64-bit words, one bit for each
character, and advance together as the characters of many addresses are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import ascii_lower
from eventlens.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` decides on the addresses it matches; ``site`` is the host and path it stands for."""

    pattern: str
    verdict: str
    site: str | None = None


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host, all its subdomains, and the paths that begin as ``site`` does."""
    return Rule(f"*.{site}**", verdict, site)


PAGE_RULES = (
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
    Rule("**/login**", "block"),
    Rule("**/search/**", "block"),
    Rule("**.jpg", "block"),
    Rule("**.zip", "block"),
)


class Automaton:
    """All patterns at once. Bit i of a state is set while the text read so far reaches character i."""

    def __init__(self, patterns: Sequence[str]):
        tokens = [re.findall(rb"\*\*|\*|[^*]", p.encode(), re.DOTALL) for p in patterns]
        size = sum(1 + sum(t not in (b"*", b"**") for t in p) for p in tokens)
        self.words = max(-(-size // 64), 1)
        moves = np.zeros((256, self.words * 64), dtype=bool)
        stays = np.zeros((256, self.words * 64), dtype=bool)
        begin, self.ends, at = np.zeros(self.words * 64, dtype=bool), [], 0
        for pattern in tokens:
            begin[at] = True
            for token in pattern:
                if token == b"**":
                    stays[:, at] = True
                elif token == b"*":
                    stays[np.arange(256) != ord("/"), at] = True
                else:
                    moves[token[0], at] = True
                    at += 1
            self.ends.append(at)
            at += 1
        pack = lambda bits: np.packbits(bits, axis=-1, bitorder="little").view("<u8")
        self.moves, self.stays, self.begin = pack(moves), pack(stays), pack(begin)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Which pattern (column) matches the whole of which text (row)."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        order = np.argsort(-np.diff(offsets), kind="stable")  # those still being read stay in front
        starts, lengths = offsets[:-1][order], np.diff(offsets)[order]
        state = np.repeat(self.begin[None, :], len(texts), axis=0)
        for k in range(int(lengths[0]) if len(lengths) else 0):
            active = int(np.searchsorted(-lengths, -k, side="left"))
            byte, now = data[starts[:active] + k], state[:active]
            step = now & self.moves[byte]
            moved = step << np.uint64(1)
            moved[:, 1:] |= step[:, :-1] >> np.uint64(63)
            state[:active] = moved | (now & self.stays[byte])
        found = np.empty((len(texts), len(self.ends)), dtype=bool)
        for rule, end in enumerate(self.ends):
            found[order, rule] = (state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1)
        return found


def _judge(rules: Sequence[Rule], default: str):
    ranked = sorted(rules, key=lambda r: (r.site is None, -len(r.site or r.pattern)))
    sites = np.array([r.site for r in ranked] + [None], dtype=object)
    verdicts = np.array([r.verdict for r in ranked] + [default], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton([r.pattern for r in ranked])
        for batch in batches:
            found = automaton.matches(batch.column("address"))
            first = np.where(found.any(axis=1), found.argmax(axis=1), len(ranked))
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], pa.array(sites[first], pa.string()), pa.array(verdicts[first], pa.string()),
            ], ["page_id", "host", "path", "rule", "verdict"])

    return judge


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = PAGE_RULES, default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest site rule that fits decides, else the longest other pattern, else
    ``default``; ``rule`` names the site rule. The host is what stands between
    ``://`` and the next slash, question mark or hash sign, with A to Z in lower
    case; the path goes on to the query or fragment. Both are empty if the url is
    null or has no ``://``. Repeated rows are judged alike; other columns are ignored.
    """
    part = lambda pattern: F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))
    return (
        pages.select(
            "page_id", ascii_lower(part(r"(?s)^.*?://([^/?#]*)")).alias("host"),
            part(r"(?s)^.*?://[^/?#]*([^?#]*)").alias("path"))
        .withColumn("address", F.concat(F.lit("."), "host", "path"))
        .mapInArrow(_judge(rules, default), "page_id bigint, host string, path string, rule string, verdict string")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every stored page."""
    return judge_urls(read_table(spark, base_dir, "pages", ["page_id", "url"]))
