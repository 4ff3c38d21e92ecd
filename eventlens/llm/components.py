"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventlens.llm.storage import kept


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Tie every ``node`` and its ``other`` ends to the lowest of them."""
    lowest = edges.groupBy("node").agg(F.min("other").alias("low"))
    return edges.join(lowest, "node")


def _state(edges: DataFrame) -> Row:
    """A checksum that tells whether a round has changed anything."""
    return edges.agg(
        F.count("*"), F.bit_xor(F.xxhash64("node", "other")), F.bit_xor(F.xxhash64("other", "node"))
    ).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``node``, ``other``: bigint) with their component.

    Returns ``node`` and ``component``, the component's smallest node, for every
    node but the component's own smallest. Each round ties all neighbours of a
    node to the smallest one, first the larger neighbours and then the smaller,
    which ends in stars after a number of rounds that grows with the logarithm
    of the graph. Loops and repeated edges do no harm; null ends are ignored.
    """
    edges = kept(
        edges.filter("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
    )
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _to_lowest(both).filter("other > node")
            .select(F.col("other").alias("node"), F.least("low", "node").alias("other"))
            .distinct()
        )
        small = _to_lowest(large)
        edges = kept(
            small.select("node", F.col("low").alias("other"))
            .unionByName(small.filter("other > low").select(F.col("other").alias("node"), F.col("low").alias("other")))
            .distinct()
        )
        before, state = state, _state(edges)
        if state == before:
            return edges.select("node", F.col("other").alias("component"))
