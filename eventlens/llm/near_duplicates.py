"""Texts that share most of their word sequences.

The Jaccard similarity of two texts is that of their sets of five-word
sequences. MinHash bands find the candidates, full sets decide.

1. Every text is reduced to a fingerprint of its set and one key per band.
   Texts with equal sets form a class and go on as one row.
2. Classes that share a band key meet in a bucket. Of buckets with the same
   members, one is kept.
3. The sets of the members travel to their buckets, which compare them pair by
   pair. Large buckets are cut into blocks, so that no task holds more than two
   blocks and a hot group is shared by many tasks. A pair is counted only in the
   first bucket it shares. A bucket returns a row for each member, not for each pair.
4. Linked classes are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.shingles import BASE, mix, shingle_sets, text_slices
from eventlens.llm.storage import kept
from eventlens.sources.tables import read_table

BLOCK_ROWS = 1024
MATRIX_CELLS = 1 << 22


def choose_bands(threshold: float, recall: float, max_hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    Takes the most rows per band, and so the fewest false candidates, for which
    the bands still fit into ``max_hashes`` hash functions.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        hit = threshold ** rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-hit))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hash functions can't reach a recall of {recall} at {threshold}")
    return best


def _sketcher(words: int, bands: int, rows: int):
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                full = pa.array([len(s) > 0 for s in sets])
                yield _wordless(part.filter(pc.invert(full)))
                part, sets = part.filter(full), [s for s in sets if len(s)]
                if not sets:
                    continue
                flat = np.concatenate(sets)
                starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
                keys = np.zeros((len(sets), bands), dtype=np.uint64)
                for k, (factor, shift) in enumerate(zip(factors, shifts)):
                    least = np.minimum.reduceat(flat * factor + shift, starts)
                    keys[:, k // rows] = keys[:, k // rows] * np.uint64(BASE) + least
                yield pa.RecordBatch.from_arrays([
                    part.column("id"),
                    pa.array(np.add.reduceat(flat, starts).view(np.int64)),
                    pa.array(np.add.reduceat(mix(flat), starts).view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands),
                        pa.array(mix(keys).view(np.int64).ravel())),
                ], ["id", "set_a", "set_b", "keys"])

    return sketch


def _wordless(part: pa.RecordBatch) -> pa.RecordBatch:
    n = part.num_rows
    return pa.RecordBatch.from_arrays(
        [part.column("id"), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int64()))],
        ["id", "set_a", "set_b", "keys"])


def _with_sets(words: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                columns = [part.column(name) for name in ("id", "size", "buckets")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["id", "size", "buckets", "shingles"])

    return add


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two sets share."""
    values, column, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = owners > 1
    place = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    step = max(MATRIX_CELLS // len(sets), 1)
    for start in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [start, start + step])
        held = np.zeros((len(sets), min(step, int(shared.sum()) - start)), dtype=np.float32)
        held[row[a:b], column[a:b] - start] = 1
        total += held @ held.T
    return total


def _distinct(table: pa.Table) -> pa.Table:
    """Rows in order of id, each id and set once."""
    rows = {key: row for row, key in enumerate(zip(table["id"].to_pylist(), table["shingles"].to_pylist()))}
    return (table if len(rows) == table.num_rows else table.take(list(rows.values()))).sort_by("id")


def _comparer(threshold: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        band, _, left, right = (k.as_py() for k in key)
        table = _distinct(table)
        n = table.num_rows
        ids, sizes = table["id"].to_numpy(), table["size"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].to_pylist()]
        lengths = np.array([len(s) for s in sets], dtype=np.float64)
        shared = _overlaps(sets)
        linked = shared / (lengths[:, None] + lengths[None, :] - shared) >= threshold
        np.fill_diagonal(linked, False)
        if left != right:
            block = table["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        earlier: dict[tuple[int, int], list[int]] = {}
        for row, buckets in enumerate(table["buckets"].to_pylist()):
            for bucket in buckets:
                if bucket["band"] < band:
                    earlier.setdefault((bucket["band"], bucket["key"]), []).append(row)
        for rows in earlier.values():
            if len(rows) > 1:
                linked[np.ix_(rows, rows)] = False
        root = np.arange(n)
        while True:
            lowest = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
            lowest = lowest[lowest]
            if (lowest == root).all():
                break
            root = lowest
        links = linked @ sizes
        found = links > 0
        return pa.table({"id": ids[found], "root": ids[root[found]], "links": links[found].astype(np.int64)})

    return compare


def near_duplicate_classes(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    words: int = 5, threshold: float = 0.8, recall: float = 0.9995,
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links`` (bigint).

    ``n_links`` counts the other documents whose similarity is ``threshold`` or
    more. Documents tied by a chain of links share a class, named after its
    smallest id. Words are separated by white space and compared exactly. A
    text of fewer than ``words`` words is compared as a whole; null texts and
    those without words are equal and form one class. Every row counts as a
    document, also one that repeats an id, and texts under one id share its
    class and links. Other columns are ignored; rows without an id are left out.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    sketches = kept(texts.mapInArrow(
        _sketcher(words, bands, rows), "id bigint, set_a bigint, set_b bigint, keys array<bigint>"))
    worded = sketches.filter("keys is not null")
    classes = worded.groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.count("*").alias("size"))

    keys = worded.join(classes, ["id", "set_a", "set_b"]).select(
        "id", "size", F.posexplode("keys").alias("band", "key"))
    buckets = keys.groupBy("band", "key").agg(
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("id")).alias("xor_a"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("xor_b"),
    ).filter("members > 1")
    buckets = buckets.groupBy("members", "xor_a", "xor_b").agg(F.min(F.struct("band", "key")).alias("bucket")).select(
        "bucket.*", "members")
    members = keys.join(buckets, ["band", "key"]).groupBy("id", "size").agg(
        F.collect_set(F.struct("band", "key", "members")).alias("buckets"))

    blocks = F.ceil(F.col("bucket.members") / BLOCK_ROWS).cast("int")
    cells = (
        texts.join(members, "id").select("id", "text", "size", "buckets")
        .mapInArrow(_with_sets(words), "id bigint, size bigint, "
                    "buckets array<struct<band:int,key:bigint,members:bigint>>, shingles binary")
        .withColumn("bucket", F.explode("buckets"))
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), blocks).cast("int"))
        .withColumn("against", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "size", "buckets", "shingles", "block",
                F.col("bucket.band").alias("band"), F.col("bucket.key").alias("key"),
                F.least("block", "against").alias("left"), F.greatest("block", "against").alias("right"))
    )
    links = kept(cells.groupBy("band", "key", "left", "right").applyInArrow(
        _comparer(threshold), "id bigint, root bigint, links bigint"))

    components = connected_components(links.select(F.col("id").alias("node"), F.col("root").alias("other")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        classes.join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("set_a", "set_b", F.coalesce("component", "id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    )
    wordless = sketches.filter("keys is null").select(F.col("id").alias("doc_id"))
    wordless_class = wordless.agg(F.min("doc_id").alias("class_id"), (F.count("*") - 1).alias("n_links"))
    return (
        worded.join(classes, ["set_a", "set_b"]).select(F.col("id").alias("doc_id"), "class_id", "n_links")
        .unionByName(wordless.crossJoin(F.broadcast(wordless_class)))
    )


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and number of near-duplicate links of every document."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
