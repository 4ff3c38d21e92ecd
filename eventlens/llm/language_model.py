"""How likely each text is under a model of word pairs learned from the corpus.

The model is a log-frequency Bloom filter. The count of a word or pair is rounded to a
level on a logarithmic scale, and one entry is stored for every level up to its own. Asking for level 1, 2
and so on until an entry is missing gives the rounded count back, at about a byte and a half for each
pair. The filter consists of cells. Tasks count and build one cell each, and every worker
receives the finished filter, in parts of limited size if it is large.

Next to it stands a plain model of single words with exact counts, as a yardstick.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shingles import BASE, mix, text_slices, word_hashes
from eventlens.llm.storage import kept
from eventlens.sources.tables import read_table

END = np.uint64(0x13198A2E03707344)  # closes every text
FILLER = np.uint64(0xA4093822299F31D0)  # stands for no word
COUNTED_TOKENS = 1 << 21
COMMON_WORDS = 1 << 20


@dataclass(frozen=True)
class Settings:
    """``base`` is that of the logarithmic scale; ``prior`` is how many pairs the single words weigh as much as.

    ``cell_bytes`` of text go into one cell, and at most ``part_bytes`` of the filter to the workers at a time.
    """

    base: float = 1.5
    bits: int = 10
    hashes: int = 6
    prior: float = 200.0
    cell_bytes: int = 1 << 24
    part_bytes: int = 1 << 28

    def level(self, counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(np.log(counts) / math.log(self.base) + 1e-9).astype(np.int64)

    def counts(self) -> np.ndarray:
        """The count that each level stands for: the middle of those it covers."""
        edges = np.ceil(self.base ** np.arange(110) - 1e-6)
        return np.append(0, (edges[:-1] + np.maximum(edges[1:] - 1, edges[:-1])) / 2)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and ends, keys of each with the token before it, and where the texts begin."""
    hashes, starts = word_hashes(pc.ascii_lower(texts))
    words = np.insert(hashes, starts[1:], END)
    before = np.concatenate([[END], words[:-1]])
    return words, mix(before * np.uint64(BASE) + words), starts + np.arange(len(starts))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counter(cells: int):
    """Counts of words and pairs over many texts at a time, one row for each cell."""
    def rows(words: list[np.ndarray], pairs: list[np.ndarray]) -> pa.RecordBatch:
        columns = []
        for keys in (words, pairs):
            found, counts = np.unique(np.concatenate(keys), return_counts=True)
            cell = found % np.uint64(cells)
            order = np.argsort(cell, kind="stable")
            cuts = pa.array(np.searchsorted(cell[order], np.arange(cells + 1, dtype=np.uint64)).astype(np.int32))
            columns += [pa.ListArray.from_arrays(cuts, pa.array(found[order].view(np.int64))),
                        pa.ListArray.from_arrays(cuts, pa.array(counts[order].astype(np.int32)))]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(cells, dtype=np.int32)), *columns],
                                          ["cell", "words", "word_counts", "pairs", "pair_counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, held = [], [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = _tokens(part.column("text"))
                words.append(found[0])
                pairs.append(found[1])
                held += len(found[0])
                if held >= COUNTED_TOKENS:
                    yield rows(words, pairs)
                    words, pairs, held = [], [], 0
        if held:
            yield rows(words, pairs)

    return count


def _places(keys: np.ndarray, level: int, sizes: np.ndarray, hashes: int) -> Iterator[np.ndarray]:
    """The bits, within their cells of ``sizes`` bits, that stand for ``level`` of each key."""
    mixed = mix(keys + np.uint64(level * BASE % (1 << 64)))
    low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
    for i in range(hashes):
        yield (((low + np.uint64(i) * high) & np.uint64(0xFFFFFFFF)) * sizes) >> np.uint64(32)


def _builder(settings: Settings):
    def build(table: pa.Table) -> pa.Table:
        column = lambda name: table[name].combine_chunks().flatten().to_numpy()
        words, word_counts = _summed(column("words").view(np.uint64), column("word_counts").astype(np.int64))
        pairs, pair_counts = _summed(column("pairs").view(np.uint64), column("pair_counts").astype(np.int64))
        keys = np.concatenate([words, pairs])
        levels = settings.level(np.concatenate([word_counts, pair_counts]))
        size = -(-max(int(levels.sum()) * settings.bits, 1) // 8) * 8
        bits = np.zeros(size, dtype=bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            for places in _places(keys, level, np.uint64(size), settings.hashes):
                bits[places.astype(np.int64)] = True
        return pa.table({
            "cell": table["cell"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()),
            "words": pa.array([words.view(np.int64)], pa.list_(pa.int64())),
            "counts": pa.array([word_counts], pa.list_(pa.int64()))})

    return build


class Filter:
    """Some of the cells of a log-frequency Bloom filter."""

    def __init__(self, bits: list[bytes | None], hashes: int):
        """``bits`` has an entry for every cell; those of cells that are elsewhere are None."""
        self.hashes = hashes
        self.bits = np.frombuffer(b"".join(cell or b"" for cell in bits), dtype=np.uint8)
        lengths = np.array([len(cell or b"") for cell in bits], dtype=np.uint64) * np.uint64(8)
        self.sizes, self.starts = lengths, np.cumsum(lengths) - lengths

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level stored for each key, 0 for keys that are unknown or belong to other cells."""
        different, place = np.unique(keys, return_inverse=True)
        found = np.zeros(len(different), dtype=np.uint8)
        cell = (different % np.uint64(len(self.sizes))).astype(np.int64)
        rows = np.flatnonzero(self.sizes[cell] > 0)
        for level in range(1, 255):
            keys, sizes, starts = different[rows], self.sizes[cell[rows]], self.starts[cell[rows]]
            present = np.ones(len(rows), dtype=bool)
            for places in _places(keys, level, sizes, self.hashes):
                bit = starts + places
                present &= (self.bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
            rows = rows[present]
            if not len(rows):
                break
            found[rows] = level
        return found[place]


@dataclass(frozen=True)
class Model:
    """``cells`` has a row for each cell of the filter, with the exact counts of its ``words``."""

    cells: DataFrame
    n_cells: int
    tokens: int
    words: int
    settings: Settings

    def single(self, counts):
        """The chance of a word by itself; takes numbers, arrays or columns."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))

    def parts(self) -> Iterator[Filter]:
        """The whole filter, in parts that each fit the limit."""
        sizes = {r["cell"]: r["size"] for r in self.cells.select("cell", F.octet_length("bits").alias("size")).collect()}
        groups, room = [[]], self.settings.part_bytes
        for cell, size in sorted(sizes.items()):
            if size > room and groups[-1]:
                groups.append([])
                room = self.settings.part_bytes
            groups[-1].append(cell)
            room -= size
        for group in groups:
            bits: list[bytes | None] = [None] * self.n_cells
            if group:
                wanted = self.cells.filter(F.col("cell").between(group[0], group[-1])).select("cell", "bits")
                for row in wanted.toLocalIterator():
                    bits[row["cell"]] = bytes(row["bits"])
            yield Filter(bits, self.settings.hashes)


def learn(texts: DataFrame, settings: Settings = Settings()) -> Model:
    """Count the words and pairs of all ``texts`` (column ``text``). A null text is an empty one, and copies count."""
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_cells = max(-(-size // settings.cell_bytes), 1)
    counted = texts.select("text").mapInArrow(
        _counter(n_cells), "cell int, words array<bigint>, word_counts array<int>, pairs array<bigint>, pair_counts array<int>")
    cells = kept(counted.groupBy("cell").applyInArrow(
        _builder(settings), "cell int, bits binary, words array<bigint>, counts array<bigint>"))
    add = lambda total, count: total + count
    tokens, words = cells.agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), add)), F.sum(F.size("words"))).first()
    return Model(cells, n_cells, tokens or 0, words or 0, settings)


def _marker(part):
    """Add to each text the levels that the cells of ``part`` know of its pairs and words."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words, pairs, starts = _tokens(rows.column("text"))
                levels = part.value.levels(np.concatenate([pairs, words])).reshape(2, -1)
                before = rows.column("levels")
                if before.null_count == 0 and len(before):
                    earlier = np.frombuffer(b"".join(before.to_pylist()), dtype=np.uint8).reshape(-1, 2).T
                    levels = np.maximum(levels, earlier)
                flat = levels.T.tobytes()
                yield rows.set_column(rows.schema.get_field_index("levels"), "levels", pa.array(
                    [flat[2 * a:2 * b] for a, b in zip(starts, starts[1:])], pa.binary()))

    return mark


def _scorer(model: Model, common: np.ndarray, common_counts: np.ndarray):
    """Scores of texts with known levels, and the words whose exact counts must still be looked up.

    ``common`` holds the sorted keys of common words; the last one is a filler.
    """
    single = _plain(model)
    # rounding must not lift a count above that of all tokens
    values, prior = np.minimum(model.settings.counts(), model.tokens), model.settings.prior

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:  # each with a slice of text, as the marker has cut them
            words, _, starts = _tokens(rows.column("text"))
            levels = np.frombuffer(b"".join(rows.column("levels").to_pylist()), dtype=np.uint8).reshape(-1, 2)
            pair, word = values[levels[:, 0]], values[levels[:, 1]]
            before = np.append(word[-1:], word[:-1])  # every text ends with the same token
            chance = (np.minimum(pair, before) + prior * single(word)) / (before + prior)
            place = np.searchsorted(common[:-1], words)
            is_common = common[place] == words
            exact = np.where(is_common, np.log10(single(common_counts[place])), 0)
            rare = np.flatnonzero(~is_common)
            cuts = np.searchsorted(rare, starts).astype(np.int32)
            totals = lambda x: pa.array(np.add.reduceat(x, starts[:-1]))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(np.diff(starts)), totals(is_common.astype(np.int64)),
                totals(exact), totals(np.log10(chance)),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(words[rare].view(np.int64))),
            ], ["doc_id", "n_tokens", "n_common", "common_score", "score", "rare"])

    return score


def _plain(model: Model):
    """The chance of a single word, free of the model's tables so that it can go to the workers."""
    total = model.tokens + 0.5 * (model.words + 1)
    return lambda counts: (counts + 0.5) / total


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Rows ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for ``docs`` (``doc_id``, ``text``).

    Both scores are base-10 logarithms of the text's probability: ``score`` by the pairs of
    words, ``base_score`` by single words with exact counts. Every row comes back; a null text is an empty one,
    which has its end as only token. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("binary").alias("levels"))
    *earlier, last = (_marker(spark.sparkContext.broadcast(part)) for part in model.parts())
    for mark in earlier:
        texts = kept(texts.mapInArrow(mark, "doc_id bigint, text string, levels binary"))

    # at most COMMON_WORDS words have such a share of the tokens
    counts = model.cells.select(F.explode(F.arrays_zip("words", "counts")).alias("word")).select("word.*").toDF("word", "count")
    is_common = F.col("count") >= max(model.tokens / COMMON_WORDS, 2)
    common = counts.filter(is_common).toArrow()
    keys = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    score = _scorer(model, np.append(keys[order], FILLER), np.append(common["count"].to_numpy()[order], 1))
    scored = kept(texts.mapInArrow(
        lambda batches: score(last(batches)),
        "doc_id bigint, n_tokens bigint, n_common bigint, common_score double, score double, rare array<bigint>",
    ).withColumn("row", F.monotonically_increasing_id()))
    log = F.log10(model.single(F.coalesce("count", F.lit(0))))
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts.filter(~is_common), "word", "left")
        .groupBy("row").agg(F.count("count").alias("n_rare"), F.sum(log).alias("rare_score"))
    )
    none = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + none("n_rare")).alias("n_known"),
        (F.col("common_score") + none("rare_score")).alias("base_score"), "score")


def held_out(doc_id: Column) -> Column:
    """Whether the model must not learn from a document, so that its score is a fair one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log-probability of every document, learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    model = learn(docs.filter(~held_out(F.col("doc_id"))))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
