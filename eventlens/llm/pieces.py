"""SentencePiece ids of texts, and texts of ids.

Works on merge-type vocabularies: a text starts as single characters, and the
adjacent pair that makes the best-scored piece is joined first. As no piece
reaches across a space or a line break, texts are cut there and each different
part is encoded once per worker. Every new part is compared with what the
sentencepiece library gives, so a vocabulary that works differently ends in an
error and not in wrong ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shingles import text_slices
from eventlens.sources.tables import read_table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
MOST_PARTS = 600_000
SHORT = 64
NEVER = float("inf")
CLOSING = ",.;:!?\")'"

_PART = re.compile(f"\n[^\n{SPACE}]*|{SPACE}+[^\n{SPACE}]*")


class PieceCodec:
    """Encodes and decodes with one model; remembers the parts it has met."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        library, pieces = self.library, range(self.library.get_piece_size())
        plain = [i for i in pieces if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.costs = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.joints = {piece[k:k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in pieces if library.is_byte(i)}
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach across spaces or line breaks")
        written = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        written |= {i: bytes([byte]) for byte, i in self.bytes.items()}
        self.special = np.array([i not in written for i in pieces])
        self.written = np.frombuffer(b"".join(written.get(i, b"") for i in pieces), dtype=np.uint8)
        self.written_at = np.concatenate([[0], np.cumsum([len(written.get(i, b"")) for i in pieces])])
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.known, self.known_at = array("i"), array("q", [0])
        self.merged: dict[str, bytes] = {}  # bytes cost the garbage collector nothing

    def ids_of(self, part: str) -> array:
        """Ids of ``part``, in which spaces are already written as ``SPACE``.

        Cuts off the closing punctuation where no piece holds it together with the
        word, and merges each different run once.
        """
        end = len(part.rstrip(CLOSING))
        split = 0 < end < len(part) and part[end - 1:end + 1] not in self.joints
        out = array("i")
        for run in (part[:end], part[end:]) if split else (part,):
            ids = self.merged.get(run)
            if ids is None:
                ids = self.merged[run] = array("i", self.merge(run)).tobytes()
            out.frombytes(ids)
        return out

    def merge(self, run: str) -> list[int]:
        """Join the best-scored adjacent pair, the leftmost of equals, until no pair makes a piece."""
        symbols = self._merge_short(run) if len(run) <= SHORT else self._merge_long(run)
        out: list[int] = []
        for symbol in symbols:
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out.extend(self.bytes[byte] for byte in symbol.encode())
        return out

    def _merge_short(self, run: str) -> list[str]:
        """A plain list is the fastest agenda for a word: entry k is the cost of joining symbols k and k + 1."""
        symbols, cost = list(run), self.costs.get
        agenda = [cost(pair, NEVER) for pair in map("".join, zip(run, run[1:]))]
        while agenda and (least := min(agenda)) != NEVER:
            at = agenda.index(least)
            piece = symbols[at] = symbols[at] + symbols.pop(at + 1)
            del agenda[at]
            if at:
                agenda[at - 1] = cost(symbols[at - 1] + piece, NEVER)
            if at < len(agenda):
                agenda[at] = cost(piece + symbols[at + 1], NEVER)
        return symbols

    def _merge_long(self, run: str) -> list[str]:
        """A heap as agenda, so that time grows little faster than the run."""
        symbols, costs = list(run), self.costs
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(costs[pair], left, left + 1, pair)
                  for left, pair in enumerate(map("".join, zip(run, run[1:]))) if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, right, piece = heappop(agenda)
            first, second = symbols[left], symbols[right]
            if not first or not second or len(first) + len(second) != len(piece):
                continue  # one of the two has been joined to something else
            symbols[left], symbols[right] = piece, ""
            following, previous = after[right], before[left]
            after[left] = following
            if following < size:
                before[following] = left
                pair = piece + symbols[following]
                if pair in costs:
                    heappush(agenda, (costs[pair], left, following, pair))
            if previous >= 0:
                pair = symbols[previous] + piece
                if pair in costs:
                    heappush(agenda, (costs[pair], previous, left, pair))
        return [symbol for symbol in symbols if symbol]

    @staticmethod
    def parts(text: str) -> list[str]:
        """Cut a text before its spaces and line breaks.

        A part that begins with neither stands for itself behind one space.
        """
        if not text:
            return []
        if SPACE in text or "  " in text or text[0] == " ":
            return _PART.findall(SPACE + text.replace(" ", SPACE))
        return text.replace("\n", " \n").split(" ")

    def _learn(self, parts: Sequence[str]) -> None:
        expected = self.library.encode([p[1:] if p[:1] == SPACE else p for p in parts], num_threads=1)
        space = [self.ids[SPACE]]
        for part, theirs in zip(parts, expected):
            alone = part[:1] == "\n"
            own = self.ids_of(part if alone or part[:1] == SPACE else SPACE + part)
            if (space if alone else []) + own.tolist() != (theirs or space):
                raise ValueError(f"the sentencepiece library encodes {part!r} differently")
            self.numbers[part] = len(self.numbers)
            self.known.extend(own)
            self.known_at.append(len(self.known))

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where those of each text begin and end."""
        parts, counts = [], [0]
        for text in texts:
            parts += self.parts(text or "")
            counts.append(len(parts))
        if len(self.numbers) > MOST_PARTS:
            self._forget()
        self._learn(list(set(parts).difference(self.numbers)))
        numbers = np.fromiter(map(self.numbers.__getitem__, parts), dtype=np.int64, count=len(parts))
        ids, ends = _gather(np.frombuffer(self.known, dtype=np.int32), np.frombuffer(self.known_at, dtype=np.int64), numbers)
        return ids, ends[counts]

    def decode(self, ids: np.ndarray, places: np.ndarray) -> list[str]:
        """The texts of ids laid out as ``encode`` returns them."""
        written, ends = _gather(self.written, self.written_at, ids)
        out = []
        for start, stop in zip(places[:-1], places[1:]):
            raw = written[ends[start]:ends[stop]].tobytes()
            try:
                if self.special[ids[start:stop]].any():
                    raise ValueError
                out.append(raw.decode().removeprefix(" "))
            except ValueError:  # control pieces, or bytes that make no text
                out.append(self.library.decode(ids[start:stop].tolist()))
        return out


def _gather(values: np.ndarray, places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``places[r]`` to ``places[r + 1]`` of ``values``; also where each run ends, after a zero."""
    sizes = places[rows + 1] - places[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(places[rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per model and worker, kept from task to task."""
    return PieceCodec(model)


def _encoder(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, places = own.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(ids)),
                    pa.array(own.decode(ids, places), pa.string()),
                ], ["doc_id", "ids", "decoded"])

    return encode


def _decoder(model: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            ids = [np.array(row or [], dtype=np.int64) for row in batch.column("ids").to_pylist()]
            places = np.concatenate([[0], np.cumsum([len(row) for row in ids], dtype=np.int64)])
            texts = own.decode(np.concatenate(ids), places) if ids else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return decode


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` and ``decoded``, the text that the ids stand for.

    No begin or end ids are added. A null or empty text has no ids. Repeated rows
    are encoded alike; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoder(model), "doc_id bigint, ids array<int>, decoded string")


def decode_ids(rows: DataFrame, model: bytes) -> DataFrame:
    """Turn ``ids`` (array<int>) back into ``text``, for each ``doc_id``. Null ids give an empty text."""
    return rows.select("doc_id", "ids").mapInArrow(_decoder(model), "doc_id bigint, text string")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's ids, with a digest of the decoded text."""
    return encode_texts(read_table(spark, base_dir, "documents", ["doc_id", "text"]), read_model()).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
