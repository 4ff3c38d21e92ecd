"""Hashes of words and word sequences for whole Arrow columns of text.

Words are separated by ASCII white space and compared exactly as written. All
work is done by numpy on the UTF-8 bytes, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
PADDING = np.uint64(0x243F6A8885A308D3)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(BASE, SLICE_BYTES + 1)
_DOWN = _powers(pow(BASE, -1, 1 << 64), SLICE_BYTES + 1)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``SLICE_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in order, and where each text's words begin.

    The second array has one entry more than there are texts. A null text has no words.
    """
    data, offsets = _bytes_of(texts)
    hashes, starts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    at = 0
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        if stop < len(data):  # end the slice where a word or a text ends
            spaces = np.flatnonzero(_SPACE[data[at:stop]])
            edge = offsets[np.searchsorted(offsets, stop, side="right") - 1]
            stop = max(int(edge), at + int(spaces[-1]) + 1 if len(spaces) else at)
            if stop <= at:  # one word fills the slice
                rest = np.flatnonzero(_SPACE[data[at:]])
                word_end = at + int(rest[0]) + 1 if len(rest) else len(data)
                stop = min(word_end, int(offsets[np.searchsorted(offsets, at, side="right")]))
        part_hashes, part_starts = _hash_slice(data[at:stop], offsets[(offsets >= at) & (offsets < stop)] - at)
        hashes.append(part_hashes)
        starts.append(part_starts + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _hash_slice(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(data) >= len(_UP):  # a single word longer than a slice
        up, down = _powers(BASE, len(data) + 1), _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
    else:
        up, down = _UP, _DOWN
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[text_starts] = word[text_starts]
    last = word.copy()
    last[:-1] &= ~word[1:]
    before = text_starts[text_starts > 0] - 1
    last[before] = word[before]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin]), begin


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every run of ``words`` words, for each text.

    A text with fewer words has one run, made of all of them; one without words has none.
    """
    hashes, starts = word_hashes(texts)
    counts = np.diff(starts)
    missing = np.where(counts > 0, np.maximum(words - counts, 0), 0)
    if missing.any():
        hashes = np.insert(hashes, np.repeat(starts[1:], missing), PADDING)
        starts = np.concatenate([[0], np.cumsum(counts + missing)])
    runs = max(len(hashes) - words + 1, 0)
    rolled = np.zeros(runs, dtype=np.uint64)
    for k in range(words):
        rolled = rolled * np.uint64(BASE) + hashes[k:k + runs]
    rolled = mix(rolled)
    return [np.unique(rolled[a:max(b - words + 1, a)]) for a, b in zip(starts[:-1], starts[1:])]
