"""Words and word sequences of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Every
function takes the texts of an Arrow batch and works on all of them together, so
tasks spend their time in array operations and not in per-word Python.
Two different words (or word sequences) get the same hash with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time; bounds the memory of a task.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finalizer of SplitMix64), in place."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        end, at = np.cumsum(length, dtype=np.int64), 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(end, (end[at - 1] if at else 0) + size, side="right"))
            upto = max(upto, at + 1)
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets at which each begins and the last ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return _LOWER[data]


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, the index of each text's first word (and the end), and each word's byte range in its text."""
    data, at = text_bytes(texts)
    n = len(data)
    data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    begins, ends = inside.copy(), inside.copy()
    if n:
        begins[1:] &= ~inside[:-1] | edge[1:n]
        ends[:-1] &= ~inside[1:] | edge[1:n]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = stop - start
    first = np.searchsorted(start, at)
    if not len(start):
        return np.zeros(0, np.uint64), first, start, stop
    before = np.cumsum(size) - size
    place = np.arange(int(size.sum()), dtype=np.uint64)
    place -= np.repeat(before.astype(np.uint64), size)
    place <<= np.uint64(8)
    place |= data[inside]
    place += np.uint64(1)
    hashes = mix(np.add.reduceat(mix(place), before))
    text_start = np.repeat(at[:-1], np.diff(first))
    return hashes, first, start - text_start, stop - text_start


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Sequences:
    """Hashes of any run of consecutive words in constant time, from one prefix sum."""

    def __init__(self, hashes: np.ndarray):
        self._inverse = _powers(len(hashes), _BASE_INVERSE)
        self._prefix = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(len(hashes), _BASE)[:-1], out=self._prefix[1:])

    def runs(self, start: np.ndarray, length) -> np.ndarray:
        """Hash of the ``length`` words from each ``start``."""
        x = (self._prefix[start + length] - self._prefix[start]) * self._inverse[start]
        return mix(x + np.asarray(length).astype(np.uint64))


def starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place where ``length`` words of one text begin, and the text's index."""
    room = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    before = np.cumsum(room) - room
    return np.arange(int(room.sum())) - np.repeat(before, room) + first[:-1][text], text


def shingles(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``length``-word shingles of each text, sorted, and the offsets of each text's set.

    A text with fewer words has its whole sequence as its only shingle; a text without words has none.
    """
    count = np.diff(first)
    size = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(size)])
    text = np.repeat(np.arange(len(size)), size)
    start = np.arange(at[-1]) - at[:-1][text] + first[:-1][text]
    values = Sequences(hashes).runs(start, np.minimum(count, length)[text])
    for a, b in zip(at[:-1], at[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(size)))]).astype(np.int64)


def per_text(ufunc: np.ufunc, values: np.ndarray, at: np.ndarray, empty=0) -> np.ndarray:
    """Reduce each text's slice of ``values``; texts without values get ``empty``."""
    out = np.full((len(at) - 1, *values.shape[1:]), empty, values.dtype)
    full = np.diff(at) > 0
    if full.any():
        out[full] = ufunc.reduceat(values, at[:-1][full])
    return out
