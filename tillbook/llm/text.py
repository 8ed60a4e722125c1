"""Vectorised word and shingle hashes of whole Arrow text columns.

The functions work on the column's byte buffer, so their cost is a few
nanoseconds a byte and no Python object is made per word.  A word's hash is a
polynomial over its bytes, taken from one running sum over the buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_U = np.uint64

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Classes of bytes: 0 separates words, other classes never share a word.
WORDS = np.where(SPACE, 0, 1).astype(np.uint8)
_alnum = np.zeros(256, dtype=bool)
_alnum[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
WORDS_AND_MARKS = np.where(SPACE, 0, np.where(_alnum, 1, 2)).astype(np.uint8)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one array of strings with nulls replaced by empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    return pc.fill_null(column, "") if column.null_count else column


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a column from :func:`text_column`; offsets start at 0."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes each, or of one longer text."""
    _, ends = buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def word_spans(data: np.ndarray, ends: np.ndarray, classes: np.ndarray = WORDS
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, byte after the last, word offsets per text) of every word."""
    kind = classes[data]
    inner = ends[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    differs = np.empty(len(data) + 1, dtype=bool)
    differs[0] = differs[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=differs[1:-1])
    differs[inner] = True
    edges = np.flatnonzero(differs)
    starts, stops = edges[:-1], edges[1:]
    word = kind[starts] != 0 if len(data) else np.zeros(0, bool)
    starts, stops = starts[word], stops[word]
    return starts, stops, np.searchsorted(starts, ends)


def hash_words(texts: pa.Array, classes: np.ndarray = WORDS, lower: bool = False
               ) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every word in order, offsets of each text's words)."""
    data, ends = buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    starts, stops, offsets = word_spans(data, ends, classes)
    up, down = _power_tables(len(data) + 1)
    table = _VALUES[LOWER] if lower else _VALUES
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data] * up[:len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts]), offsets


_PLACES = mix(np.arange(1, 65, dtype=np.uint64) * _U(0xD1342543DE82EF95)) | _U(1)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words and their offsets per text.

    A text of fewer words has one shingle of all its words; a text without
    words has none.
    """
    counts = np.diff(offsets)
    shingle_counts = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(shingle_counts)))
    if not out_offsets[-1]:
        return np.zeros(0, np.uint64), out_offsets
    owner_shift = np.repeat(offsets[:-1] - out_offsets[:-1], shingle_counts)
    at = np.arange(out_offsets[-1]) + owner_shift
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    total = padded[at] * _PLACES[0]
    for j in range(1, width):
        total += padded[at + j] * _PLACES[j]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for text in short:
        own = words[offsets[text]:offsets[text + 1]]
        total[out_offsets[text]] = (own * _PLACES[:len(own)]).sum(dtype=np.uint64)
    return mix(total), out_offsets
