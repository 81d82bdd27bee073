"""Words of whole texts as numpy arrays, a bounded slice of documents at a time.

Word classes here are sets of ASCII bytes: every byte of a multi-byte UTF-8 character is at least 0x80, so a
class that holds all non-ASCII characters can be tested byte by byte, and nothing has to be decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def byte_class(*outside: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags: true for bytes in none of the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in outside:
        table[low:high + 1] = False
    return table


#: Everything but ASCII white space.
NOT_SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
#: ASCII letters and digits in lower case, and everything outside ASCII.
LETTERS = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _SECOND
    return (values ^ (values >> np.uint64(29))) * _MULTIPLIER


@dataclass
class Texts:
    """UTF-8 bytes of some documents, end to end; document i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.bounds)


@dataclass
class Words:
    """Words of some documents; word j is data[starts[j]:ends[j]], and document i has words first[i]:first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """Index of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def text(self, j: int) -> bytes:
        return self.data[self.starts[j]:self.ends[j]].tobytes()


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into runs of whole documents of about `limit` bytes: (first row, end row, texts).

    A null text counts as empty. A document longer than the limit is a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    count = len(column)
    if not count:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + count + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < count:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), count)
        yield row, end, Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def split_words(texts: Texts, inside: np.ndarray) -> Words:
    """Maximal runs of the bytes flagged in `inside`, never across two documents."""
    data, bounds = texts.data, texts.bounds
    flags = np.zeros(len(data) + 2, dtype=bool)
    flags[1:-1] = inside[data]
    opens, closes = flags[1:-1] & ~flags[:-2], flags[1:-1] & ~flags[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = flags[1:-1][edges]
    closes[edges - 1] = flags[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, dtype=np.uint8)])
    blocks = np.ndarray(shape=(len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    at, left = words.starts, words.ends - words.starts
    hashes = mix(left.astype(np.uint64) + _MULTIPLIER)
    hashes = mix(hashes ^ (blocks[at] & _KEEP[np.minimum(left, 8)]))
    longer = np.flatnonzero(left > 8)
    at, left = at[longer] + 8, left[longer] - 8
    while len(longer):
        hashes[longer] = mix(hashes[longer] ^ (blocks[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        longer, at, left = longer[more], at[more] + 8, left[more] - 8
    return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive words, by its first word, over the whole array.

    Runs that cross into the next document are included; `window_starts` tells which ones do not.
    """
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    count = len(hashes) - length + 1
    total = hashes[:count].copy()
    for offset in range(1, length):
        total = total * _SECOND + hashes[offset:offset + count]
    return mix(total)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Indices of the words at which a run of `length` words lies within one document."""
    inside = np.ones(first[-1] + 1, dtype=bool)
    for offset in range(1, length):
        edges = first[1:] - offset
        inside[edges[edges >= 0]] = False
    return np.flatnonzero(inside[:max(int(first[-1]) - length + 1, 0)])


def gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the chosen runs of a ragged array end to end: (values, bounds of the runs in them)."""
    lengths = np.diff(bounds)[chosen]
    ends = np.zeros(len(chosen) + 1, dtype=np.int64)
    np.cumsum(lengths, out=ends[1:])
    source = np.repeat(bounds[:-1][chosen] - ends[:-1], lengths)
    source += np.arange(ends[-1])
    return values[source], ends
