"""Word hashes of whole Arrow columns of text, computed on the UTF-8 bytes without a Python loop over words.

A word is a run of bytes that are not separators. Its hash is a polynomial over
random 64-bit values of its bytes; hashes of words and of their leading bytes come
from one running sum, so a text costs a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: Bytes of text hashed at a time; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20_24).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_tables.get(base, ())) < n:
        _tables[base] = _powers(base, max(n, CHUNK_BYTES + 1))
    return _tables[base]


@dataclass
class Words:
    """Words of consecutive texts: ``hashes`` in order, ``first[i]:first[i + 1]`` being those of text ``i``.

    ``start`` and ``end`` are byte positions in ``data``, which text ``i`` fills from ``offsets[i]`` on; ``text`` is the number of each word's text.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of each word's first ``size`` bytes; of the whole word if it is no longer."""
        return self._hash(self.start, np.minimum(self.start + size, self.end))

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power_table(_INVERSE, len(self.sums))[start])


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; A-Z counts as a-z."""
    apart = np.zeros(256, dtype=bool)
    apart[list(separators)] = True
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(apart[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    words = Words(np.empty(0), np.searchsorted(start, offsets), start, end, data, offsets, sums)
    words.hashes = words._hash(start, end)
    return words


def text_chunks(column: pa.Array, separators: bytes = SPACES) -> Iterator[tuple[int, Words]]:
    """The words of a text column in pieces of about ``CHUNK_BYTES``: the first row of each piece, and its words.

    A null text has no words.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, hash_words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], separators)
        row = stop


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + len(out)]
    return mix(out)
