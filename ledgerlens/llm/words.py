"""Words of whole Arrow text columns as positions and 64-bit hashes, without a Python object per word.

The UTF-8 bytes of a column are scanned in blocks. A word's hash is a
polynomial over its bytes modulo 2^64, followed by a mixing step, and a
window's hash is the same kind of polynomial over its words, so any window
length costs one subtraction per position. Both depend on nothing but the
words themselves: every task and every run gives the same values.

Memory is a few bytes per word of the texts at hand plus one fixed block,
whatever the length of a single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
"""Bytes hashed at a time."""

SLICE_BYTES = 2 << 20
"""Texts are handled in groups of about this many bytes; a longer text is a group of its own."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection with full avalanche)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        factors = np.full(size, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
        factors = np.full(size, _INVERSE, np.uint64)
        factors[0] = 1
        _inverses = np.cumprod(factors, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


class WordClass:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool) -> None:
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.codes[~self.inside] = 0


WHITE_SPACE = bytes([32, *range(9, 14)])
SPACED = WordClass(WHITE_SPACE, fold_case=False)
"""Words are what white space separates, unchanged."""

ALPHANUMERIC = WordClass(bytes([*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]), fold_case=True)
"""Words are runs of ASCII letters (any case), digits and all characters beyond ASCII."""


@dataclass
class Words:
    """Words of some texts: byte positions, hashes, and for each text the number of its first word."""

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, kind: WordClass) -> Words:
    """All words of the texts of ``column``."""
    data, offsets = text_bytes(column)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    low = 0
    while low < len(data):
        high = _cut(data, low, kind)
        piece = data[low:high]
        inside = kind.inside[piece]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, low): np.searchsorted(offsets, high)] - low
        begins[edges] = inside[edges]
        begins = np.flatnonzero(begins)
        if len(begins):
            up, down = powers(len(piece))
            sums = np.add.reduceat(kind.codes[piece] * up, begins)
            starts.append(begins + low)
            hashes.append(mix(sums * down[begins]))
        low = high
    at = np.concatenate(starts)
    return Words(data, at, np.concatenate(hashes), np.searchsorted(at, offsets))


def _cut(data: np.ndarray, low: int, kind: WordClass) -> int:
    """End of the next block: after a separator, so that no word is torn."""
    high, back = low + BLOCK, 4096
    while high < len(data):
        gaps = np.flatnonzero(~kind.inside[data[max(low, high - back): high]])
        if len(gaps):
            return max(low, high - back) + int(gaps[-1]) + 1
        high, back = high + BLOCK, BLOCK
    return len(data)


def window_hashes(words: Words, width: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words within one text, and the number of each one's first word."""
    n = len(words.hashes)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = powers(n)
    values = mix(words.hashes + np.uint64(salt)) if salt else words.hashes
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up, dtype=np.uint64)])
    hashes = (sums[width:] - sums[:-width]) * down[: n - width + 1]
    whole = np.ones(n - width + 1, bool)
    for k in range(1, width):
        edges = words.first[1:-1] - k
        whole[edges[(edges >= 0) & (edges < len(whole))]] = False
    at = np.flatnonzero(whole)
    return mix(hashes[at]), at


def text_hashes(words: Words, salt: int = 0) -> np.ndarray:
    """One hash for each text's whole word sequence (0 for a text without words)."""
    up, down = powers(len(words.hashes) + 1)
    values = mix(words.hashes + np.uint64(salt)) if salt else words.hashes
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    return mix((sums[words.first[1:]] - sums[words.first[:-1]]) * down[words.first[:-1]])


def slices(batch: pa.RecordBatch, column: int | str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive groups of rows whose texts take about ``limit`` bytes together."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end
