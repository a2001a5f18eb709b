"""Vectorised scanning of text columns as UTF-8 bytes.

Arrow hands a text column to Python as one byte buffer plus offsets. The
functions here work on that buffer directly, so a task never builds a Python
string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes that words are made of: all but U+0020 and U+0009 to U+000D; or only letters, digits and non-ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values; every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants."""
    first = np.uint64((seed * 0xD1342543DE82EF95 + 1) & _MASK)
    return mix(first + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


_CODES = seeds(256, 7)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def _grow(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << max(16, n.bit_length())
        for name, base in (("_powers", _BASE), ("_inverse_powers", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes each; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hash; ``window_hashes`` turns it into the hash of any byte range."""
    _grow(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * _powers[: len(data)], out=out[1:])
    return out


def window_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[starts, ends)``, the same wherever equal bytes stand."""
    return mix((prefix[ends] - prefix[starts]) * _inverse_powers[starts])


def rolling_hashes(prefix: np.ndarray, low: int, high: int, width: int) -> np.ndarray:
    """``window_hashes`` of all ranges of ``width`` bytes within ``[low, high)``."""
    last = high - width + 1
    return mix((prefix[low + width : high + 1] - prefix[low:last]) * _inverse_powers[low:last])


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of ``letters`` bytes, and the n + 1 word offsets of the rows.

    A word never reaches into the next row.
    """
    solid = letters[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word with A-Z lower-cased, and the word offsets of the rows."""
    starts, ends, at = word_bounds(data, offsets, letters)
    return window_hashes(prefix_hashes(data, lower=True), starts, ends), at


def word_hashes_at(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word with A-Z lower-cased, and the byte where it starts."""
    starts, ends, _ = word_bounds(data, offsets)
    return window_hashes(prefix_hashes(data, lower=True), starts, ends), starts


def shingles(words: np.ndarray, at: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """For each row, the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has its whole word sequence as one shingle; a row
    without words has none.
    """
    n = len(words)
    weights = seeds(width, 11)
    row_end = np.repeat(at[1:], np.diff(at))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(n, np.uint64)
    index = np.arange(n)
    for k in range(width):
        part = padded[k : k + n] * weights[k]
        total += np.where(index + k < row_end, mix(part), np.uint64(0))
    total = mix(total)
    out = []
    for first, last in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        stop = max(last - width + 1, min(first + 1, last))
        out.append(np.unique(total[first:stop]))
    return out
