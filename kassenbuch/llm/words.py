"""Word hashes of whole Arrow batches, computed with numpy on the raw UTF-8 bytes.

Texts are never turned into Python strings: a table of 256 flags says which bytes belong
to a word, and prefix sums of weighted bytes give every word a 64-bit hash. Multi-byte
characters consist of bytes from 0x80 up, so the byte rules equal the character rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

_BYTE = np.arange(256)
# Words are runs of digits, ASCII letters (lower-cased) and all non-ASCII characters.
LETTERS = (
    ((_BYTE >= 0x30) & (_BYTE <= 0x39))
    | ((_BYTE >= 0x41) & (_BYTE <= 0x5A))
    | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
    | (_BYTE >= 0x80)
)
# Words are runs of anything but ASCII white space.
NOT_SPACE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
# Words are separated by single spaces only.
BYTES_OF_WORDS = _BYTE != 0x20

_SEED = np.random.Generator(np.random.PCG64(20240229))
_CODES = _SEED.integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[0x41:0x5B] = _CODES[0x61:0x7B]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class _Powers:
    """Powers of an odd factor modulo 2**64, grown when a longer text needs them."""

    def __init__(self, factor: np.uint64) -> None:
        self.factor, self.values = factor, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * len(self.values)), self.factor, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_up, _down = _Powers(_STEP), _Powers(_BACK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``values[start:end]`` of 64-bit values, by prefix sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _up.upto(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _down.upto(len(values) + 1)[starts])


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows ``(first, last, bytes, offsets)`` of a string column; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first : last + 1]
        yield first, last, data[own[0] : own[-1]], own - own[0]
        first = last


def word_spans(
    data: np.ndarray, offsets: np.ndarray, kind: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word."""
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = kind[data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = True
    stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, fold: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ASCII letters folded on request, and each text's first word."""
    starts, ends, first = word_spans(data, offsets, kind)
    return span_hashes((_FOLDED if fold else _CODES)[data], starts, ends), first


def folded_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words that do not tell ASCII capitals from small letters."""
    return span_hashes(_FOLDED[data], starts, ends)


def exact_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words as they stand."""
    return span_hashes(_CODES[data], starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive words, across text borders too."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size)


def text_of_word(first: np.ndarray) -> np.ndarray:
    """For each word the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
