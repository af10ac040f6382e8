"""Text columns as NumPy arrays: words, word hashes and window hashes of many texts at once.

Tasks receive Arrow columns; these helpers work on the UTF-8 bytes behind them, so that no
Python code runs per word. Every array of a call is at most a small multiple of the text it
was given, and the byte-level steps run over short slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE = 1 << 17
_SEED = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)

#: Bytes of words that whitespace separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Bytes of words of letters alone, digits and punctuation beyond ASCII included.
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes back to back, and the position where each text starts, with the end
    as one more; null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_string()).combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, limits, data = column.buffers()
    bounds = np.frombuffer(limits, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def small(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about this many bytes of text, which bounds what the steps
    on a batch hold. A longer text is a batch of its own."""
    for batch in batches:
        ends = limits(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of bytes of this kind, and for each text the index of
    its first word (with the number of words as one more). Words never span two texts."""
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = bounds[1:] > bounds[:-1]
    starts, ends = bounds[:-1][full], bounds[1:][full] - 1
    first[starts], last[ends] = inside[starts], inside[ends]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(begin, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, _SLICE + 1024)
        _POWERS["up"], _POWERS["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes anywhere. Ranges come
    in ascending order and may overlap. fold_case: A to Z count as a to z."""
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    out = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        at = begin[i]
        j = max(i + 1, int(np.searchsorted(end, at + _SLICE, "right")))
        part = data[at : end[j - 1]]
        up, down = _tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[: len(part)], out=sums[1:])
        out[i:j] = (sums[end[i:j] - at] - sums[begin[i:j] - at]) * down[begin[i:j] - at]
        i = j
    return mix(out)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive bytes. For short stretches of text."""
    n = max(0, len(data) - size + 1)
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    out = (sums[size:] - sums[:n]) * down[:n] if n else np.zeros(0, np.uint64)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out


def window_hashes(hashes: np.ndarray, size: int, second: bool = False) -> np.ndarray:
    """A hash of every `size` consecutive word hashes, across text limits too; windows that
    matter are chosen with `window_starts`. second: an independent hash of the same windows."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _WINDOW_BASES[int(second)]
        out += hashes[k : k + n]
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """For every possible window start, whether the window lies within one text. `first`: the
    texts' first word indexes, as `words` returns them."""
    n = max(0, int(first[-1]) - size + 1)
    inside = np.ones(n + size, bool)
    for k in range(1, size):
        at = first[1:] - k
        inside[at[at >= 0]] = False
    # A text shorter than the window is also ruled out by the limits of the texts after it.
    return inside[:n]


def text_of(first: np.ndarray) -> np.ndarray:
    """The index of the text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in at least one of the ranges [start, end)."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def within(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in one of these ranges, which don't overlap."""
    change = np.zeros(n + 1, np.int8)
    change[begin] = 1
    change[end] -= 1
    return np.cumsum(change[:n], dtype=np.int8).view(bool)


def limits(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when they lie back to back, with the end as one more."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def column(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The texts (or byte strings) that lie back to back in `data`, as an Arrow column."""
    places = pa.py_buffer(np.ascontiguousarray(bounds, np.int32))
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, places, pa.py_buffer(np.ascontiguousarray(data))])


def pieces(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every `size` consecutive characters of each word, and its word."""
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    ends = np.append(chars, len(data))
    word = np.searchsorted(bounds, chars, "right") - 1
    n = max(0, len(chars) - size + 1)
    inside = word[:n] == word[size - 1 : size - 1 + n]
    return chars[:n][inside], ends[size : size + n][inside], word[:n][inside]


def framed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words back to back, each between spaces that mark where it starts and ends."""
    data = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8)
    return data, limits(np.array([len(w) + 2 for w in words], np.int64))
