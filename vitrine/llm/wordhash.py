"""Vectorised hashing of words and passages over Arrow text columns.

Texts of one Arrow batch lie end to end in one UTF-8 buffer. The helpers here
find the words of all of them and hash any span of bytes or words with numpy
alone: a prefix sum of ``value[i] * P**i`` (modulo 2**64) gives the hash of a
span by one subtraction and one multiplication, whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_P = 0x9E3779B97F4A7C15 | 1
_P_INVERSE = pow(_P, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values; other seeds give other orders."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept, and grown by doubling."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16, 0 if have is None else 2 * len(have))
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = np.multiply.accumulate(have)
    return _powers[base][:n]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` reads the hash of any span."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_P, len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of the values behind ``prefix``."""
    if len(start) == 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((prefix[end] - prefix[start]) * _power_table(_P_INVERSE, len(prefix))[start])


def window_hash(prefix: np.ndarray, width: int) -> np.ndarray:
    """Hash of every span of ``width`` values, by start."""
    n = len(prefix) - width
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((prefix[width:] - prefix[:n]) * _power_table(_P_INVERSE, n))


class TextBatch:
    """The UTF-8 bytes of several texts, end to end. ``bounds[i]:bounds[i+1]`` is text i; a null text is empty."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] \
            if len(texts) else np.zeros(1, dtype=np.int64)
        buffer = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def byte_prefix(self) -> np.ndarray:
        return prefix_hash(_BYTE_VALUES[self.data])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and ``first``: words ``first[i]:first[i+1]`` belong to text i."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        np.logical_not(SPACE[self.data], out=inside[1:-1])
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        joined = cuts[inside[cuts] & inside[cuts + 1]]  # one text ends and the next begins without white space
        starts[joined] = ends[joined] = True
        begin = np.flatnonzero(starts)
        return begin, np.flatnonzero(ends), np.searchsorted(begin, self.bounds)


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most_bytes`` of text each, so that numpy temporaries stay small; a longer text is a piece of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.diff(TextBatch(batch.column(column)).bounds)
        start, size = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if size and size + n > most_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        yield batch.slice(start)


def in_parts(texts: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``work`` done on the texts a few at a time, as :func:`slices` cuts them."""
    parts = [work(part.column(0)) for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text")]
    return pa.concat_arrays(parts) if parts else work(texts)


def _slid(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by start, in steps that double."""
    have = 1
    while 2 * have <= width:
        values, have = pick(values[:-have], values[have:]), 2 * have
    return pick(values[: len(values) - (width - have)], values[width - have :]) if width > have else values


def sampled(values: np.ndarray, width: int) -> np.ndarray:
    """Places of the values that are the least of any ``width`` neighbours.

    Every stretch of that length holds at least one, and equal stretches hold
    the same ones, so shared passages can be found from these places alone.
    """
    if len(values) < width:
        return np.zeros(0, dtype=np.int64)
    least = _slid(values, width, np.minimum)
    around = np.zeros(len(values) + width - 1, dtype=values.dtype)
    around[width - 1 : width - 1 + len(least)] = least
    return np.flatnonzero(_slid(around, width, np.maximum) == values)
