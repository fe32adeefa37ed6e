"""Texts of an Arrow batch as one array of bytes, with hashes of any spans in it.

Workers split and hash whole batches of texts with a few NumPy passes instead of a loop over
words. A span's hash depends on its bytes alone, and two different spans share a 64-bit hash
with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is a chunk of its own.
CHUNK_BYTES = 2 << 20
_STEP = 0x9E3779B97F4A7C15 | 1
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Masks for the first 0 to 8 bytes of a little-endian integer.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly; one-to-one."""
    codes = codes ^ (codes >> np.uint64(33))
    codes *= np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(33)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    return codes ^ (codes >> np.uint64(33))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd factor and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for at, factor in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES) + 1, factor, np.uint64)
            steps[0] = 1
            _powers[at] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2 ... codes, modulo 2**64."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes, out=sums[1:])
    return sums


class SpanHashes:
    """Hashes of any spans of an array of bytes or code points, after one pass over it."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers_to(len(data))
        codes = _BYTE_CODES[data] if data.dtype == np.uint8 else mixed(data.astype(np.uint64) + np.uint64(1))
        self.sums = running_sums(codes * up[: len(data)])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes, or of the code points, of each span [start, end) of `data`."""
    return SpanHashes(data)(starts, ends)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span [start, end), quick for short ones.

    Up to 16 bytes are hashed as the first and the last eight, so the work grows with the number of
    words and not of bytes. The hashes differ from those of `span_hashes`.
    """
    size = ends - starts
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    held = _FIRST_BYTES[np.minimum(size, 8)]
    last = eight[np.maximum(starts, ends - 8)] & held
    codes = mixed((eight[starts] & held) + mixed(last + size.astype(np.uint64) * np.uint64(_STEP)))
    long = np.flatnonzero(size > 16)
    stops = np.cumsum(size[long])
    codes[long] = span_hashes(gathered(data, starts[long], size[long]), stops - size[long], stops)
    return codes


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of a string column: its first row, the UTF-8 bytes, and each text's bounds in them.

    A NULL text is empty. Bounds have one more entry than the chunk has texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_spans(data: np.ndarray, bounds: np.ndarray, of: np.ndarray = ~_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of certain bytes within a text.

    `of` tells for each byte value whether it belongs to a run; by default all but space and
    U+0009 to U+000D do.
    """
    inside = of[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1


def gathered(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices pool[start : start + length], one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return pool[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]
