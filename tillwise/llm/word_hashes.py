"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than space and the control characters tab to
carriage return. A batch of texts is hashed in a handful of numpy passes over
its bytes, so the cost does not depend on how many distinct words there are.
Two different words or shingles get the same hash with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK = 4096


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(_INVERSE, _BLOCK + 1)
_BYTE_CODES = np.random.default_rng(20240101).integers(0, 2**64, 256, np.uint64)
_BYTE_CODES_LOWER = _BYTE_CODES.copy()
_BYTE_CODES_LOWER[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of a result is a fair hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spread(n: int, low: np.ndarray) -> np.ndarray:
    """The first n powers of a base, from its powers up to one whole block."""
    blocks = _powers(low[_BLOCK], n // _BLOCK + 1)
    return (blocks[:, None] * low[None, :_BLOCK]).ravel()[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts and the offsets of its rows; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (held[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(texts) else (held[:0], np.zeros(1, np.int64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and where the words of each text begin among them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    cuts = inside[1:] != inside[:-1]
    cuts[offsets] = True  # a word ends where its text ends
    starts = np.flatnonzero(inside[1:] & cuts)
    return starts, np.flatnonzero(inside[:-1] & cuts), np.searchsorted(starts, offsets)


def byte_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, one range after the other."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def span_hasher(data: np.ndarray, lower: bool) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes byte ranges, given their starts and ends; with ``lower``, A-Z count as a-z."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_CODES_LOWER if lower else _BYTE_CODES)[data] * _spread(len(data), _UP), out=total[1:])
    down = _spread(len(data) + 1, _DOWN)
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Hash of each byte range."""
    return span_hasher(data, lower)(starts, ends)


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where the words of each text begin and end: (hashes, bounds of length rows + 1)."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends, lower), bounds


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, whatever text they belong to."""
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = mix(rolled * _BASE + words[k : k + len(rolled)])
    return rolled


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Ascending distinct hashes of the width-word shingles of each text.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, bounds = word_hashes(texts)
    rolled = windows(words, width)
    sets = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= width:
            sets.append(np.unique(rolled[lo : hi - width + 1]))
        elif hi > lo:
            short = np.full(1, hi - lo, np.uint64)
            for k in range(lo, hi):
                short = mix(short * _INVERSE + words[k : k + 1])
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500, text_size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that the arrays over their bytes stay small.

    A slice holds at most ``rows`` rows and ``text_size`` bytes of the column
    ``text``. A longer text comes alone.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start, before = 0, 0
        while start < batch.num_rows:
            fits = int(np.searchsorted(ends, before + text_size, "right"))
            end = min(start + rows, max(fits, start + 1))
            yield batch.slice(start, end - start)
            start, before = end, int(ends[min(end, batch.num_rows) - 1])
