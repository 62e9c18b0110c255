"""Words of whole texts as 64-bit hashes, computed on Arrow batches with NumPy.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; A to Z are lower-cased.  Only those seven
ASCII ranges matter, so the UTF-8 bytes are scanned directly.  Hashes are the
same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_PERIOD = 1 << 16
_POWER = np.cumprod(np.full(_PERIOD, 0x9E3779B97F4A7C15, np.uint64))
_PLACE = np.random.default_rng(12).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes of text, so the
    scratch arrays of a step don't grow with the batch."""
    sizes = batch.column(column).fill_null("").cast(pa.large_string())
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin
    (one more offset than texts).  A null text has no words."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    inside = ~_WHITE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = ends - ends[0]
    heads = edges[:-1][edges[:-1] < size]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    offsets = np.searchsorted(starts, edges)
    if not len(starts):
        return np.empty(0, np.uint64), offsets
    packed = np.flatnonzero(inside)
    first = np.searchsorted(packed, starts)
    place = np.arange(len(packed)) - np.repeat(first, np.diff(np.append(first, len(packed))))
    value = _BYTE[data[packed]] * _POWER[place & (_PERIOD - 1)]
    if place.max() >= _PERIOD:
        value *= (2 * (place // _PERIOD) + 1).astype(np.uint64)
    return mix(np.add.reduceat(value, first)), offsets


def word_runs(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text, and per-text offsets."""
    if len(words) < n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    total = len(words) - n + 1
    value = np.zeros(total, np.uint64)
    for k in range(n):
        value += words[k:k + total] * _PLACE[k]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:total] == text[n - 1:]
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return mix(value[whole]), np.concatenate([[0], np.cumsum(counts)])


def shingle_sets(texts: pa.Array, n: int = 5) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``n``-word runs; a shorter
    text is one run as a whole, a text without words has none."""
    words, offsets = word_hashes(texts)
    runs, run_offsets = word_runs(words, offsets, n)
    for i in range(len(texts)):
        low, high = offsets[i], offsets[i + 1]
        if high - low >= n:
            yield np.unique(runs[run_offsets[i]:run_offsets[i + 1]])
        elif high > low:
            whole = (words[low:high] * _PLACE[:high - low]).sum(keepdims=True, dtype=np.uint64)
            yield mix(whole + _PLACE[63 - (high - low)])
        else:
            yield np.empty(0, np.uint64)
