"""Vectorised word and shingle hashes of text columns, computed on Arrow's UTF-8 buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    """A random-looking value for each byte; with ``fold`` the same for A-Z as for a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(MULTIPLIER))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` in one array, and where each text begins, with the end as last entry."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of bytes other than the space and U+0009 to U+000D, cut at text bounds."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = np.unique(bounds[:-1][bounds[:-1] < len(data)])
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = begins[begins > 0] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from sums of powers over windows of about a megabyte."""
    hashes = np.empty(len(starts), np.uint64)
    table = _byte_values(fold)
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    span = int(max(WINDOW_BYTES, (stops - starts).max(initial=0)))
    up, down = _powers(MULTIPLIER, span + 1), _powers(inverse, span + 1)
    k = 0
    while k < len(starts):
        base = int(starts[k])
        end = max(k + 1, int(np.searchsorted(stops, base + span, "right")))
        piece = data[base : stops[end - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * up[: len(piece)], out=sums[1:])
        at = starts[k:end] - base
        hashes[k:end] = (sums[stops[k:end] - base] - sums[at]) * down[at]
        k = end
    return mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` and each text's first position among them.

    Words are runs of characters other than the space and U+0009 to U+000D; A-Z count as
    a-z.  The second array has one entry more than there are texts.  NULL has no words.
    """
    data, bounds = utf8(texts)
    starts, stops = word_spans(data, bounds)
    return hash_spans(data, starts, stops), np.searchsorted(starts, bounds)
