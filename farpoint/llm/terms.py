"""Terms of text columns: runs of ASCII letters and digits and of characters beyond ASCII."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from farpoint.llm.hashing import hash_spans, utf8

INSIDE = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def term_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each term in the bytes ``data``; the end of a text ends its last term."""
    inside = INSIDE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term, A-Z counting as a-z, and the number of terms of each text."""
    data, bounds = utf8(texts)
    begins, ends = term_spans(data, bounds)
    return hash_spans(data, begins, ends), np.diff(np.searchsorted(begins, bounds))
