"""Score text quality with a generalised additive model that has pairwise interactions.

Every document gets a few numbers, such as its share of capitals or of repeated words.
Each number is cut into bins, and a lookup table per number says how much a bin adds to
the score; further tables do so for pairs of numbers.  The tables are learned by boosting
shallow trees, one number after the other in turn, so a document's score is a sum of
lookups that can be read off and explained.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.common import labelled_sample, with_columns
from farpoint.llm.hashing import MULTIPLIER, hash_spans, utf8, word_spans
from farpoint.session import read_table

FEATURES = ["words", "word_bytes", "capitals", "symbols", "marks", "digits", "lines", "new_words", "new_pairs"]
CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbols": b"#*$%&|<>{}[]@\\^~_=+", "marks": b"!?.,;:", "digits": b"0123456789", "lines": b"\n"}
BINS = 32
# Documents score at least this to count as good.
GOOD = 0.7


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; all are zero for NULL and texts without words."""
    data, bounds = utf8(texts)
    begins, ends = word_spans(data, bounds)
    at = np.searchsorted(begins, bounds)
    n = np.diff(at)
    per_word = np.maximum(n, 1)
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    out[:, 0] = np.log2(n + 1)
    sizes = np.concatenate([[0], np.cumsum(ends - begins)])
    out[:, 1] = (sizes[at[1:]] - sizes[at[:-1]]) / per_word
    for k, members in enumerate(CLASSES.values(), 2):
        found = np.flatnonzero(np.isin(np.arange(256), np.frombuffer(members, np.uint8))[data])
        out[:, k] = np.diff(np.searchsorted(found, bounds)) / per_word
    hashes = hash_spans(data, begins, ends)
    pairs = hashes[:-1] * np.uint64(MULTIPLIER) + hashes[1:]
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        if b > a:
            out[i, 7] = len(np.unique(hashes[a:b])) / (b - a)
            out[i, 8] = len(np.unique(pairs[a : b - 1])) / max(1, b - a - 1)
    out[n == 0] = 0
    return out


@dataclass
class AdditiveModel:
    """``edges`` of each feature's bins, a table per feature and one per pair of features."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        b = self.bins(x)
        total = self.start + sum(t[b[:, k]] for k, t in enumerate(self.tables))
        total = total + sum(t[b[:, i], b[:, j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _steps(gradient: np.ndarray, weight: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Leaf values per bin of the greedy tree with so many leaves over ordered bins."""
    cuts = [0, len(gradient)]
    g, w = (np.concatenate([[0], np.cumsum(v)]) for v in (gradient, weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + ridge)
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                middle = np.arange(a + 1, b)
                gains = gain(a, middle) + gain(middle, b) - gain(a, b)
                best = max(best, (float(gains.max()), int(middle[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(gradient))
    for a, b in zip(cuts[:-1], cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + ridge)
    return out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 40, n_pairs: int = 4, rate: float = 0.15, ridge: float = 5.0) -> AdditiveModel:
    """Fit to rows of features and 0/1 labels: all single features in turn, then the pairs that explain most of the rest."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.empty(0) for k in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    bins, total = model.bins(x), np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, w = (np.bincount(bins[:, k], v, len(table)) for v in slopes())
            step = rate * _steps(g, w, 3, ridge)
            table += step
            total += step[bins[:, k]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return tuple(np.bincount(bins[:, i] * shape[1] + bins[:, j], v, shape[0] * shape[1]).reshape(shape) for v in slopes())

    def quarters(g: np.ndarray, w: np.ndarray) -> tuple[float, np.ndarray]:
        """The best tree that cuts both features once: its gain and values."""
        cg, cw = (np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (g, w))
        parts = [(c[1:-1, 1:-1], c[1:-1, -1:] - c[1:-1, 1:-1], c[-1:, 1:-1] - c[1:-1, 1:-1], c[-1, -1] - c[1:-1, -1:] - c[-1:, 1:-1] + c[1:-1, 1:-1]) for c in (cg, cw)]
        if 0 in parts[0][0].shape:
            return 0.0, np.zeros_like(g)
        gains = sum(a * a / (b + ridge) for a, b in zip(*parts))
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        a, b, c, d = (p[i, j] / (q[i, j] + ridge) for p, q in zip(*parts))
        low, left = np.arange(g.shape[0])[:, None] <= i, np.arange(g.shape[1])[None] <= j
        return float(gains.max()), np.where(low, np.where(left, a, b), np.where(left, c, d))

    gains = {pair: quarters(*grid(*pair))[0] for pair in combinations(range(x.shape[1]), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]])))
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            step = rate * quarters(*grid(i, j))[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return model


def with_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``docs`` with ``_quality``, the score that ``quality_scores`` describes."""

    def describe(texts: pa.Array) -> list[pa.Array]:
        x = pa.FixedSizeListArray.from_arrays(pa.array(text_features(texts).reshape(-1)), len(FEATURES))
        return [x.cast(pa.list_(pa.float32()))]

    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", most, then=lambda rows: with_columns(rows, "x array<float>", describe).drop("text"))
    x = np.array(sample.column("x").to_pylist(), np.float32).reshape(len(sample), len(FEATURES))
    model = fit(x, sample.column("label").to_numpy().astype(float))
    return with_columns(docs, "_quality double", lambda texts: [pa.array(model.score(text_features(texts)), pa.float64())])


def quality_scores(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``doc_id, score`` for every ``doc_id, text`` row, learned from ``doc_id, quality`` labels (1 is good).

    The model is fitted to the features of at most ``most`` labelled documents; every document
    is scored from its whole text.  Without labels of both kinds all scores are equal.  Other
    columns are ignored.
    """
    return with_quality(docs.select("doc_id", "text"), labels, most).select("doc_id", F.col("_quality").alias("score"))


def scored_quality(spark, folder: str) -> DataFrame:
    """All ``documents`` scored for quality; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
