"""Score toxicity with a factorisation machine over hashed terms.

A word adds its own weight to a document's score, and every pair of its words adds the
product of their learned factors.  That lets an insult count more beside a word that names
people than alone, which weights that are only summed up can't express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.common import labelled_sample, slices
from farpoint.llm.hashing import hash_spans, utf8
from farpoint.session import read_table

TERM_BITS = 22
# Terms are runs of ASCII letters, digits and all other characters beyond ASCII.
IN_TERM = np.isin(np.arange(256) | 32, np.arange(97, 123)) | np.isin(np.arange(256), np.arange(48, 58)) | (np.arange(256) > 127)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of all texts, and each text's first position among them."""
    data, bounds = utf8(texts)
    inside = IN_TERM[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
    begins = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return (hash_spans(data, begins, ends) >> np.uint64(64 - TERM_BITS)).astype(np.int32), np.searchsorted(begins, bounds)


@dataclass
class FactorisationMachine:
    """``weights`` and ``factors`` of the sorted ``terms`` that matter; all others count for nothing."""

    terms: np.ndarray
    start: float
    weights: np.ndarray
    factors: np.ndarray

    def present(self, found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, index of its term) of the known terms."""
        at = np.searchsorted(self.terms, found)
        known = np.flatnonzero(at < len(self.terms))
        known = known[self.terms[at[known]] == found[known]]
        text = np.searchsorted(bounds, known, "right") - 1
        pairs = np.unique(text * max(1, len(self.terms)) + at[known])
        return np.divmod(pairs, max(1, len(self.terms)))

    def score(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        text, term = self.present(found, bounds)
        n = len(bounds) - 1
        total = self.start + np.bincount(text, self.weights[term], n)
        for v in self.factors.T:
            total += (np.bincount(text, v[term], n) ** 2 - np.bincount(text, v[term] ** 2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _surprise(hits: np.ndarray, count: np.ndarray, share: float) -> np.ndarray:
    """Squared distance of ``hits`` from the share expected of ``count`` texts, in standard deviations."""
    return (hits - count * share) ** 2 / (np.maximum(count, 1) * share * (1 - share))


def telling_terms(text: np.ndarray, term: np.ndarray, size: int, y: np.ndarray) -> np.ndarray:
    """Which of ``size`` terms tell about the 0/1 label ``y``, by themselves or beside another term.

    Single terms need three texts.  Pairs are tried among all terms that a hundredth of the
    texts have, and need ten texts with both, as there are many more of them.
    """
    n, share = len(y), float(np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3))
    df, hits = np.bincount(term, minlength=size), np.bincount(term, y[text], size)
    telling = (df >= 3) & (df < n) & (_surprise(hits, df, share) > 20)
    common = np.flatnonzero((df >= max(10, n / 100)) & (df < n))
    place = np.full(size, -1)
    place[common] = np.arange(len(common))
    kept = place[term] >= 0
    has = np.zeros((n, len(common)), np.float32)
    has[text[kept], place[term[kept]]] = 1
    toxic = has[y > 0]
    for at in range(0, len(common), 1000):
        both, bad = has[:, at : at + 1000].T @ has, toxic[:, at : at + 1000].T @ toxic
        # Beside a term that tells by itself, only what the pair adds to it counts.
        alone = np.clip(hits[common] / df[common], share, None)
        expected = np.clip(np.maximum(alone[at : at + 1000, None], alone), 1e-3, 1 - 1e-3)
        found = (both >= 10) & (np.abs(bad - both * expected) > 6 * np.sqrt(both * expected * (1 - expected)))
        own = np.arange(len(found))
        found[own, own + at] = False
        telling[common[at : at + 1000][found.any(axis=1)]] = True
    return np.flatnonzero(telling)


def fit(found: np.ndarray, bounds: np.ndarray, y: np.ndarray, n_factors: int = 4, passes: int = 60, spread: float = 10.0) -> FactorisationMachine:
    """Fit to the terms and 0/1 labels of some texts, using all terms that tell about the label alone or in pairs.

    Weights and factors are held near zero as if drawn with the variance ``spread``.
    """
    model = FactorisationMachine(np.unique(found), 0.0, np.empty(0), np.empty((0, n_factors)))
    text, term = model.present(found, bounds)
    model.terms = model.terms[telling_terms(text, term, len(model.terms), y)]
    text, term = model.present(found, bounds)
    n, size, share = len(y), len(model.terms), np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    rng = np.random.default_rng(7)
    # The last row holds the score of a text without terms, which every text has.
    values = np.vstack([np.hstack([np.zeros((size, 1)), rng.normal(0, 0.05, (size, n_factors))]), np.zeros(n_factors + 1)])
    values[size, 0] = np.log(share / (1 - share))
    first, second, step = np.zeros_like(values), np.zeros_like(values), 0
    ends = np.searchsorted(text, np.arange(n + 1))
    parts = -(-n // 500)
    for _ in range(passes if size else 0):
        for chosen in np.array_split(rng.permutation(n), parts):
            counts = ends[chosen + 1] - ends[chosen]
            row = np.repeat(np.arange(len(chosen)), counts)
            at = term[np.repeat(ends[chosen] - np.cumsum(counts) + counts, counts) + np.arange(len(row))]
            own = values[at]
            sums = np.stack([np.bincount(row, column, len(chosen)) for column in own.T], axis=1)
            squares = np.bincount(row, (own[:, 1:] ** 2).sum(1), len(chosen))
            total = values[size, 0] + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - y[chosen]) / len(chosen)
            each = error[row, None] * np.hstack([np.ones((len(row), 1)), sums[row, 1:] - own[:, 1:]])
            slope = np.stack([np.bincount(at, column, size + 1) for column in each.T], axis=1) + values / (spread * n)
            slope[size] = [error.sum(), *np.zeros(n_factors)]
            step += 1
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            pace = 0.05 * (1 - step / (passes * parts + 1))
            values -= pace * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    model.start, model.weights, model.factors = float(values[size, 0]), values[:size, 0].copy(), values[:size, 1:].copy()
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``doc_id, score`` for every ``doc_id, text`` row, learned from ``doc_id, toxic`` labels (1 is toxic).

    The model is fitted to at most ``most`` labelled documents; every document is scored from
    its whole text.  Texts without known terms, NULL ones too, get the score of a text that
    has none.  Other columns are ignored.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, bounds = terms(batch.column("text"))
            lists = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lists, pa.list_(pa.int32())), batch.column("label")], names=["doc_id", "terms", "label"])

    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", most, then=lambda rows: rows.mapInArrow(distinct, "doc_id long, terms array<int>, label int"))
    lists = sample.column("terms").combine_chunks()
    model = fit(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64), sample.column("label").to_numpy().astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(*terms(batch.column("text"))))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def scored_toxicity(spark, folder: str) -> DataFrame:
    """All ``documents`` scored for toxicity; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
