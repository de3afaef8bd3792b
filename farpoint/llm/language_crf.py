"""Label the language of every word with a linear-chain conditional random field.

A word's own evidence comes from its affixes, its runs of three bytes and its place in a
hashed lexicon.  Learned transitions between the languages of neighbours decide the words
that say little by themselves, so passages in another language stand out in mixed texts.
The forward-backward algorithm gives each word's language probabilities; a document's
language is the one with the greatest sum.  Long texts are worked through in stretches of 64
words side by side, each of which starts from what its neighbours found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.common import labelled_sample, with_columns
from farpoint.llm.encoding import gather
from farpoint.llm.hashing import hash_spans, utf8, word_spans
from farpoint.session import read_table

CHAIN = 64
SLOTS = 1 << 16
UNKNOWN = "und"


@dataclass
class Words:
    """The words of some texts: each one's index among the distinct words, and the distinct words' features."""

    bounds: np.ndarray
    word: np.ndarray
    features: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, bounds = utf8(texts)
        begins, ends = word_spans(data, bounds)
        _, first, word = np.unique(hash_spans(data, begins, ends), return_index=True, return_inverse=True)
        order = np.argsort(first)
        word = np.argsort(order)[word]
        at = np.searchsorted(begins, bounds)
        begins, ends = begins[first[order]], ends[first[order]]
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        # Each distinct word between two spaces: its runs of three bytes hold its short affixes.
        sizes = ends - begins + 2
        stops = np.cumsum(sizes)
        line = np.full(int(stops[-1]) + 2 if len(stops) else 2, 32, np.int64)
        place = np.ones(len(line) - 2, bool)
        place[stops - 1] = place[stops - sizes] = False
        line[:-2][place] = gather(lower, begins, ends - begins)
        runs = (line[:-2] * 65536 + line[1:-1] * 256 + line[2:]) * 0x9E3779B1 % (1 << 32) >> 16
        runs = runs[np.delete(np.arange(len(runs)), stops - 1)] if len(stops) else runs
        stops = stops - np.arange(1, len(stops) + 1)
        head = hash_spans(lower, begins, np.minimum(ends, begins + 5)) >> np.uint64(48)
        tail = hash_spans(lower, np.maximum(begins, ends - 5), ends) >> np.uint64(48)
        whole = hash_spans(lower, begins, ends) >> np.uint64(48)
        extra = np.stack([head + np.uint64(SLOTS), tail + np.uint64(2 * SLOTS), whole + np.uint64(3 * SLOTS)], axis=1).astype(np.int64)
        features = np.insert(runs, np.repeat(stops, 3), extra.reshape(-1)) if len(stops) else runs[:0]
        return cls(at, word, features, stops + 3 * np.arange(1, len(stops) + 1))

    def chains(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and length of each stretch, longest first, and which one precedes it in its text, or -1."""
        n = np.diff(self.bounds)
        parts = -(-n // CHAIN)
        at = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        lengths = np.minimum(CHAIN, np.repeat(n, parts) - at * CHAIN)
        order = np.argsort(-lengths, kind="stable")
        place = np.argsort(order)
        before = np.where(at > 0, np.roll(place, 1), -1)
        return (np.repeat(self.bounds[:-1], parts) + at * CHAIN)[order], lengths[order], before[order]


@dataclass
class LanguageField:
    """``weights`` by feature and language, ``moves`` by a word's and the next word's language."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, words: Words) -> np.ndarray:
        """Each distinct word's score by language."""
        if not len(words.ends):
            return np.empty((0, len(self.languages)))
        sums = np.add.reduceat(self.weights[words.features], np.concatenate([[0], words.ends[:-1]]), axis=0)
        return sums / np.sqrt(np.diff(words.ends, prepend=0))[:, None]

    def marginals(self, words: Words, passes: int = 2) -> tuple[np.ndarray, np.ndarray]:
        """Each word's language probabilities, and the expected number of moves between languages.

        From the second of the ``passes`` on, messages cross the ends of stretches.  What a word
        says fades within a stretch, so two passes give what one chain over the text would.
        """
        scores = self.evidence(words)
        local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))[words.word]
        starts, lengths, before = words.chains()
        later = np.flatnonzero(before >= 0)
        moves, count = np.exp(self.moves), len(self.languages)
        # Stretches are sorted by length, so those that reach a step are the first ones.
        reach = [int(np.searchsorted(-lengths, -step, "left")) for step in range(CHAIN + 1)]
        forward = np.empty((len(words.word), count))
        after = np.ones((len(starts), count))
        for k in range(passes if len(later) else 1):
            state, ahead_of = np.ones((2, len(starts), count))
            if k:
                earlier = before[later]
                state[later] = forward[starts[earlier] + lengths[earlier] - 1] @ moves
                ahead_of[earlier] = local[starts[later]] * after[later] @ moves.T
            after = ahead_of / ahead_of.sum(axis=1, keepdims=True)
            for step in range(int(lengths.max(initial=0))):
                n = reach[step]
                at = starts[:n] + step
                state = local[at] * (state[:n] @ moves if step else state)
                state /= state.sum(axis=1, keepdims=True)
                forward[at] = state
            pairs, out = np.zeros((count, count)), np.empty_like(forward)
            for step in range(int(lengths.max(initial=0)) - 1, -1, -1):
                n, longer = reach[step], reach[step + 1]
                at = starts[:n] + step
                if longer:
                    ahead = local[at[:longer] + 1] * after[:longer]
                    here = forward[at[:longer]]
                    back = ahead @ moves.T
                    pairs += moves * (here.T @ (ahead / (here * back).sum(axis=1, keepdims=True)))
                    after[:longer] = back / back.sum(axis=1, keepdims=True)
                both = forward[at] * after[:n]
                out[at] = both / both.sum(axis=1, keepdims=True)
        return out, pairs


def fit(texts: pa.Array, languages: np.ndarray, steps: int = 25, ridge: float = 1e-6) -> LanguageField:
    """Fit to texts whose words count as being in the text's language."""
    names = sorted(set(languages))
    field = LanguageField(names, np.zeros((4 * SLOTS, len(names)), np.float32), np.zeros((len(names), len(names))))
    words = Words.of(texts)
    if len(names) < 2 or not len(words.word):
        return field
    label = np.repeat(np.searchsorted(names, languages), np.diff(words.bounds))
    _, lengths, _ = words.chains()
    seen = np.bincount(label, minlength=len(names)).astype(float)
    same = np.diag(seen * (lengths - 1).sum() / lengths.sum())
    truth = np.zeros((len(words.ends), len(names)))
    np.add.at(truth, (words.word, label), 1)
    scale = np.diff(words.ends, prepend=0)
    owner = np.repeat(np.arange(len(scale)), scale)
    squares, move_squares = np.full_like(field.weights, 1e-8), np.full_like(field.moves, 1e-8)
    for _ in range(steps):
        found, pairs = field.marginals(words, passes=1)
        error = truth - np.stack([np.bincount(words.word, found[:, k], len(scale)) for k in range(len(names))], axis=1)
        error /= np.sqrt(scale)[:, None] * len(words.word)
        slope = np.stack([np.bincount(words.features, error[owner, k], 4 * SLOTS) for k in range(len(names))], axis=1) - ridge * field.weights
        squares += slope**2
        field.weights += (0.5 * slope / np.sqrt(squares)).astype(np.float32)
        slope = (same - pairs) / len(words.word) - 0.01 * field.moves
        move_squares += slope**2
        field.moves += 0.3 * slope / np.sqrt(move_squares)
    return field


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter; ASCII letters are looked for first."""
    data, bounds = utf8(texts)
    plain = np.flatnonzero((data | 32) - 97 < 26)
    found = np.diff(np.searchsorted(plain, bounds)) > 0
    for i in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def with_languages(docs: DataFrame, known: DataFrame, most: int = 400) -> DataFrame:
    """``docs`` with ``_lang`` and ``_sure``, the language and score that ``document_languages`` describes."""
    sample = labelled_sample(docs.select("doc_id", "text"), known, "lang", most, each=True)
    field = fit(sample.column("text").combine_chunks(), np.array(sample.column("label").to_pylist(), dtype=object))
    names = np.array([*field.languages, UNKNOWN], dtype=object)

    def label(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        found = field.marginals(words)[0]
        total = np.concatenate([np.zeros((1, found.shape[1])), found.cumsum(axis=0)])
        shares = np.diff(total[words.bounds], axis=0) / np.maximum(np.diff(words.bounds), 1)[:, None]
        sure = has_letter(texts) & (len(names) > 1)
        best = np.where(sure, shares.argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
        score = np.where(sure, shares.max(axis=1, initial=0), 0.0).clip(0, 1)
        return [pa.array(names[best], pa.string()), pa.array(score)]

    return with_columns(docs, "_lang string, _sure double", label)


def document_languages(docs: DataFrame, known: DataFrame, most: int = 400) -> DataFrame:
    """``doc_id, lang_pred, score`` for every ``doc_id, text`` row, learned from ``doc_id, lang`` rows.

    The model is fitted to at most ``most`` documents of each known language; every document is
    labelled from its whole text.  ``score`` is the mean probability of the language over its
    words.  NULL texts and those without a letter get ``und`` and 0.  Other columns are ignored.
    """
    found = with_languages(docs.select("doc_id", "text"), known, most)
    return found.select("doc_id", F.col("_lang").alias("lang_pred"), F.col("_sure").alias("score"))


def identified_languages(spark, folder: str) -> DataFrame:
    """The language of all ``documents``; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    found = document_languages(docs, docs.select("doc_id", "lang").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
