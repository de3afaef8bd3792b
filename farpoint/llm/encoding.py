"""Token ids of whole texts through a ``tokenizers`` file, encoding each distinct word once."""

from __future__ import annotations

import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farpoint.llm.common import slices
from farpoint.llm.hashing import hash_spans, utf8, word_spans

REMEMBERED_WORDS = 4_000_000
PART_BYTES = 1 << 20  # encoding takes some thirty times the memory of the text
# An ASCII letter followed by one of these always ends a token.
ENDINGS = np.isin(np.arange(256), np.frombuffer(b".,!;:$%&#*", np.uint8))
LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    if len(ends) == 0 or ends[-1] == 0:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies, for str.translate on Latin-1."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a vocabulary whose tokens never span white space.

    White space only separates words there, so the ids of a text are those of its words in
    turn.  Distinct words are encoded once and remembered, up to ``REMEMBERED_WORDS``; past
    that the memory starts anew, which changes the time taken and nothing else.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = _byte_characters()
        one = self.tokenizer.encode("Été, of Words", add_special_tokens=False).ids
        if one != [i for word in ("été", ",", "of", "words") for i in self._encode(word)]:
            raise ValueError(f"the tokens of {path} span white space or keep the case of words")
        self._forget()

    def _encode(self, word: str) -> list[int]:
        """Ids of one word; lower-case letters alone are one piece and go straight to the merge table."""
        if word.isascii():
            if word.isalpha():
                return [t.id for t in self.model.tokenize(word.lower())]
        elif word.isalpha() and word.islower() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.characters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    @staticmethod
    def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each word, and of punctuation that follows an ASCII letter."""
        begins, ends = word_spans(data, bounds)
        cuts = np.flatnonzero(ENDINGS[data[1:]] & LETTERS[data[:-1]]) + 1
        cuts = cuts[~np.isin(cuts, begins, assume_unique=True)]
        return np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([ends, cuts]))

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [self._encode(word) for word in words]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), self.ids.dtype, int(lengths.sum()))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, flat])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text begins, with the end as last entry."""
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", PART_BYTES)
        found = [self._encode_part(part.column("text")) for part in parts]
        lengths = [np.diff(bounds) for _, bounds in found]
        return np.concatenate([self.ids[:0], *(ids for ids, _ in found)]), np.cumsum(np.concatenate([np.zeros(1, np.int64), *lengths]))

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8(texts)
        begins, ends = self._pieces(data, bounds)
        raw = data.tobytes()
        # The case matters in special tokens only, such as <|endoftext|>.
        hashes = hash_spans(data, begins, ends, fold=b"<|" not in raw)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            new = first[~known]
            self._learn(keys[~known], [raw[a:b].decode() for a, b in zip(begins[new].tolist(), ends[new].tolist())])
            at = np.searchsorted(self.keys, keys)
        word = at[inverse]
        lengths = self.lengths[word]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return gather(self.ids, self.starts[word], lengths), offsets[np.searchsorted(begins, bounds)]
