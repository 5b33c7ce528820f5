"""Token ids of whole texts, word by word, with a tokenizer whose tokens never cross white space.

Most words of a corpus repeat, so each worker keeps the ids of the words it
has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from vaultline.llm.text import Words

DEFAULT_FILE = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def read_tokenizer(path: str | None) -> str:
    """The tokenizer's definition (a few megabytes of JSON), to be sent to the workers."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte as its own printable letter, or as the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return {b: chr(b if b in printable else next(free)) for b in range(256)}


def gathered(values: np.ndarray, at: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs ``values[at[k] : at[k] + lengths[k]]`` for each k in ``order``, one after the other."""
    length = lengths[order]
    first = np.cumsum(length) - length
    return values[np.repeat(at[order] - first, length) + np.arange(length.sum())]


class WordEncoder:
    """Ids of the words of many texts; equal to encoding each whole text with the tokenizer.

    ``remembered`` bounds the words kept between batches; when it is reached
    the memory starts anew, which costs time and changes no result.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.remembered = self.tokenizer.model, remembered
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.mark = os.path.commonprefix(self.special)
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        # The short way below is written for this make of tokenizer; any other goes through its own encode().
        self.short = kinds == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        self.pattern = regex.compile("\n|" + steps[0]["pattern"]["Regex"]) if self.short else None
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.lengths, self.at = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Parts of words; number 0 is the mark between words, which has no ids.
        self.pieces: dict[str, int] = {"\n": 0}
        self.piece_ids, self.piece_lengths = array("I"), array("q", [0])

    def _piece_numbers(self, words: list[str]) -> np.ndarray:
        """The pieces of all words in order, with a 0 after each word."""
        text = "\n".join([*words, ""])
        if not text.isascii():
            # Letter by letter, as the tokenizer lower-cases: a capital sigma has no special form at a word's end.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        found = self.pattern.findall(text.lower())
        for piece in set(found).difference(self.pieces):
            plain = piece.isascii() and piece.isprintable()
            letters = piece if plain else piece.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(letters)]
            self.pieces[piece] = len(self.piece_lengths)
            self.piece_ids.extend(ids)
            self.piece_lengths.append(len(ids))
        return np.fromiter(map(self.pieces.__getitem__, found), np.int64, len(found))

    def _learn(self, words: list[str]) -> None:
        if self.short:
            odd = {w for w in words if any(s in w for s in self.special)} if self.mark in "\n".join(words) else set()
            words = [w for w in words if w not in odd] if odd else words
            numbers = self._piece_numbers(words)
            lengths = np.frombuffer(self.piece_lengths, np.int64)
            ids = gathered(np.frombuffer(self.piece_ids, np.uint32), np.cumsum(lengths) - lengths, lengths, numbers)
            ends = np.cumsum(lengths[numbers])[numbers == 0]
            self._add(words, ids, np.diff(ends, prepend=0))
            words = list(odd)
        found = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        self._add(words, np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found], np.int64))

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        self.at = np.cumsum(self.lengths) - self.lengths

    def _numbers(self, vocabulary: pa.Array) -> np.ndarray:
        if len(self.known) > self.remembered:
            self.forget()
        words = vocabulary.to_numpy(zero_copy_only=False)
        self._learn([w for w in words if w not in self.known])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def counts(self, words: Words) -> np.ndarray:
        """The number of tokens of each word."""
        number = self._numbers(words.vocabulary)
        return self.lengths[number][words.codes]

    def encode(self, words: Words, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text starts; ``end`` is put after each text."""
        number = self._numbers(words.vocabulary)
        length = self.lengths[number][words.codes]
        before = np.concatenate([[0], np.cumsum(length)])[words.starts]  # tokens before each text, without ends
        ids = gathered(self.ids, self.at[number], self.lengths[number], words.codes)
        if end is None:
            return ids, before
        return np.insert(ids, before[1:], end), before + np.arange(len(before))
