"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

WORDS_KEPT = 800_000  # per task process; beyond that the words start anew

# Signs that may end a word; a run of them is a token sequence of its own.
SIGNS = ".,;:!?#$%&*()-"

# str.split() takes these for white space, tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return Tokenizer.from_file(path)


class WordIds(dict):
    """Ids of words as bytes.

    For tokenizers that ignore case, drop white space, never join words across
    it, and split letters from signs.
    """

    def __init__(self, path: str):
        self.tokenizer, self.parts = tokenizer(path), {}

    def pack(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def part(self, letters: str) -> bytes:
        """Ids of a run of small ASCII letters or of signs, which need no preparation before the merges."""
        ids = self.parts.get(letters)
        if ids is None:
            ids = self.parts[letters] = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        return ids

    def learn(self, words: set[str]) -> None:
        """Add the ids of new words; all but plain words go through the whole tokenizer."""
        other = []
        for word in words:
            letters = word.rstrip(SIGNS)
            if letters.isascii() and letters.isalpha():
                signs = word[len(letters):]
                self[word] = self.part(letters.lower()) + self.part(signs) if signs else self.part(letters.lower())
            else:
                other.append(word)
        self.update(zip(other, self.pack(other)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as little-endian unsigned 32-bit numbers."""
        words = [None if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        if len(self) > WORDS_KEPT:
            self.clear()
            self.parts.clear()
        self.learn(set().union(*filter(None, words)).difference(self))
        return [self.pack([t])[0] if w is None else b"".join(map(self.__getitem__, w)) for t, w in zip(texts, words)]


@lru_cache(maxsize=4)
def word_ids(path: str) -> WordIds:
    """The ids that this process has already found; shared by its tasks."""
    return WordIds(path)
