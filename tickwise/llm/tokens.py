"""Token ids of whole texts under a public vocabulary file, cached word by word."""

from __future__ import annotations

from functools import cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Most words that one Python worker keeps the ids of.
KEPT_WORDS = 1_000_000
#: Marks that end a word without belonging to it; the vocabulary splits them from letters.
ENDINGS = b".,;:!?*&$%#\"()|'"
#: Writes each byte of a text as the letter that stands for it in the vocabulary.
BYTE_LETTERS = ByteLevel(add_prefix_space=False, use_regex=False)


class WordIds(dict):
    """Ids of a word as little-endian 32-bit numbers, worked out when first asked for.

    For byte-level vocabularies that lower-case texts and split them at white space and between
    letters and other marks, the ids of a text are those of its words in a row.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(ENDINGS)
        if stem != word and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        else:
            text = word.decode("utf-8", "replace")
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                # Letters alone with nothing to normalise go straight to the merges.
                [(letters, _)] = [(text, None)] if text.isascii() else BYTE_LETTERS.pre_tokenize_str(text)
                ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
            else:
                ids = self.encode(word)
        if len(word) <= 40:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text."""
        if b"<|" in text:  # may hold a special token, whose letters' case counts
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


@cache
def word_ids(path: str) -> WordIds:
    """One per vocabulary and Python worker."""
    return WordIds(path)
