"""Token ids of whole texts with a public tokenizer file.

The tokenizer drops white space and never joins characters across it, so a text's ids are
those of its space-separated words in order, and the ids of words are remembered. New
words take the tokenizer's full path, except plain runs of letters, by far the most: they
are merged by tiktoken, which applies the same merge table several times faster.
"""

from __future__ import annotations

import json
import os
import string
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
# Words remembered per generation, and the longest of them.
_WORDS, _WORD_BYTES = 300_000, 40
_PUNCTUATION = string.punctuation.encode()


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _LetterMerger:
    """The file's merge table applied to a word of letters.

    The table marks a word's last character with ``</w>``; here a zero byte follows the
    word, and joining it to the last byte comes before all other merges.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Printable Latin-1 bytes stand for themselves in the file, the others are numbered from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}

        def as_bytes(token: str) -> bytes:
            bare = token.removesuffix("</w>")
            return bytes(byte_of[c] for c in bare) + b"\0" * (bare != token)

        ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 0]): 256 + b for b in range(256)}
        for pair in model["merges"]:
            ranks.setdefault(as_bytes("".join(pair if isinstance(pair, list) else pair.split(" "))), len(ranks))
        special = {"<|startoftext|>", "<|endoftext|>"}
        ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in special}
        self._ids = np.zeros(len(ranks), "<u4")
        for token, rank in ranks.items():
            self._ids[rank] = ids.get(token, 0)
        self._merge = tiktoken.Encoding("letters", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(self, word: str) -> bytes:
        return self._ids[self._merge(word + "\0")].tobytes()


class _Words(dict):
    """Ids by word: what recent texts use stays, what only older ones used is forgotten."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= _WORD_BYTES:
            self[word] = ids
        return ids

    def age(self) -> None:
        if len(self) > _WORDS:
            self.older = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts to ids, held as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        # Control tokens spelled out in a text are ordinary text.
        self._tokenizer.encode_special_tokens = True
        self._letters = _LetterMerger(path)
        self._words = _Words(self._encode_word)

    def _encode_word(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if stem and stem != word and stem[-1:].isalnum():
            return self._words[stem] + self._words[word[len(stem) :]]
        text = word.decode("utf-8", "replace")
        # Capital sigma has two small forms; a word with it takes the full path.
        if text.isalpha() and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            small = text.lower()
            if small.isalpha():
                return self._letters.ids(small)
        encoded = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, "<u4").tobytes()

    def encode(self, text: bytes | None) -> bytes:
        self._words.age()
        return b"".join(map(self._words.__getitem__, (text or b"").lower().split()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of one file, loaded once per Python process."""
    return WordEncoder(path)
