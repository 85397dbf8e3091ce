"""Token ids of whole texts, encoded once per distinct word.

A tokenizer never merges across a space between two visible characters, so a text
may be cut before each such space and its ids are those of its words in order.  Words repeat far more often
than texts do, so a worker remembers the ids of the words it has met and asks
the tokenizer library only for new ones.  The result equals encoding the whole
text at once.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Before a space with no white space of any kind on either side.
LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c != " "]
# Words a worker remembers during a task before it starts afresh: about 180 MB.
REMEMBERED_WORDS = 400_000
# A space, Latin letters and at most one mark: these skip the tokenizer's own
# splitting rules, which cost more than its merges.
PLAIN_WORD = re.compile(" ([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
# Byte-level vocabularies write each byte as one visible character: bytes that
# are visible in Latin-1 as themselves, the others from U+0100 on in order.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SIGNS = {byte: 0x100 + n for n, byte in enumerate(_HIDDEN)}


def cut_words(text: str) -> list[str]:
    """Pieces of ``text`` that join to it again and are encoded independently."""
    touching = any(c in text and (c + " " in text or " " + c in text) for c in OTHER_SPACES)
    if touching or "  " in text or "\0" in text:
        return LONE_SPACE.split(text)
    return text.replace(" ", "\0 ").split("\0")


class WordTokens:
    """Ids by word for one tokenizer file, each word's as little-endian uint32 bytes."""

    def __init__(self, path: str, capacity: int = REMEMBERED_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.capacity = capacity
        # Words met lately, and those of the time before.  When the first half
        # is full it becomes the second, so words in steady use stay known.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # How this tokenizer writes a plain word before it merges: with or
        # without a sign for the space, and in lower case or not.
        probe = self._pieces(" Ab")
        self.space = probe[0][:-2] if len(probe) == 1 and probe[0].lower().endswith("ab") else None
        self.lower = probe[0].endswith("ab")

    def forget(self) -> None:
        """Free the words, since workers live on and serve other stages."""
        self.known, self.older = {}, {}

    def _pieces(self, text: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def ids(self, text: str) -> bytes:
        """All token ids of ``text`` as consecutive little-endian uint32 values."""
        words = cut_words(text)
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > self.capacity // 2:
                self.older, self.known = self.known, {}
                new = set(words)
            seen = {w for w in new if w in self.older}
            self.known.update((w, self.older[w]) for w in seen)
            self._learn(new - seen)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        merge, other = self.tokenizer.model.tokenize, []
        for w in words:
            plain = PLAIN_WORD.fullmatch(w) if self.space is not None else None
            if plain is None:
                other.append(w)
                continue
            letters, mark = plain.groups()
            if self.lower:
                letters = letters.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(BYTE_SIGNS)
            tokens = merge(self.space + letters)
            if mark:
                tokens += merge(mark)
            self.known[w] = array("I", [t.id for t in tokens]).tobytes()
        for w, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[w] = np.asarray(e.ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The table of this worker process for the tokenizer at ``path``."""
    return WordTokens(path)
