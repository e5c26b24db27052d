"""Token ids of whole texts, word by word from a bounded store of words already seen.

Byte-level BPE never merges over the space before a word, so a text's ids are those of
its words, each with the space before it.  Frequent words are encoded once per worker.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np

#: Words a worker remembers; others are encoded each time they occur.
REMEMBERED = 600_000
_LONGEST = 48
_MARKS = tuple(".,;:!?")
_UNEVEN_SPACE = re.compile(r" (?:\s|$)")
_WORD_START = re.compile(r"(?= \S)")


class _Words(dict):
    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.marks = {mark: encode(mark) for mark in _MARKS}

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in _MARKS and word[:-1].isalpha():
            # letters and a mark never merge, so the word without it serves as well
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self.encode(" " + word)
        if len(self) < REMEMBERED and len(word) <= _LONGEST:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with ``encode_part``, which gives the ids of a part as little-endian 32-bit integers."""

    def __init__(self, encode_part: Callable[[str], bytes]):
        self._part = encode_part
        self._words = _Words(encode_part)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _UNEVEN_SPACE.search(text):
            # white space before a space belongs to the part before it
            first, *words = _WORD_START.split(text)
            words = [w[1:] for w in words]
        else:
            first, *words = text.split(" ")
        head = self._part(first) if first else b""
        return head + b"".join(map(self._words.__getitem__, words))


def _byte_letters() -> dict[int, str]:
    """The printable letter that a byte-level vocabulary writes for each byte: printable
    Latin-1 characters stand for themselves, the others for 256, 257, ... in order."""
    own = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.cache
def library_encoder(path: str) -> TextEncoder:
    """Encoder for a byte-level BPE file of the tokenizers library; strings of special tokens count as text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model, letters = tokenizer.model, _byte_letters()

    def encode(part: str) -> bytes:
        if part[1:].isalpha() and part[0] == " ":  # one pre-token: no need to split it
            ids = [t.id for t in model.tokenize(part.encode().decode("latin-1").translate(letters))]
        else:
            ids = tokenizer.encode(part, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    return TextEncoder(encode)
