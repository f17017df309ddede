"""Tokenising whole texts quickly: each distinct word is encoded once per worker."""

from __future__ import annotations

import functools
import os
import re
import string
import struct
from unicodedata import is_normalized

import numpy as np

# Words remembered per Python worker; about 200 bytes each.
CACHED_WORDS = 1_000_000

# Texts with runs of white space, or with other white space than spaces and
# line feeds, are cut by the slower pattern below.
_UNUSUAL = ["  ", " \n", "\n ", "\n\n", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
_LETTER_BEFORE = frozenset(" " + string.ascii_letters)
# An apostrophe may begin a piece with letters in it.
_MARKS = string.punctuation.replace("'", "")
_LATIN_END = "\u0250"
_UNIT_START = re.compile(r"(?<=\S)(?=[ \n])")


class ByteSymbols(dict):
    """How byte-level merge rules write each character, by code point."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        [(symbols, _)] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = symbols
        return symbols


class WordEncoder(dict):
    """Encode texts with a ``tokenizers`` file, one word at a time.

    Byte-level and word-end BPE both start a new piece where white space
    follows a non-space character, so a text's ids are the ids of its words,
    each taken with the white space before it. Words repeat, so most are found
    in this dictionary. Results equal ``Tokenizer.encode(text,
    add_special_tokens=False).ids``.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        lower, upper = (self.tokenizer.encode(x, add_special_tokens=False) for x in (" a", " A"))
        self.space = lower.tokens[0][0].replace("a", "")
        self.folds_case = lower.ids == upper.ids
        self.symbols = ByteSymbols()

    def __missing__(self, unit: str) -> bytes:
        first, word = unit[:1], unit[1:]
        if first == "\n" and word and not word[0].isspace():
            found = self[first] + self[word]
        elif (letters := word.rstrip(_MARKS)) != word and letters.lower().isalpha() and letters.isalpha() and first in _LETTER_BEFORE:
            # Marks after letters are a piece of their own; the word itself is often known. (Some
            # letters, such as İ, end in a combining mark in lower case, which stays with the marks.)
            found = self[first + letters] + self[word[len(letters):]]
        elif (first == " " and word.isalpha() and max(word) < _LATIN_END and "İ" not in word
              and is_normalized("NFC", word)):
            # Latin letters are one piece for the merge rules, which saves the
            # costly general path.
            if self.folds_case and word != (lower := word.lower()):
                found = self[first + lower]
            else:
                pieces = self.model.tokenize(self.space + word.translate(self.symbols))
                found = struct.pack(f"<{len(pieces)}I", *[p.id for p in pieces])
        else:
            ids = self.tokenizer.encode(unit, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[unit] = found
        return found

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """Ids of each text followed by ``end_id``; a null text counts as empty."""
        if len(self) > CACHED_WORDS:
            self.clear()
        end = struct.pack("<I", end_id)
        ids = self.__getitem__
        return [np.frombuffer(b"".join(map(ids, units(text or ""))) + end, "<u4") for text in texts]


def units(text: str) -> list[str]:
    """The words of a text, each with the white space before it."""
    if any(c in text for c in _UNUSUAL):
        return _UNIT_START.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks."""
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
