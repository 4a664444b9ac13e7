"""Encoding whole texts with a tokenizers file, one distinct piece of text at a time."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from operator import attrgetter

# Unicode white space, as the tokenizers' split patterns see it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# No token crosses these pieces: a word with the one space before it, or white space.
_WITH_SPACE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WORDS = re.compile(f"[^{_SPACE}]+")

# A word of Latin letters, which need no normalising but of case, perhaps with one punctuation mark.
_LATIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]?)")

# Byte-level tokenizers write printable bytes as themselves and the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}
_SPACE_NAME = _BYTE_NAMES[32]
_TOKEN_ID = attrgetter("id")


class PieceIds(dict):
    """The packed ids of each piece seen so far; a new piece is encoded when it is looked up.

    Most new pieces are a word of letters, perhaps with one punctuation mark after
    it.  Byte-level tokenizers never join the two, so the mark is taken off and the
    word goes straight to the tokenizer's model; any other piece takes the whole
    way.  The table starts anew when it is full, which changes no result.
    """

    def __init__(self, tokenizer, lower: bool, most: int):
        super().__init__()
        self._tokenizer, self._lower, self._most = tokenizer, lower, most
        self._tokenize = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        latin = _LATIN.fullmatch(piece)
        if latin is None:
            ids = array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        elif latin[2]:
            ids = self[latin[1]] + self[latin[2]]
        elif self._lower and piece != piece.lower():
            ids = self[piece.lower()]
        else:
            named = piece.replace(" ", _SPACE_NAME) if piece.isascii() else (
                piece.encode().decode("latin-1").translate(_BYTE_NAMES))
            ids = array("I", map(_TOKEN_ID, self._tokenize(named))).tobytes()
        if len(piece) <= 64:  # longer ones are rarely seen again, and of any size
            if len(self) >= self._most:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Gives the ids of whole texts as packed unsigned 32-bit integers.

    ``keeps_spaces`` tells the two kinds of byte-level tokenizers apart: those
    that keep case and white space, and those that lower-case words and drop
    white space.  Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str, keeps_spaces: bool, cache_pieces: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        self._find = (_WITH_SPACE if keeps_spaces else _WORDS).findall
        self._ids = PieceIds(tokenizer, not keeps_spaces, cache_pieces)
        self.vocabulary_size = tokenizer.get_vocab_size()

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self._ids.__getitem__, self._find(text or "")))


@lru_cache(maxsize=2)
def text_encoder(definition: str, keeps_spaces: bool) -> TextEncoder:
    """The worker's encoder for a tokenizer's JSON definition."""
    return TextEncoder(definition, keeps_spaces)
