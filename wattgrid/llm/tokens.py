"""Token ids of whole texts, encoded word by word with a cache.

The lower-casing word vocabulary drops white space and never joins characters
across it, so a text's ids are the ids of its words in order. Words repeat far
more often than texts, which makes a bounded cache of encoded words several
times faster than encoding every text.
"""

from __future__ import annotations

import re
import struct

import regex
from tokenizers import Tokenizer

#: Words whose normal form needs no Unicode tables: printable, up to U+00FF.
_PLAIN_WORD = re.compile(r"[!-~\xa1-\xff]+")
#: How the vocabulary splits a lower-case word into the pieces it encodes.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The visible character that byte-level vocabularies write for each byte."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class WordEncoder(dict):
    """Maps a word without white space to its ids, packed as little-endian uint32.

    Holds at most ``max_words`` words; beyond that it starts afresh.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 400_000):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._symbols = byte_symbols()
        self._pieces: dict[str, bytes] = {}
        self._max_words = max_words

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._max_words:
            self.clear()
            self._pieces.clear()
        if _PLAIN_WORD.fullmatch(word) and "<|" not in word:
            ids = b"".join(map(self._piece, _PIECES.findall(word.lower())))
        else:
            ids = pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            symbols = piece if piece.isascii() else "".join(
                [self._symbols[b] for b in piece.encode()])
            ids = pack_ids([token.id for token in self._model.tokenize(symbols)])
            self._pieces[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; null has none."""
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
