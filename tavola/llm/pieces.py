"""Splitting texts into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1 << 16

split_pieces = regex.compile(PATTERN).findall
_CUT = regex.compile(r"(?<=\S)\s")
_SPACE = "".join(filter(regex.compile(r"\s").match, map(chr, range(0x3001))))
# A word with the space before it, or other white space: one or more whole pieces, found faster.
_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def blocks(text: str) -> Iterator[list[str]]:
    """The words of a text in order, as lists for blocks of about ``BLOCK`` characters.

    Blocks end before white space that follows a word, a place that no piece spans.
    """
    at = 0
    while len(text) - at > BLOCK and (cut := _CUT.search(text, at + BLOCK)):
        yield _WORD.findall(text, at, cut.start())
        at = cut.start()
    yield _WORD.findall(text, at)


class PieceIds(dict):
    """Word or piece -> its token ids as little-endian unsigned 32-bit integers.

    Words are split into pieces and each piece is encoded. Ids of short words and pieces are
    remembered in two generations of up to ``limit`` each. When the newer one is full, it takes the
    older one's place, so frequent words stay and those not seen again go.
    """

    limit = 100_000

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode_piece, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            pieces = split_pieces(word)
            ids = self.encode_piece(word) if len(pieces) == 1 else b"".join(map(self.__getitem__, pieces))
        if len(word) < 32:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> Iterator[bytes]:
        """Token ids of a text, block by block. Null counts as empty."""
        for words in blocks(text or ""):
            yield b"".join(map(self.__getitem__, words))
