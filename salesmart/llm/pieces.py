"""Tokens of whole texts, found piece by piece.

A text is cut before each blank or line end that follows a word.  Tokenizers
whose tokens never hold a word and a blank after it always end a token there,
so the tokens of the pieces, in a row, are those of the text.  Each distinct
piece is encoded once, and what was derived from it is kept between batches up
to a bounded size; pieces that keep coming back are never forgotten.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
CUT = "\0"
# Texts with these characters are cut by BOUNDARY itself; no white space lies beyond U+3000.
UNUSUAL = [CUT, *(x for x in map(chr, range(0x3001)) if x.isspace() and x not in " \n")]
KEPT_BYTES = 64 << 20  # size of kept pieces, with PIECE_BYTES more for each
PIECE_BYTES = 64
CALL_CHARS = 1 << 16


def cut(text: str) -> list[str]:
    """The pieces of a text, as ``BOUNDARY`` splits it; plain replacements are faster."""
    if any(map(text.__contains__, UNUSUAL)):
        return BOUNDARY.split(text)
    marked = text.replace(" ", f"{CUT} ").replace("\n", f"{CUT}\n")
    return marked.replace(f" {CUT}", " ").replace(f"\n{CUT}", "\n").removeprefix(CUT).split(CUT)


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each token id of a byte-level tokenizer; special tokens stand for their own text."""
    alphabet = byte_alphabet()
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = {i: t for t, i in tokenizer.get_vocab().items()}
    return [special[i] if i in special else bytes(map(alphabet.__getitem__, vocabulary.get(i, ""))) for i in range(max(vocabulary) + 1)]


def calls(pieces: list[str]) -> Iterator[list[str]]:
    """Cut a list of pieces into runs that can be encoded as one text, since each piece in it leads from a blank to a word."""
    call, size = [], 0
    for piece in pieces:
        if piece[0] in " \n" and not piece[-1].isspace():
            call.append(piece)
            size += len(piece)
            if size >= CALL_CHARS:
                yield call
                call, size = [], 0
        else:
            if call:
                yield call
                call, size = [], 0
            yield [piece]
    if call:
        yield call


def byte_ends(call: list[str]) -> np.ndarray:
    """Where each piece of a call ends in the UTF-8 bytes of the joined text."""
    return np.cumsum([len(piece.encode()) for piece in call])


def encode_pieces(pieces: list[str], encode: Callable[[str], list[int]], lengths: np.ndarray) -> Iterator[bytes]:
    """The token ids of each piece, in order, as 32-bit little-endian integers.

    The ids of a call are cut by the byte ``lengths`` of the tokens.
    """
    for call in calls(pieces):
        ids = np.array(encode("".join(call)), "<i4")
        reached, wanted = np.cumsum(lengths[ids]), byte_ends(call)
        ends = np.searchsorted(reached, wanted) + 1
        if not np.array_equal(reached[np.minimum(ends, len(ids)) - 1], wanted):
            raise ValueError("the tokenizer changes the text or joins its pieces")
        found, start = ids.tobytes(), 0
        for end in (4 * ends).tolist():
            yield found[start:end]
            start = end


def _kept_size(pieces: set[str]) -> int:
    return sum(map(len, pieces)) + PIECE_BYTES * len(pieces)


class PieceValues:
    """What ``derive`` gives for the pieces of texts, computed once for each distinct piece.

    Once the pieces fill half of ``kept_bytes`` they become the older ones, and
    the older ones before them are forgotten, except those met again meanwhile.
    """

    def __init__(self, derive: Callable[[list[str]], Iterable], kept_bytes: int = KEPT_BYTES):
        self.derive = derive
        self.kept_bytes = kept_bytes
        self.known: dict = {}
        self.older: dict = {}
        self.size = 0

    def of(self, texts: Iterable[str]) -> Iterator[list]:
        """For each text, the values of its pieces; an empty text has none."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= 16 * CALL_CHARS:
                yield from self._of_group(group)
                group, size = [], 0
        yield from self._of_group(group)

    def _of_group(self, texts: list[str]) -> Iterator[list]:
        split = [cut(text) if text else [] for text in texts]
        needed = set().union(*split)
        missing = needed.difference(self.known)
        if missing and self.size + _kept_size(missing) > self.kept_bytes // 2:
            self.known, self.older, self.size, missing = {}, self.known, 0, needed
        self.size += _kept_size(missing)
        known = self.known
        again = self.older.keys() & missing
        known.update((piece, self.older[piece]) for piece in again)
        # Pieces that can be encoded together come first.
        ordered = sorted(missing - again, key=lambda piece: piece[0] not in " \n" or piece[-1].isspace())
        known.update(zip(ordered, self.derive(ordered), strict=True))
        for pieces in split:
            yield [*map(known.__getitem__, pieces)]
