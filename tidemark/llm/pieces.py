"""Encode texts piece by piece, each distinct piece once.

Byte-level tokenizers cut a text into units before they merge bytes. Texts are cut here only where such a
tokenizer always cuts too, so the ids of the pieces, one after the other, are the ids of the text.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np

# A word with the space before it; marks with the space before them; white space up to the last that something follows.
# An apostrophe stays with the letters after it, since both may be one unit.
PIECE = re.compile(r" ?[^\W_]+(?:'[^\W_]+)*| ?(?:[^\w\s]|_)+(?:(?<=')[^\W_]+(?:'[^\W_]+)*)?|\s+(?=\s\S)|\s+")
CACHED_PIECES = 600_000


def is_unclear(piece: str) -> bool:
    """Whether other software may class a character differently: separators 1C to 1F, and what Unicode has yet to assign."""
    return not piece.isprintable() and any("\x1c" <= c <= "\x1f" or unicodedata.category(c) == "Cn" for c in piece)


class PieceEncoder:
    """Encodes whole texts from the ids of their pieces, which it keeps.

    ``encode_pieces`` gives the ids of each piece as 32-bit integers. A text with an unclear character or the string of
    an ``added`` token, which cuts the text before anything else, goes to ``encode_whole`` in one piece.
    """

    def __init__(self, added: Iterable[str], encode_pieces: Callable[[list[str]], Iterable[bytes]],
                 encode_whole: Callable[[str], bytes]):
        self.added, self.encode_pieces, self.encode_whole = [*added], encode_pieces, encode_whole
        self.known: dict[str, bytes] = {}
        self.unclear: set[str] = set()

    def learn(self, pieces: set[str]) -> None:
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        self.known.update(zip(new, self.encode_pieces(new)))
        self.unclear.update(filter(is_unclear, new))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the new pieces of all of them are encoded together."""
        cut = [None if any(t in text for t in self.added) else PIECE.findall(text) for text in texts]
        self.learn(set().union(*filter(None, cut)))
        found = (self.encode_whole(text) if pieces is None or not self.unclear.isdisjoint(pieces)
                 else b"".join(map(self.known.__getitem__, pieces)) for text, pieces in zip(texts, cut))
        return [np.frombuffer(ids, np.int32) for ids in found]
