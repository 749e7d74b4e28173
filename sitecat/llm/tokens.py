"""Token ids of whole texts under a byte-level BPE vocabulary.

Byte-level BPE never merges across the cut between a non-blank character and a
following space, so a text is encoded piece by piece and the ids of frequent
pieces are remembered.  Pieces not seen before are encoded together, in one call for
many texts.  Each worker keeps one memory of bounded size.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np

_CUT = re.compile(r"(?<=\S)(?= )")
_RUN = re.compile(r"\s ")
_encoders: dict[str, PieceEncoder] = {}

REMEMBERED = 350_000  # pieces in each of the two generations
LONGEST_REMEMBERED = 64  # characters; longer pieces are encoded anew each time
SLICE_CHARS = 1 << 20  # texts whose new pieces are encoded together


class _Memory(dict):
    """Piece (after a space, which is left out) -> ids as little-endian unsigned 32-bit integers."""

    def __init__(self, encode, older: dict) -> None:
        super().__init__()
        self.encode = encode
        self.older = older

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.encode(" " + piece)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts exactly as the vocabulary's own library does on whole texts.

    Strings of special tokens that stand in a text are ordinary text.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.memory = _Memory(self.encode_plain, {})
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token[0] == "\u0120"]] = True  # a space in this alphabet

    def encode_plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Remember all short ``pieces``; those that are new are encoded as one text and told apart by their spaces."""
        if len(self.memory) > REMEMBERED:  # pieces not met since the last change are forgotten
            self.memory.older = {}
            self.memory = _Memory(self.encode_plain, self.memory)
        older = self.memory.older
        new = [p for p in pieces.difference(self.memory) if p and p not in older and len(p) <= LONGEST_REMEMBERED and not p[-1].isspace()]
        if not new:
            return
        ids = np.frombuffer(self.encode_plain(" " + " ".join(new)), np.uint32)
        starts = np.flatnonzero(self.after_space[ids]) * 4
        if len(starts) == len(new):
            data, bounds = ids.tobytes(), [*starts.tolist(), len(ids) * 4]
            self.memory.update((p, data[a:b]) for p, a, b in zip(new, bounds, bounds[1:]))

    def _encode_slice(self, texts: list[str]) -> Iterator[bytes]:
        split = [None if _RUN.search(text) else text.split(" ") for text in texts]
        self._learn(set().union(*filter(None, split)))
        recall = self.memory.__getitem__
        for text, words in zip(texts, split):
            if words is None:
                yield b"".join([recall(piece[1:]) if piece[0] == " " else self.encode_plain(piece) for piece in _CUT.split(text) if piece])
            else:
                yield self.encode_plain(words[0]) + b"".join(map(recall, words[1:]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= SLICE_CHARS:
                yield from self._encode_slice(held)
                held, size = [], 0
        yield from self._encode_slice(held)

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for the vocabulary file at ``path``."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
