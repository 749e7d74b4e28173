"""Exact BPE encoding by merge scores, found by backtracking instead of merging.

An encoding is the one that merging yields exactly when every two adjacent
tokens stay apart if their joined text is merged anew.  So the encoder takes
the longest vocabulary piece at each position (an Aho-Corasick automaton finds
them in one pass), checks it against the token before, falls back to shorter
pieces, and steps back where none fits; a bit field marks positions from which
no encoding goes on, so no position is tried twice.

Merges never cross from a non-blank to a following blank in the vocabularies
read here, which lets words be encoded on their own and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.llm.shipping import ship

BLANK = "▁"
REMEMBERED = 350_000  # words in each of the two generations
_FITS = 1_000_000  # remembered checks of adjacent tokens
_CUT = re.compile(f"(?<=[^{BLANK}])(?={BLANK})")
_encoders: dict[str, ScoredPieces] = {}


class _Memory(dict):
    def __init__(self, make, older: dict) -> None:
        super().__init__()
        self.make = make
        self.older = older

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.older.get(word) or self.make(word)
        return ids


class ScoredPieces:
    """A BPE model whose merges are ranked by piece scores, with byte fallback."""

    def __init__(self, path: str) -> None:
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        p = self.processor
        special = {i for i in range(len(p)) if p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i)}
        self.ids = {p.id_to_piece(i): i for i in range(len(p)) if i not in special}
        if any(_CUT.search(piece) for piece in self.ids):
            raise ValueError("a piece of this vocabulary reaches over a word start")
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter: dict[str, str | None] = {}
        for piece in self.ids:
            ends = range(len(piece) - 1, 0, -1)
            self.shorter[piece] = next((piece[:end] for end in ends if piece[:end] in self.ids), piece[0] if len(piece) > 1 else None)
        self.checked: dict[tuple[str, str], bool] = {}
        self.memory = _Memory(self.encode_word, {})

    def merge(self, text: str) -> list[str]:
        """The defining procedure: join the best-scored adjacent pair, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[joined], i) for i in range(len(parts) - 1) if (joined := parts[i] + parts[i + 1]) in self.scores]
            if not found:
                break
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, before: str, token: str) -> bool:
        """Whether merging keeps the two tokens apart; with nothing before, whether it builds the token."""
        known = self.checked.get((before, token))
        if known is None:
            if len(self.checked) > _FITS:
                self.checked.clear()
            known = self.checked[before, token] = self.merge(before + token) == ([before, token] if before else [token])
        return known

    def split_word(self, word: str) -> list[str]:
        """The tokens of a word."""
        longest: dict[int, str] = {}
        for end, piece in self.automaton.iter(word):
            longest[end - len(piece) + 1] = max(piece, longest.get(end - len(piece) + 1, ""), key=len)
        failed = 0
        tokens: list[str] = []
        at = 0
        token: str | None = longest.get(0) or word[0]
        while at < len(word):
            before = tokens[-1] if tokens else ""
            while token is not None and (failed >> at + len(token) & 1 or not self.fits(before, token)):
                token = self.shorter.get(token)
            if token is not None:
                tokens.append(token)
                at += len(token)
                token = longest.get(at) or word[at : at + 1]
            else:
                failed |= 1 << at
                token = tokens.pop()
                at -= len(token)
        return tokens

    def encode_word(self, word: str) -> bytes:
        ids = array("i")
        for token in self.split_word(word):
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids.extend(self.bytes[b] for b in token.encode())
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers; a blank is put before the text, as the vocabulary expects."""
        if not text:
            return b""
        if len(self.memory) > REMEMBERED:  # words not met since the last change are forgotten
            self.memory.older = {}
            self.memory = _Memory(self.encode_word, self.memory)
        return b"".join(map(self.memory.__getitem__, _words(text)))


def _words(text: str) -> list[str]:
    """Pieces of the text that are encoded on their own, each with the blanks before it."""
    marked = BLANK + text.replace(" ", BLANK)
    if BLANK * 2 in marked:
        return _CUT.split(marked)
    return [BLANK + word for word in marked[1:].split(BLANK)]


def piece_encoder(path: str) -> ScoredPieces:
    """The worker's encoder for the model file at ``path``."""
    if path not in _encoders:
        _encoders[path] = ScoredPieces(path)
    return _encoders[path]


def encode_pieces(documents: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids", end: bool = True) -> DataFrame:
    """Add ``ids_col``, the ids of every whole text, with the model's end id last if ``end``.

    Null counts as empty; an empty text has the end id alone.  All other
    columns and rows, repeated ones too, stay as they are.
    """
    ship(documents.sparkSession)

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(model)
        last = np.array([encoder.processor.eos_id()] if end else [], np.int32).tobytes()
        for batch in texts:
            found = [encoder.encode(text.as_py() or "") + last for text in batch]
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return documents.withColumn(ids_col, ids(F.col(text_col).cast("string")))


def decode_pieces(ids: Column, model: str) -> Column:
    """The text that an array of ids stands for; null stays null."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = piece_encoder(model).processor.decode
        for batch in batches:
            yield pa.array([None if x is None else decode(x) if x else "" for x in (v.as_py() for v in batch)], pa.string())

    return text(ids)
