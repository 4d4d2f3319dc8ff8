"""SentencePiece encoding of a merge-type (BPE) model by backtracking.

Merging pair after pair gives each text one sequence of pieces, in which any two
neighbours are what merging their joint text gives.  So the encoder need not merge
the text: it takes the longest piece at each position, found by an Aho-Corasick
automaton in one pass, and checks only that neighbours stay apart when their joint
text is merged.  Where no piece fits, it goes back, and a bitfield keeps positions
that lead nowhere from being tried again.

No piece of such a model crosses from a word into the white space after it, so
texts are encoded word by word and workers keep the results of short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

META = "▁"  # the model's own sign for a space
WORD = re.compile(f"{META}*[^{META}]+|{META}+")
#: Encoded words that a worker keeps, and their greatest length; about 150 MB.
KEPT_WORDS, KEPT_LENGTH = 500_000, 48
KEPT_PAIRS = 500_000


class WordPieces(dict):
    """Ids of each word of a text; long ones are encoded anew every time."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = (self.library.is_control, self.library.is_byte, self.library.is_unknown, self.library.is_unused)
        normal = [i for i in range(size) if not any(test(i) for test in special)]
        self.ids = {self.library.id_to_piece(i): i for i in normal}
        if any(META in piece.lstrip(META) for piece in self.ids):
            raise ValueError("pieces of this model cross from words into the white space after them")
        #: Merges in order of preference; what is no piece is never merged.
        scores = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        order = {score: k for k, score in enumerate(sorted(set(scores.values())))}
        self.rank = {piece: order[score] for piece, score in scores.items()}
        self.bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        self.apart: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        # Pieces that merging never leaves whole, not even alone, cannot be in a result.
        self.whole = {piece for piece in self.ids if len(piece) == 1 or self.merged(piece) == [piece]}
        for piece in self.whole:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        #: The longest piece that each piece starts with, apart from itself.
        self.shorter = {piece: next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.whole), None)
                        for piece in self.whole}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair until none is left; the
        leftmost one of equals goes first."""
        parts, rank, never = list(text), self.rank.get, len(self.rank)
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            k = ranks.index(best)
            parts[k] += parts.pop(k + 1)
            del ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] + parts[k], never)
            if k < len(ranks):
                ranks[k] = rank(parts[k] + parts[k + 1], never)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        if len(self.apart) >= KEPT_PAIRS:
            self.apart.clear()
        known = self.apart[left, right] = self.merged(left + right) == [left, right]
        return known

    def backtracked(self, text: str) -> list[str]:
        """Pieces of a text all of whose characters are pieces."""
        size, longest, shorter, apart = len(text), self.automaton.iter_long, self.shorter, self.apart
        failed = bytearray(size // 8 + 1)
        pieces: list[str] = []
        position, piece = 0, next(longest(text))[1]
        while True:
            end = position + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1:
                fits = not pieces or apart.get((pieces[-1], piece))
                if fits is None:
                    fits = self.stay_apart(pieces[-1], piece)
                if fits:
                    pieces.append(piece)
                    if end == size:
                        return pieces
                    position, piece = end, next(longest(text, end))[1]
                    continue
            piece = shorter[piece]
            while piece is None:
                failed[position >> 3] |= 1 << (position & 7)
                last = pieces.pop()
                position -= len(last)
                piece = shorter[last]

    def encoded(self, word: str) -> list[int]:
        if self.whole.issuperset(word):
            return [self.ids[piece] for piece in self.backtracked(word)]
        ids: list[int] = []
        for known, run in groupby(word, self.whole.__contains__):
            text = "".join(run)
            # Characters that the model lacks become their bytes.
            ids += map(self.ids.__getitem__, self.backtracked(text)) if known else map(self.bytes.__getitem__, text.encode())
        return ids

    def __missing__(self, word: str) -> list[int]:
        ids = self.encoded(word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids with those of begin and end."""
        marked = META + text.replace(" ", META) if text else ""
        words = chain.from_iterable(map(self.__getitem__, WORD.findall(marked)))
        return [self.library.bos_id(), *words, self.library.eos_id()]


def encode_pieces(model_path: str, text: Column) -> Column:
    """Struct of ``ids`` (unsigned 32-bit integers, little-endian, one after the
    other, as ``numpy.frombuffer(ids, "<u4")`` reads them) and ``decoded``, the text
    that the ids give.  Begin and end are included; null and empty texts have only
    these.  ``model_path`` is read by the driver."""
    with open(model_path, "rb") as handle:
        model = SparkSession.active().sparkContext.broadcast(handle.read())

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordPieces(model.value)
        for texts in batches:
            ids = [words.encode(text or "") for text in texts]
            yield pd.DataFrame({"ids": [np.array(row, "<u4").tobytes() for row in ids],
                                "decoded": [words.library.decode(row) for row in ids]})

    return encode(text)
