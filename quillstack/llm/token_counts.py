"""Counting tokens without producing them.

The vocabulary is read from a SentencePiece model file and used as a unigram
model: a text's segmentation is the most probable sequence of pieces. The file
ranks its pieces but has no probabilities, so those follow Zipf's law by rank.
An Aho-Corasick automaton lists the pieces that end at each character, and the
Viterbi pass keeps only the best score and its number of pieces per position.
"""

from __future__ import annotations

import math
import re
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.llm.batches import map_slices

SPACE = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0

#: Words whose count a worker remembers (the first it meets, so the frequent ones), and the longest such word.
KNOWN_WORDS = 500_000
KNOWN_WORD_CHARS = 40

_WORD = re.compile(r" *[^ ]+| +")


def piece_scores(model) -> dict[str, float]:
    """Log-probability of every ordinary piece of a loaded SentencePiece model.

    Scores are multiples of 1/64: sums are then exact, also in the single
    precision of SentencePiece, and equal sums are true ties.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: round(-64 * math.log(rank * total)) / 64 for rank, piece in enumerate(pieces, 1)}


class PieceCounter:
    """Counts a text's pieces under a SentencePiece vocabulary.

    A tie goes to the segmentation whose last piece is longer, at every
    position, as in SentencePiece's own unigram search. A character that no
    piece covers counts one token per UTF-8 byte.
    """

    def __init__(self, model_path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        scores = piece_scores(SentencePieceProcessor(model_file=model_path))
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} goes on after a space, so words can't be counted apart")
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}
        #: Marks that no piece has after a letter, so that they can be counted apart.
        self.apart = set(",.;:!?\n") - {b for piece in scores for a, b in zip(piece, piece[1:]) if a.isalpha()}

    def count_word(self, word: str) -> int:
        """Pieces of a word with the blanks before it."""
        if word[-1] in self.apart and word[-2:-1].isalpha():
            return (self.known.get(word[:-1]) or self.count_word(word[:-1])) + self.count_word(word[-1])
        text = word.replace(" ", SPACE)
        score, count = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        matches = self.automaton.iter(text)
        end, match = next(matches, (len(text), None))
        for at in range(len(text)):
            best, pieces, single = float("-inf"), 0, False
            while end == at:  # the longest piece comes first
                size, value = match
                if (total := score[at + 1 - size] + value) > best:
                    best, pieces = total, count[at + 1 - size] + 1
                single |= size == 1
                end, match = next(matches, (len(text), None))
            if not single and (total := score[at] + self.unknown) > best:
                best, pieces = total, count[at] + len(text[at].encode("utf-8", "surrogatepass"))
            score[at + 1], count[at + 1] = best, pieces
        return count[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a text; a blank is put before it, and a null or empty one has none."""
        if not text:
            return 0
        known, total = self.known, 0
        for word in _WORD.findall(f" {text}".replace(SPACE, " ")):
            n = known.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) <= KNOWN_WORD_CHARS and len(known) < KNOWN_WORDS:
                    known[word] = n
            total += n
        return total


@cache
def _counter(model_path: str) -> PieceCounter:
    return PieceCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; ``model_path`` is read on the executors."""
    def rows(columns):
        counter = _counter(model_path)
        return [(doc_id, counter.count(text)) for doc_id, text in zip(*columns)]

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, n_tokens long", rows)
