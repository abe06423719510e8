"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every piece of the vocabulary that occurs in a word. Going
through them by where they end, dynamic programming keeps the best score of the text so far
and how many pieces it took.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import bounded_slices

#: What stands for the space before a word.
SPACE = "▁"
#: How much less an unknown character scores than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words remembered by a Python worker; beyond that it starts a new table.
REMEMBERED_WORDS = 600_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in plain]


class PieceCounter:
    """Counts the pieces of the best segmentation of a word.

    Of segmentations with equal scores the one whose last piece is longest wins, and so on
    towards the front. A character that no piece of its own covers may stand alone, as
    unknown; it counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}

    def count(self, word: str) -> tuple[int, float]:
        """The number of pieces of ``word`` and the sum of their scores."""
        if word in self.known:
            return self.known[word]
        text = SPACE + word
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, found in self.automaton.iter(text):
            ends[end].append(found)
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(ends):
            best, number, alone = float("-inf"), 0, False
            for size, score in sorted(pieces, reverse=True) if len(pieces) > 1 else pieces:
                alone |= size == 1
                if (total := scores[end + 1 - size] + score) > best:
                    best, number = total, counts[end + 1 - size] + 1
            if not alone and scores[end] + self.unknown > best:
                best, number = scores[end] + self.unknown, counts[end] + len(text[end].encode())
            scores.append(best)
            counts.append(number)
        if len(self.known) >= REMEMBERED_WORDS:
            self.known = {}
        self.known[word] = counts[-1], scores[-1]
        return self.known[word]


@lru_cache(maxsize=1)
def piece_counter(vocabulary_json: str) -> PieceCounter:
    """The counter of this Python worker, kept between tasks."""
    return PieceCounter(json.loads(vocabulary_json))


def token_counts(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary of pieces and scores.

    ``documents`` needs ``doc_id`` and ``text``. Words are separated by white space, each
    begins with the piece character for a space, and no piece may cross words. Returns one row
    per input row: ``doc_id``, ``n_tokens`` and ``score``, the sum over its pieces. NULL, empty
    and blank texts have no tokens and score 0. An empty table gives an empty table.
    """
    packed = json.dumps(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(packed)
        for batch in bounded_slices(batches, "text"):
            numbers, scores = [], []
            for text in batch.column("text").to_pylist():
                number, score = 0, 0.0
                for word, times in Counter((text or "").split()).items():
                    n, s = counter.count(word)
                    number += times * n
                    score += times * s
                numbers.append(number)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(numbers, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "n_tokens", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(counted, "doc_id long, n_tokens long, score double")
