"""How many pieces a unigram tokenizer makes of each document, without making them.

An Aho-Corasick automaton finds every vocabulary piece in a word; going forward by end position,
only the best score and its piece count are carried. Ties go to the piece that starts first, an
unknown character scores 10 under the worst piece and neighbouring unknowns count as one piece,
which are the rules of the common unigram tokenizers. Words (cut at blanks, which become a leading mark)
can't share a piece, so each distinct word is counted once a task.
"""

from __future__ import annotations

import os

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import REMEMBERED, groups, slices

MARK, UNKNOWN_PENALTY = "▁", 10.0


def read_vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, float]]:
    """The unknown piece and the ordinary pieces of a sentencepiece file with their scores; ``folder`` defaults to TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return [(model.id_to_piece(model.unk_id()), 0.0), *((model.id_to_piece(i), model.get_score(i)) for i in plain)]


class PieceCounter(dict):
    """Word -> (piece count, score). The first entry of the vocabulary is the unknown piece."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(vocabulary):
            self.pieces.add_word(piece, (len(piece), score, i == 0))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, float]:
        size = len(word)
        ending: list[list] = [[] for _ in range(size)]
        for end, piece in self.pieces.iter(word):
            ending[end].append(piece)
        scores, counts, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            best, chosen, single = 0.0, None, False
            for piece in sorted(ending[end - 1], reverse=True) if len(ending[end - 1]) > 1 else ending[end - 1]:
                total = scores[end - piece[0]] + piece[1]
                single = single or piece[0] == 1
                if chosen is None or total > best:
                    best, chosen = total, piece
            if not single:
                total = scores[end - 1] + self.unknown
                if chosen is None or total > best:
                    best, chosen = total, (1, self.unknown, True)
            before = end - chosen[0]
            scores[end], unknown[end] = best, chosen[2]
            counts[end] = counts[before] + (not (chosen[2] and unknown[before]))
        self[word] = found = (counts[size], scores[size])
        return found

    def count(self, text: str) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        words = text.replace(MARK, " ").split(" ")
        if len(words) > 1 and not words[0]:
            del words[0]
        found = [self[MARK + w] for w in words]
        return sum(n for n, _ in found), sum(s for _, s in found)


def count_pieces(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """doc_id, n_tokens and the score of the best path of each whole text; a null or empty text has 0 pieces and score 0."""

    def run(batches):
        counter = PieceCounter(vocabulary)
        for batch in slices(batches):
            found = []
            for group in groups(batch["text"].to_pylist()):
                found += map(counter.count, group)
                if len(counter) > REMEMBERED:
                    counter.clear()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array([float(s) for _, s in found], pa.float64())], ["doc_id", "n_tokens", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, score double")


def document_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unigram piece count and best score of every document."""
    return count_pieces(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary())
