"""Token counts under a unigram tokenizer, without building the tokens."""

from __future__ import annotations

import math
import os
import re

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.texts import map_texts, table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words whose counts a worker remembers; beyond it the memory starts anew.
CACHED_WORDS = 300_000
#: Scores are multiples of this fraction, so that sums are exact and ties are real ones.
GRAIN = 64
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with log probabilities.

    A merge-based model stores merge ranks, not probabilities. The usual law of word frequencies turns the rank r into
    log(1 / r), rounded to the grain. Control, byte and unused entries match no text.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    pieces = {model.id_to_piece(i): -round(GRAIN * math.log(i + 1)) / GRAIN for i in plain}
    if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces):
        raise ValueError("a piece runs across a word boundary; words cannot be counted apart")
    return pieces


class WordCounts(dict):
    """Number of pieces on the best path through each word."""

    def __init__(self, pieces: dict[str, float]):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        """Viterbi over the matches. Of equal scores the longest last piece wins, as in the tokenizer library.

        An unknown character falls back to its bytes, one token each.
        """
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.matches.iter(word):
            ends[end].append(match)
        score, count = [0.0], [0]
        for end, found in enumerate(ends, 1):
            best, number = -math.inf, 0
            for size, value in found:
                value += score[end - size]
                if value > best:
                    best, number = value, count[end - size] + 1
            if word[end - 1] not in self.single and score[-1] + self.unknown > best:
                best, number = score[-1] + self.unknown, count[-1] + len(word[end - 1].encode())
            score.append(best)
            count.append(number)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count[-1]
        return count[-1]


#: No piece runs from a letter into a blank or across a line end, so these parts are independent.
PARTS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id and ``n_tokens`` of every whole text; null and empty texts have none.

    The count is that of the tokens which a unigram tokenizer with these pieces would return. Repeated rows are
    counted each; other columns are ignored.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(path))

    def prepare():
        counts = WordCounts(pieces.value)

        def run(texts: list[str]) -> dict[str, list]:
            parts = [PARTS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
            return {"n_tokens": [sum(map(counts.__getitem__, p)) for p in parts]}

        return run

    return map_texts(docs, "n_tokens long", prepare)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(table(spark, sf_dir, "documents"))
