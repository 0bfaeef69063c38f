"""Counts against the tokenizer library running the same pieces as a unigram model."""

import os
import random

import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from eventide.llm import piece_counts


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_counts.MODEL_FILE)
    pieces = piece_counts.read_pieces(path)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as stored:
        model.ParseFromString(stored.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = pieces.get(piece.piece, 0.0)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    random.seed(4)
    texts = ["", " ", "   ", "a", "\n", "hello world", "  two  blanks ", "日本語🤯 é\n\n x", "▁a ▁", "x" * 3000]
    texts += ["".join(random.choices("aehinorst  \né日%#1", k=80)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in piece_counts.count_tokens(docs).collect()}
    assert found.pop(-1) == 0
    assert found == {i: len(library.encode(t)) for i, t in enumerate(texts)}
    assert piece_counts.count_tokens(docs.limit(0)).count() == 0
