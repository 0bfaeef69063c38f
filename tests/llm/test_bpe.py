"""Encoding against the tokenizer library, and the exact round trip."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken

from eventide.llm import bpe

#: Texts made up to hit every branch of the split pattern.
ODD = [
    "", " ", "  ", "\n", "a", "'s", " 's", "  's", "\n's", "\t 's", " \t's", "it's we're I'll don'tell x''s 's's 'real 'r 'l",
    "a  b   c \n\n d\n", "end  ", "12ab 3.5%%% é'dé", "日本語 テスト１２ ½ Ⅷ", "emoji 👩‍👩‍👧 ok", " x   y z ", "\x1c\x1d a\x85b",
    "<|endoftext|> </s>", "''''s", "x'", "'", "A" * 5000, "ab " * 3000,
]


@pytest.fixture(scope="module")
def library():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_back(spark, library):
    rng = np.random.default_rng(3)
    letters = list("aé's t\n\t .!19٣m ldrve'") + ["  ", " "]
    texts = ODD + ["".join(rng.choice(letters, 60)) for _ in range(500)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(-1, None, "x"), (0, "twice", "x")], "doc_id long, text string, ids string")
    found = bpe.encode_documents(rows, decode=True).collect()
    assert len(found) == len(texts) + 2
    by_id = {(r.doc_id, bytes(r.decoded)): r for r in found}
    for i, text in [*enumerate(texts), (-1, ""), (0, "twice")]:
        row = by_id[i, text.encode()]
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), repr(text[:50])
        assert row.n_bytes == len(text.encode())


def test_empty_table(spark):
    assert bpe.encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests(spark, tmp_path, library):
    spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = sorted(bpe.token_digests(spark, str(tmp_path)).collect())
    ids = np.array(library.encode_ordinary("two words"), "<u4").tobytes()
    assert (one.n_tokens, one.ids_sha256, one.decoded_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(b"two words").hexdigest())
    assert (two.n_tokens, two.decoded_sha256) == (0, hashlib.sha256(b"").hexdigest())
