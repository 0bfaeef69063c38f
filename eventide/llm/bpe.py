"""Byte-level BPE: encode whole texts to token ids and decode the ids back to bytes."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import codepoints, map_texts, table

#: Split pattern of the rank file: contractions, letters, digits, other marks (each with one leading blank), blanks.
#: ``piece_starts`` finds the same boundaries; tests hold the two against each other.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
OTHER, LETTER, NUMBER, BLANK = range(4)
#: Pieces whose ids a worker remembers; beyond it the memory starts anew.
CACHED_PIECES = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizer library's own regex engine sees it."""
    single = {bytes([i]): i for i in range(256)}
    classes = np.zeros(0x110000, np.uint8)
    for start in range(0, 0x110000, 0x8000):
        if start == 0xD800 - 0xD800 % 0x8000:
            every = "".join(map(chr, [*range(start, 0xD800), *range(0xE000, start + 0x8000)]))
        else:
            every = "".join(map(chr, range(start, start + 0x8000)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
            probe = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
            classes[codepoints(bytes(probe.encode_ordinary(every)).decode())] = kind
    return classes


def piece_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Start offsets of the pieces of a text, by array operations on character classes.

    A piece boundary is a state change of the split pattern's automaton. Its transition functions, composed over two
    characters, are constant: the state depends on the neighbouring classes alone. The associative scan over them
    therefore ends after one step, which is the comparison of shifted arrays below. Only contractions look further.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = classes[points]
    blank = kind == BLANK
    starts = np.ones(n, bool)
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    starts[1:] &= ~((points[:-1] == 32) & ~blank[1:])  # one blank joins the piece that follows it
    last = blank[1:-1] & blank[:-2] & ~blank[2:]  # of several blanks, the last stands apart when text follows
    starts[1:-1] |= last
    for i in np.flatnonzero((points[:-1] == 39) & starts[:-1]).tolist():
        after = points[i + 1 : i + 3].tolist()
        size = 2 if chr(after[0]) in "stmd" else 3 if "".join(map(chr, after)) in ("re", "ve", "ll") else 0
        if size:
            starts[i + 1] = False
            if i + size < n:
                starts[i + size] = True
    return np.flatnonzero(starts)


class PieceIds(dict):
    """Ids of each piece as little-endian 32-bit integers, merged once and remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merge = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = np.array(self.merge(piece), "<u4").tobytes()
        return ids


class Codec:
    """Encoder and decoder of one worker."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        self.classes = classes
        self.ids = PieceIds(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.fromiter(map(len, self.tokens), np.uint32, len(self.tokens))

    def encode(self, text: str) -> bytes:
        at = [*piece_starts(codepoints(text), self.classes).tolist(), len(text)]
        return b"".join(map(self.ids.__getitem__, [text[a:b] for a, b in zip(at, at[1:])]))

    def ends(self, ids: bytes) -> np.ndarray:
        """Byte offset at which each token ends in the text."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")], dtype=np.int64)

    def decode(self, ids: bytes, start: int = 0, stop: int | None = None) -> bytes:
        """Bytes of the tokens from ``start`` to ``stop``."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4")[start:stop].tolist()))


def encode_documents(docs: DataFrame, rank_path: str | None = None, decode: bool = False) -> DataFrame:
    """Token ids of every whole text.

    Returns doc_id, ``ids`` (binary: little-endian unsigned 32-bit integers) and, with ``decode``, ``decoded`` (the
    bytes that the ids stand for) and ``n_bytes`` (where the last token ends). A null or empty text has no ids. Rows
    with the same doc_id are encoded each; other columns are ignored. Strings of special tokens are ordinary text.
    """
    spark = docs.sparkSession
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    shared = spark.sparkContext.broadcast((read_ranks(path), character_classes()))

    def prepare():
        codec = Codec(*shared.value)

        def run(texts: list[str]) -> dict[str, list]:
            ids = [codec.encode(text) for text in texts]
            if not decode:
                return {"ids": ids}
            ends = [codec.ends(x) for x in ids]
            return {"ids": ids, "decoded": [codec.decode(x) for x in ids], "n_bytes": [int(e[-1]) if len(e) else 0 for e in ends]}

        return run

    return map_texts(docs, "ids binary" + ", decoded binary, n_bytes long" * decode, prepare)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    coded = encode_documents(table(spark, sf_dir, "documents"), decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_bytes",
    )
