"""Secret scans: known key shapes, and strings that a tokenizer cannot compress."""

from __future__ import annotations

import os
import re
from itertools import accumulate

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import PATTERN, RANK_FILE, read_ranks
from eventide.llm.texts import map_texts, table

#: Kind, pattern, the group whose length counts, and the least length.
SHAPES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
ORDER = {"assign": 0, "access": 1, "hex": 2, "random": 3}
#: Strings long enough to judge by their tokens; the possessive run never backtracks.
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
#: Prose has over three characters a token, random base64 or base62 text about one and a half.
MAX_CHARS_PER_TOKEN = 2.0
#: Least length of a random string; from CORE characters on, short parts next to it are taken in to reach it.
LEAST, CORE = 20, 6
#: What a mark between parts counts against a random string, and how far its score may fall before it ends.
PER_MARK, DROP = 1.0, 8.0
#: Known harmless random strings: digests of the usual lengths and UUIDs, also as part of a path.
KNOWN = re.compile(r"(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32})(?![0-9a-z])", re.I | re.A)
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
MASK = "[SECRET]"

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Spans of the known shapes: leftmost, greedy and without overlap within a kind; too short ones are dropped."""
    return [
        (m.start(), m.end(), kind)
        for kind, pattern, group, least in SHAPES
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]


def random_parts(run: str, sizes: list[int]) -> list[tuple[int, int]]:
    """Parts of an unbroken string that are random, whatever readable text stands around them.

    ``sizes`` are the characters of its tokens. Short tokens add to a part's score; long ones and marks take from it.
    A part starts where the score rises from zero, ends where it is highest, and then takes in the rest of its word.
    """
    ends = list(accumulate(sizes))
    starts = [0, *ends[:-1]]
    cores, first, last, total, best = [], 0, None, 0.0, 0.0
    for i, n in enumerate(sizes):
        total += MAX_CHARS_PER_TOKEN - n if run[starts[i]].isalnum() else -PER_MARK * n
        if total > best:
            best, last = total, i
        elif total <= 0 or total < best - DROP:
            cores += [(first, last)] if last is not None else []
            first, last, total, best = i + 1, None, 0.0, 0.0
    cores += [(first, last)] if last is not None else []

    def grown(i: int, j: int, joins) -> tuple[int, int]:
        while i and joins(i - 1):
            i -= 1
        while j + 1 < len(sizes) and joins(j + 1):
            j += 1
        return i, j

    def same_word(i: int) -> bool:
        return sizes[i] < 5 and run[starts[i]].isalnum()

    def unreadable(i: int) -> bool:
        return sizes[i] < (2 if run[starts[i]].isdigit() else 4)

    found: list[tuple[int, int]] = []
    for i, j in cores:
        i, j = grown(i, j, same_word)
        if CORE <= ends[j] - starts[i] < LEAST:
            i, j = grown(i, j, unreadable)
        start, end = starts[i], ends[j]
        if found and start <= found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return [(a, b + len(run[b:]) - len(run[b:].lstrip("="))) for a, b in found if b - a >= LEAST and MIXED.match(run[a:b])]


def random_spans(text: str, encode, lengths: dict[int, int], taken: list[Span]) -> list[Span]:
    """Long strings of letters and digits with few characters per token, outside the spans already taken."""
    found = []
    for m in UNBROKEN.finditer(text):
        if not MIXED.match(m[0]):
            continue
        at = m.start()
        known = [(m.start() + k.start(), m.start() + k.end()) for k in KNOWN.finditer(m[0])]
        for start, end in sorted([*known, *((a, b) for a, b, _ in taken if a < m.end() and m.start() < b), (m.end(), m.end())]):
            run = text[at:start]
            if len(run) >= LEAST and MIXED.match(run):
                found += [(at + a, at + b, "random") for a, b in random_parts(run, [lengths[t] for t in encode(run)])]
            at = max(at, end)
    return found


def masked(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping spans replaced by one mark."""
    parts, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, rank_path: str | None = None, mask: bool = False, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Secret spans of every whole text.

    Returns the ``keys``, ``found`` (array of start, end, kind, by start; offsets in code points, end exclusive) and, with
    ``mask``, ``clean``: the text with its secrets replaced. Null and empty texts have no spans. Repeated rows are
    scanned each; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))

    def prepare():
        encode = tiktoken.Encoding("scan", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        lengths = {rank: len(token) for token, rank in ranks.value.items()}

        def run(texts: list[str]) -> dict[str, list]:
            found = []
            for text in texts:
                base = base_spans(text)
                found.append(sorted(base + random_spans(text, encode, lengths, base), key=lambda s: (s[0], ORDER[s[2]])))
            out = {"found": [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found]}
            return out | {"clean": [masked(*x) for x in zip(texts, found)]} if mask else out

        return run

    return map_texts(docs, "found array<struct<start: long, end: long, kind: string>>" + ", clean string" * mask, prepare, keys=keys)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts by kind, digest of the known shapes and all spans of every document."""
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find_secrets(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in ORDER),
        F.sha2(F.expr(written.format("filter(found, s -> s.kind != 'random')")), 256).alias("base_sha256"),
        F.expr(written.format("found")).alias("spans"),
    )
