"""Periodic runs against a search over every period of made-up texts."""

import hashlib
import random
from fractions import Fraction

from eventide.llm.repeats import fragments, periodic_runs
from eventide.llm.texts import hashes


def runs_of(words):
    """All maximal runs (start, length, period), by start and period."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = p
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - p]:
                i += 1
            if i - start + p >= max(24, 3 * p):
                found.setdefault((start - p, i - start + p), p)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def expected(text):
    words = (text or "").encode().split()
    runs = runs_of(words)
    kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    shown = (None,) * 4 if best is None else (*best, 1000 * best[1] // best[2])
    return (len(runs), *shown, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest())


def made(count):
    rnd = random.Random(4)
    texts = []
    while len(texts) < count:
        words, letters = [], rnd.choice(["ab", "abcdefgh", "abcdefghijklmnopqrstuvwxyz"])
        for _ in range(rnd.randrange(1, 5)):
            unit = rnd.choices(letters, k=rnd.choice([1, 2, 3, 5, 7, 8, 9, 12, 16, 31, 64, 90]))
            words += (unit * 9)[: int(len(unit) * rnd.uniform(1, 6)) + rnd.randrange(3)] * rnd.choice([1, 1, 3])
            words += rnd.choices(letters, k=rnd.randrange(12))
        texts.append(rnd.choice([" ", "\n", " \t"]).join(words))
    return [*texts, "a " * 23, "a " * 24, "x " + "a b " * 3000 + "y", " ".join("ab"[i.bit_count() % 2] for i in range(4096)), "", " \n", None, "é  " * 30]


def test_runs_equal_a_search_over_all_periods(spark):
    texts = made(500)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, period int")
    found = {r[0]: tuple(r[1:]) for r in periodic_runs(docs).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}
    assert sum(v[0] > 1 for v in found.values()) > 20


def test_long_runs_are_seen_from_many_tiles():
    unit = [b"%d" % i for i in range(50)]
    parts = fragments([hashes(unit * 40), hashes(unit)])
    assert {p for p, _, _ in parts[0]} == {50} and len(parts[0]) > 20 and not parts[1]


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    text = "one two three " * 10
    rows = [(1, text), (1, text), (1, "other words"), (None, text), (None, None)]
    found = sorted((r.doc_id or 0, r.n_runs) for r in periodic_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    assert found == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]
    assert periodic_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0
