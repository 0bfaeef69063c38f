"""Rule counts against a word-by-word version, and held-out accuracy of the classifier."""

import random
import re

from eventide.llm import quality
from eventide.llm.texts import hashes

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    again = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_counts_equal_plain_version():
    random.seed(5)
    texts = ["", " \n ", "a", "a " * 9, "a b\na b\n\n\na b", "é x y z\x1cq <#>"]
    texts += ["".join(random.choice(["a ", "b ", "c ", "a b a c b b a c a ", "\n", "#| "]) for _ in range(60)) for _ in range(200)]
    for text in texts:
        assert quality.counts(text, hashes(text.encode().split())) == plain_counts(text), repr(text)


def made(n):
    """Made-up rows: good prose of random words, bad rows of shouted ones."""
    random.seed(9)
    words = ["".join(random.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = []
    for i in range(n):
        text = " ".join(random.choices(words, k=40))
        rows.append((i, text if i % 3 else " ".join(w.upper() + "!!" for w in text.split()), int(i % 3 > 0)))
    return rows


def test_learns_labels_and_handles_odd_rows(spark):
    rows = made(600)
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t, _ in rows] + [(900, None, None, 1), (901, "", "x", 1), (0, rows[0][1], "x", 5)], "doc_id long, text string, kept string, n_words long")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:400]] + [(1, None), (None, 1), (5, 1)], "doc_id long, quality int")
    found = quality.judge(docs, quality.train(docs, labels)).collect()
    assert len(found) == 603
    by_id = {r.doc_id: r for r in found}
    assert not by_id[900].kept and not by_id[901].kept and by_id[900].n_words == 0
    assert sum(by_id[i].kept == bool(q) for i, _, q in rows[400:]) >= 196
    none = quality.judge(docs, quality.train(docs, labels.limit(0)))
    assert none.where("not base_failed and probability != 0.5").count() == 0
    assert quality.judge(docs.limit(0), quality.train(docs, labels.limit(0))).count() == 0
