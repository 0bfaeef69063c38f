"""Groups against a comparison of all pairs of exact shingle sets."""

import random
import re

import numpy as np
import pytest

from eventide.llm import duplicates
from eventide.llm.components import components


def plain(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x20\x09-\x0d]+", text or "")]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def grouped(rows, size):
    sets = {i: plain(t, size) for i, t in rows}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def made(count):
    random.seed(6)
    words = ["".join(random.choice("abcdefghÉé") for _ in range(4)) for _ in range(3000)]
    rows = []
    while len(rows) < count:
        base = random.choices(words, k=random.choice([1, 2, 5, 40, 120, 400]))
        for _ in range(random.choice([1, 1, 2, 4, 90])):
            text = list(base)
            for _ in range(int(random.random() ** 2 * 0.12 * len(text))):
                text[random.randrange(len(text))] = random.choice(words)
            rows.append(random.choice([" ", "\n", "\t "]).join(text))
    rows += ["", " \n", None, "same pair same pair", "SAME pair Same pair", "one", "ONE", "one two"]
    return list(enumerate(rows))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_all_pairs(spark, size):
    rows = made(900)
    random.shuffle(rows)
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, component_id long, band string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicates.near_duplicates(docs, size=size).collect()}
    assert found == grouped(rows, size)


def test_empty_table(spark):
    assert duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_registers_merge_and_estimate():
    some, other = (np.arange(a, b, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for a, b in ((0, 3000), (600, 3600)))
    union = np.union1d(some, other)
    assert (duplicates.registers(union) == np.maximum(duplicates.registers(some), duplicates.registers(other))).all()
    sketch = [duplicates.registers(s)[None] for s in (some, other)]
    sizes = np.array([3000]), np.array([3000])
    assert duplicates.plausible(sketch[0], sizes[0], sketch[1], sizes[1], 67)[0]
    assert not duplicates.plausible(sketch[0], sizes[0], sketch[1], sizes[1], 97)[0]


def test_components_of_a_long_chain(spark):
    random.seed(1)
    order = random.sample(range(1, 500), 400)
    links = [*zip(order, order[1:]), (1000, 1001), (1001, 1000), (7000, 7000)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: min(order) for i in order}, 1000: 1000, 1001: 1000}
