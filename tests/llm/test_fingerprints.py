"""Fingerprints and their groups against plain definitions and a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from eventide.llm import fingerprints
from eventide.llm.fingerprints import close_links, fingerprint_groups


def plain(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x20\x09-\x0d]+", text or "")]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def grouped(prints, budget=2):
    """The least name joined with each name of {name: fingerprint}."""
    top = {i: i for i in prints}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    names, values = list(prints), np.array(list(prints.values()), np.uint64)
    for i, name in enumerate(names):
        for j in np.flatnonzero(np.bitwise_count(values[i] ^ values[i + 1 :]) <= budget):
            x, y = sorted((find(name), find(names[i + 1 + j])))
            top[y] = x
    return {i: find(i) for i in prints}


def clustered(count, seed):
    """Distinct fingerprints, many of them within a few bits of others."""
    rnd = random.Random(seed)
    found = set()
    while len(found) < count:
        value = rnd.getrandbits(64) if rnd.random() < 0.7 else rnd.getrandbits(8) << 56
        for _ in range(rnd.choice([1, 1, 2, 60])):
            found.add(value)
            for _ in range(rnd.randrange(4)):
                value ^= 1 << rnd.randrange(64)
    return sorted(found)


@pytest.mark.parametrize("room", [1 << 15, 40])
def test_links_join_what_all_pairs_join(spark, monkeypatch, room):
    monkeypatch.setattr(fingerprints, "ROOM", room)
    monkeypatch.setattr(fingerprints, "FRONT", 500)
    prints = clustered(3000, 3)
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print long")
    top = {p: p for p in prints}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in close_links(frame).collect():
        x, y = sorted(find(v % 2**64) for v in (a, b))
        top[y] = x
    assert {p: find(p) for p in prints} == grouped({p: p for p in prints})


def test_documents(spark):
    rnd = random.Random(8)
    texts = ["", None, " \n", "one", "ONE", "one two", "Été  B c", "Été\tb C"]
    while len(texts) < 600:
        words = ["".join(rnd.choices("abcdeÉF", k=3)) for _ in range(rnd.choice([3, 20, 400]))]
        for _ in range(rnd.choice([1, 2, 30])):
            texts.append(" ".join(words))
            words[rnd.randrange(len(words))] = "new"
    rows = list(enumerate(texts, 5))
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, print string, component_id int")
    found = {r[0]: (r[1], r[2]) for r in fingerprint_groups(docs).collect()}
    prints = {i: plain(t) for i, t in rows}
    groups = grouped(prints)
    assert found == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "other")], "doc_id int, text string")
    assert sorted(str(r.component_id) for r in fingerprint_groups(docs).collect()) == ["2", "2", "2", "None"]
    assert fingerprint_groups(docs.where("doc_id > 9")).count() == 0
