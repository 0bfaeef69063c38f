"""Planted benchmark passages: exact, changed, partial and re-cased ones are found, others are left alone."""

import random
from itertools import combinations

import numpy as np

from eventide.llm import leaks


def test_finds_planted_passages(spark):
    random.seed(12)
    vocabulary = ["".join(random.choice("abcdeé") for _ in range(5)) for _ in range(2000)]
    prose = lambda n: random.choices(vocabulary, k=n)
    items = {i: prose(random.choice([15, 30, 60])) for i in range(40)} | {90: prose(9), 91: prose(3), 92: []}
    rows, expected = [], set()
    for doc in range(300):
        text, item = prose(random.choice([0, 50, 900])), random.randrange(40)
        passage, at = list(items[item]), random.randrange(len(text) + 1)
        kind = doc % 6
        if kind == 1:
            for i in range(random.randrange(5), len(passage), 6):
                passage[i] = "changed"
        elif kind == 2:
            passage = [w.upper() + "!!" for w in passage]
        elif kind == 3:
            passage = passage[-13:]
        elif kind == 4:
            passage = passage[:7]
        if kind != 5:
            text[at:at] = passage
        if kind < 4:
            expected.add((doc, item))
        rows.append((doc, " ".join(text)))
    rows += [(900, " ".join(items[90])), (901, " ".join(items[91])), (902, None), (903, ""), (900, " ".join(items[90]))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    benchmark = spark.createDataFrame([(i, " ".join(w), "x") for i, w in items.items()] + [(99, None, "x")], "item_id long, text string, words string")
    found = leaks.find_leaks(docs, benchmark).collect()
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(900, 90), (901, 91)}
    assert leaks.find_leaks(docs.limit(0), benchmark).count() == leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_finds_short_changed_and_unspaced_passages(spark):
    random.seed(5)
    prose = lambda n: " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(n))
    items = {i: prose(n) for i, n in enumerate((1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20))}
    docs = {i: f"{prose(20)} {text} {prose(20)}" for i, text in items.items()}
    expected = {(i, i) for i in items}
    for i, places in ((8, (4,)), (8, (5,)), (10, (3, 7, 11)), (11, (3, 7, 11, 15)), (9, (5,)), (7, (3,)), (6, (3,)), (5, (0,))):
        changed = ["changed" if k in places else w for k, w in enumerate(items[i].split())]
        docs[len(docs)] = f"{prose(5)} {' '.join(changed)} {prose(5)}"
        expected |= {(len(docs) - 1, i)} if i > 7 else set()
    items |= {50: "水的沸点在高山上为什么比海边低", 51: "ทำไมท้องฟ้าเป็นสีฟ้า"}
    docs |= {50: "请问：水的沸点，在高山上为什么比海边低？谢谢", 51: "ถามว่าทำไมท้องฟ้าเป็นสีฟ้าครับ", 52: "今天天气很好，我们去公园散步"}
    expected |= {(50, 50), (51, 51)}
    split = [{i: leaks.words(text) for i, text in x.items()} for x in (docs, items)]
    accepted = {(d, i) for d, doc in split[0].items() for i, item in split[1].items() if any(leaks.overlap(doc, item, s) for s in range(1 - len(item), len(doc)))}
    found = leaks.find_leaks(*(spark.createDataFrame(list(x.items()), f"{name}_id long, text string") for x, name in ((docs, "doc"), (items, "item"))))
    assert expected <= accepted == {(r.doc_id, r.item_id) for r in found.collect()}


def test_every_accepted_overlap_with_up_to_four_changes_holds_a_seed():
    """All ways to change words of passages of 8 to 20 words."""
    for n in range(8, 21):
        item = np.arange(1, n + 1, dtype=np.uint64)
        masks = [np.flatnonzero([c == "1" for c in leaks.MASKS[m]]) for m in leaks.masks(n)]
        for changes in range(5):
            for places in combinations(range(n), changes):
                same = np.ones(n, bool)
                same[list(places)] = False
                if any(same[i + m].all() for m in masks for i in range(n - m[-1])):
                    continue
                assert leaks.overlap(np.where(same, item, 0), item, 0) is None, (n, places)
