"""The audit against applying the filters one after another in every order."""

import random
import re
from itertools import permutations

from eventide.llm.filter_audit import audit


def fails(rows):
    """Per row, the letters of the filters that it fails by itself."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and doc_id > first[text],
        }
        out.append({k for k, v in tests.items() if v})
    return out


def simulated(rows, good, toxic):
    failed, out = fails(rows), {}
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone, kept = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(kept), len(gone), sum(name in f for _, f in docs) - len(gone), sum(f == {name} for _, f in docs),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
                left = kept
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def found(frame):
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in frame.collect()}


def test_every_order_and_step(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        words = ["".join(rnd.choices("abcdefghij", k=rnd.choice([1, 3]))) for _ in range(rnd.choice([10, 49, 50, 60, 90]))]
        text = rnd.choice([" ", "\n"]).join(words) + rnd.choice(["", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ É"])
        rows.append((i, rnd.choice([text, text, text, None, ""]) if i < 250 else rows[rnd.randrange(250)][1], rnd.choice(["web", "book", "", None])))
    rows += [rows[3], rows[300], (None, rows[3][1], "web"), (None, "alone", "new")]
    rnd.shuffle(rows)
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 500, 2)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    docs = spark.createDataFrame([(i, t, s, 1) for i, t, s in rows], "doc_id long, text string, source string, part int")
    marks = spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int")
    assert found(audit(docs, marks)) == simulated(rows, good, toxic)
    assert audit(docs.limit(0), marks).count() == 0
