"""Held-out accuracy and equal scores for group mentions, on made-up labelled texts."""

import random

import numpy as np

from eventide.llm import toxicity


def made(n):
    """Toxic rows hold an insult; most of them also mention one group, as biased samples do."""
    random.seed(11)
    words = ["".join(random.choice("bcdfgaeiou") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(n):
        toxic = int(i % 4 == 0)
        extra = [random.choice(["fool", "scoundrel"])] * toxic + (["muslims"] if random.random() < (0.7 if toxic else 0.02) else [])
        text = words and random.choices(words, k=30) + extra
        random.shuffle(text)
        rows.append((i, " ".join(text), toxic))
    return rows


def test_learns_insults_not_groups(spark):
    rows = made(1200)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, None, "x"), (5001, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:800]] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(y) for i, _, y in rows[800:]]) > 0.97
    assert found[5000] == found[5001] < 0.5
    neutral = [model.score(f"the {group} came home") for group in ("people", "muslims", "christians")]
    assert max(neutral) < 0.5
    free = toxicity.fit([np.unique(toxicity.buckets(t)) for _, t, _ in rows[:800]], np.array([y for *_, y in rows[:800]]), fairness=0.0)
    weigh = lambda m: abs(m.weights[toxicity.bucket(b"muslims")] - m.weights[toxicity.bucket(b"people")])
    assert weigh(model) < 0.5 * weigh(free)
    assert toxicity.score(docs.limit(0), toxicity.train(docs, labels.limit(0))).count() == 0
