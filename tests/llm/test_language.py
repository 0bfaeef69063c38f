"""Held-out accuracy of the byte network on made-up languages."""

import random

from eventide.llm import language


def test_tells_languages_apart(spark):
    random.seed(8)
    sounds = {"aa": ["ba", "bo", "lu"], "bb": ["sch", "ent", "ü"], "cc": ["ка", "то", "ни"]}
    rows = []
    for i in range(600):
        lang = list(sounds)[i % 3]
        rows.append((i, " ".join("".join(random.choices(sounds[lang], k=3)) for _ in range(random.choice([2, 30, 300]))), lang))
    docs = spark.createDataFrame([(*r, 0.5) for r in rows] + [(-1, None, "aa", 1.0), (-2, "12 !?", "aa", 1.0), (-3, "babo", None, 1.0)], "doc_id long, text string, lang string, score double")
    network = language.train(docs.where("doc_id < 400"))
    found = {r.doc_id: r for r in language.identify(docs, network).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[400:]) >= 196
    assert found[-1].lang_pred == found[-2].lang_pred == "und" and found[-3].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(docs.limit(0), language.train(docs.limit(0))).count() == 0
