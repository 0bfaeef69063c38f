"""The stages in order on a small made-up corpus."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    random.seed(21)
    vocabulary = ["".join(random.choice("abcdefg") for _ in range(5)) for _ in range(3000)]
    prose = lambda n=80: " ".join(random.choices(vocabulary, k=n))
    item, good = prose(30), [prose() for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(good)]
    rows += [(1000 + i, " ".join(w.upper() + "!!" for w in prose().split())) for i in range(200)]
    rows += [(2000, good[3]), (2001, good[4] + " more"), (2002, f"{prose()} {item} {prose()}"), (2003, None), (2004, "")]
    rows += [(2005, f"{prose()} password=abcdefgh12 {prose()}")]  # made up
    save = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save([(i, t, "en", "kept", len(t or ""), "extra") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, kept string", "documents")
    save([(i, int(i < 1000)) for i, t in rows[:400]], "doc_id long, quality int", "labels")
    save([(0, item)], "item_id long, text string", "benchmark")
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        seen.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert seen[0] == set(range(200)) | {2000, 2001, 2002, 2005}
    assert seen[1] == seen[0] - {2000, 2001} and seen[2] == seen[1] - {2002} and seen[3] == seen[2]
    masked = docs.where("doc_id = 2005").first()
    assert "[SECRET]" in masked.text and "abcdefgh12" not in masked.text and masked.n_chars == len(masked.text)
    last = corpus_pipeline.run(spark, str(tmp_path))
    assert last.count() == len(seen[3]) and last.where(F.col("n_tokens") > 0).count() == len(seen[3])


def test_repeated_ids_keep_each_text_once(spark, tmp_path):
    random.seed(22)
    prose = lambda: " ".join("".join(random.choices("abcdefg", k=5)) for _ in range(60))
    one, two, three, item = prose(), prose(), prose(), prose()
    rows = [(1, one, "a"), (2, two, "a"), (2, two, "a"), (2, two, "b"), (3, one, "a"), (3, three, "a"), (4, None, "a"), (4, None, "a"), (5, item, "a"), (5, prose(), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.saved(corpus_pipeline.drop_duplicates(spark, docs, str(tmp_path)), "kept")
    assert kept.columns == docs.columns
    expected = [rows[0], rows[1], rows[5], rows[6], rows[8], rows[9]]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_leaks(spark, kept, str(tmp_path))
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(str(r) for r in expected if r != rows[8])


def test_short_benchmark_items_delete_nothing(spark, tmp_path):
    long = "which of these two rivers reaches the northern sea first and why"
    spark.createDataFrame([(0, "Paris"), (1, "one of the two"), (2, long)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(0, "We went to Paris"), (1, "one of the two"), (2, f"so: {long}?")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).orderBy("doc_id").collect()] == [0, 1]


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, n_chars long"), ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
