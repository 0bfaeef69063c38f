"""Tables kept by updates: only the touched buckets are written, replays are skipped, null keys stay one key."""

import os

from eventide.sinks.keyed import BucketTable, KeyedTable


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], ["v"], buckets=8)
    table.upsert(spark.range(200).selectExpr("id as k", "0L as v", "'old' as s"))
    first = files(tmp_path)
    assert len({os.path.dirname(f) for f in first}) == 8
    table.upsert(spark.createDataFrame([(5, 1, "new"), (5, -1, "older"), (None, 1, "a"), (None, 2, "b")], "k long, v long, s string"))
    second = files(tmp_path) - first
    assert first <= files(tmp_path) and 1 <= len({os.path.dirname(f) for f in second}) <= 2
    rows = {r.k: r.s for r in table.read().collect()}
    assert len(rows) == 201 and rows[5] == "new" and rows[None] == "b" and rows[6] == "old"
    assert table.read().count() == 201


def test_batches_are_applied_once_and_buckets_can_become_empty(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), ["k"], buckets=4)
    assert table.read() is None
    rows = spark.range(3).selectExpr("id as k")
    for name in ("s:0", "s:0", "s:1"):
        table.update(rows, lambda old, new: old.unionByName(new), name)
    assert table.read().count() == 6
    table.update(rows.limit(0), lambda old, new: old.unionByName(new), "s:2")
    assert table.read().count() == 6 and table.holds("s:2")
    table.update(rows, lambda old, new: new.where("false"), "s:3")
    assert table.read() is None
