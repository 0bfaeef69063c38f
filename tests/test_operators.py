"""Generic operators on small rows built here (including nulls, empty fields and repeated keys)."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.functions.times import time_convert
from eventide.functions.udfs import average_udaf, register_udfs
from eventide.operators import scan
from eventide.operators.joins import bounded_broadcast, join_hot_split
from eventide.operators.reshape import filter_predicate, parse_delimited, parse_envelope, redistribute


def test_filter_predicate_text_and_column(spark):
    df = spark.createDataFrame([(1, "a1"), (2, "b2"), (3, None)], "n long, s string")
    assert [r.n for r in filter_predicate(df, "n >= 2 AND s LIKE 'b%'").collect()] == [2]
    assert [r.n for r in filter_predicate(df, F.col("s").isNull()).collect()] == [3]


def test_parse_delimited_keeps_empty_fields(spark):
    df = spark.createDataFrame([("1|x||4",), ("a|y",), ("",)], "line string")
    out = parse_delimited(df, "line", [("a", "bigint"), ("b", "string"), ("c", "string"), ("d", "int")], "|")
    got = [(r.a, r.b, r.c, r.d) for r in out.collect()]
    assert got == [(1, "x", "", 4), (None, "y", None, None), (None, None, None, None)]


def test_parse_envelope(spark):
    df = spark.createDataFrame([("ver=1& os = ios |a, b ,c",)], "line string")
    r = parse_envelope(df, "line").collect()[0]
    assert r.header == {"ver": "1", "os": "ios"} and r.fields == ["a", "b", "c"]
    lines = spark.createDataFrame([("a=1|2&b=3|1 , 2",), ("1,2",), ("|",), (None,)], "line string")
    assert [(r.header, r.fields) for r in parse_envelope(lines, "line").collect()] == [
        ({"a": "1|2", "b": "3"}, ["1", "2"]), ({}, ["1", "2"]), ({}, [""]), (None, None)]


def test_redistribute_keeps_rows_and_groups_keys(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(100)], "k long, v long")
    h = redistribute(df, "hash", 4, ["k"]).withColumn("p", F.spark_partition_id())
    assert h.select("k", "p").distinct().groupBy("k").count().where("count > 1").count() == 0
    assert sorted(tuple(r) for r in redistribute(df, "even", 3).collect()) == sorted(tuple(r) for r in df.collect())
    assert redistribute(df, "single", 1).rdd.getNumPartitions() == 1


def test_hot_split_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, 7 if i % 3 else i % 11) for i in range(200)] + [(999, None)], "id long, k long")
    right = spark.createDataFrame([(7, "hot"), (1, "one"), (2, "two"), (2, "two-b")], "k long, name string")
    for how in ("inner", "left"):
        plain = left.join(right, "k", how)
        split = join_hot_split(left, right, "k", F.col("id"), how, hot_rows=50, buckets=4)
        assert sorted(map(tuple, split.select("id", "k", "name").collect()), key=str) == \
            sorted(map(tuple, plain.select("id", "k", "name").collect()), key=str)


def test_bounded_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in bounded_broadcast(small, 100).join(spark.range(5), "id")._jdf.queryExecution() \
        .optimizedPlan().toString().lower()
    assert bounded_broadcast(big, 100) is big


def test_time_convert(spark):
    df = spark.createDataFrame([("20240131",), ("7",), ("1709725771",)], "s string")
    got = [r[0] for r in df.select(time_convert(F.col("s"), "yyyyMMdd", "yyyy-MM-dd")).collect()]
    assert got == ["2024-01-31", None, None]
    kept = [r[0] for r in df.select(time_convert(F.col("s"), "yyyyMMdd", "yyyy-MM-dd", "keep")).collect()]
    assert kept == ["2024-01-31", "7", "1709725771"]
    ep = [r[0] for r in df.select(time_convert(F.col("s"), "epoch_s", "epoch_ms")).collect()]
    assert ep[2] == "1709725771000"
    wall = [r[0] for r in df.select(time_convert(F.col("s"), "epoch_s", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert wall[2] == "2024-03-06 19:49:31"


def test_python_functions(spark):
    register_udfs(spark)
    df = spark.createDataFrame([("g", 1.0), ("g", 3.0), ("h", None), ("h", 5.0)], "k string, v double")
    got = {r.k: r.a for r in df.groupBy("k").agg(average_udaf("v").alias("a")).collect()}
    assert got == {"g": 2.0, "h": 5.0}
    assert spark.sql("SELECT upper_trim('  ab c ') AS u").collect()[0].u == "AB C"


def test_watermark_declares_event_time(spark):
    from eventide.functions.times import event_time
    df = spark.readStream.format("rate").load()                # Spark drops watermarks from batch plans
    plan = event_time(df, "timestamp", "10 seconds")._jdf.queryExecution().analyzed().toString()
    assert "EventTimeWatermark" in plan and "10 seconds" in plan


def test_ext_map_rules(spark):
    from eventide.functions.text import ext_map
    rows = [("a=1& b = 2 &a=3",), (" =x&noeq&k=v=w&e=",), ("",), (None,), ("x\t=\ty\t",)]
    df = spark.createDataFrame(rows, "ext string")
    got = [r.m for r in df.select(ext_map(F.col("ext")).alias("m")).collect()]
    assert got == [{"a": "3", "b": "2"}, {"k": "v=w", "e": ""}, {}, None, {"x": "y"}]


def test_vip_tag_rule(spark, tmp_path):
    from eventide.plans.actions import vip_actions
    # made-up action rows: only the tags column matters here
    rows = [(1, "vips"), (2, "VIP"), (3, " vip "), (4, "a,vip"), (5, "vip,"), (6, "x, vip\t,y"), (7, None),
            (8, "avip,b"), (9, "")]
    df = spark.createDataFrame(rows, "log_id long, tags string")
    df.write.parquet(str(tmp_path / "action_log.parquet"))
    got = sorted(r.log_id for r in vip_actions(spark, str(tmp_path)).collect())
    assert got == [3, 4, 5, 6]


@pytest.mark.parametrize("ascending", [False, True])
def test_a_board_cut_into_slices_has_the_same_changes(spark, monkeypatch, ascending):
    monkeypatch.setattr(scan, "REPLAYED", 7)
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", None]), i // 2, rnd.randrange(40 + i // 20)) for i in range(900)]
    df = spark.createDataFrame(rows, "n long, k string, t long, s long")
    expected, boards = [], {}
    for n, k, _, s in rows:
        board = boards.setdefault(k, [])
        place = next((i for i, (_, other) in enumerate(board) if (s <= other if ascending else s >= other)), len(board))
        board.insert(place, (n, s))
        del board[3:]
        expected += [(n, k, i + 1, x, m) for i, (m, x) in enumerate(board) if i >= place]
    for width in (None, 1, 10, 200):
        part = None if width is None else F.floor(F.col("t") / width)
        found = scan.board_changes(df, ["k"], ["t", "n"], "s", 3, ["n"], ascending, part).collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
