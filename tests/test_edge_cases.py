"""Hand-worked boundary cases of the scopes, lifetimes, joins and sequential operators (one key, times in seconds)."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.columns import local_day
from eventide.functions.times import parse_multi_layout
from eventide.operators.quality import violates
from eventide.operators.running import first_seen, running
from eventide.operators.periods import anchored_periods
from eventide.operators.scan import board_changes, recent_distinct
from eventide.operators.trailing import live_intervals, trailing_count, trailing_distinct
from eventide.plans.quality import dq_constant_check
from eventide.plans.windows import label_lateness

EPOCH = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _ts(spark, seconds, extra=None):
    rows = [(i, EPOCH + dt.timedelta(seconds=s), *(extra[i] if extra else ())) for i, s in enumerate(seconds)]
    cols = "seq long, ts timestamp" + (", " + ", ".join(f"c{j} string" for j in range(len(extra[0]))) if extra else "")
    return spark.createDataFrame(rows, cols).withColumn("k", F.lit("k"))


def _col(df, name, order="seq"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_tumble_count(spark):
    df = _ts(spark, [3, 9, 12, 13, 21]).withColumn("p", F.floor(F.unix_seconds("ts") / 10))
    out = running(df, ["k", "p"], ["ts", "seq"], {"n": ("count", F.lit(1))})
    assert _col(out, "n") == [1, 2, 1, 2, 1]


def test_anchored_count(spark):
    df = anchored_periods(_ts(spark, [3, 9, 12, 13, 21]), ["k"], "ts", 10)
    out = running(df, ["k", "period_start"], ["ts", "seq"], {"n": ("count", F.lit(1))})
    assert _col(out, "n") == [1, 2, 3, 1, 2]


def test_trailing_count(spark):
    out = trailing_count(_ts(spark, [3, 9, 12, 13, 21]), ["k"], "ts", "seq", 10, "n")
    assert _col(out, "n") == [1, 2, 3, 3, 3]


def test_trailing_equal_timestamps(spark):
    out = trailing_count(_ts(spark, [5, 5]), ["k"], "ts", "seq", 10, "n")
    assert _col(out, "n") == [1, 2]


def test_local_day_boundary(spark):
    df = spark.createDataFrame([(0, dt.datetime(2024, 3, 1, 15, 59, 59, tzinfo=dt.timezone.utc)),
                                (1, dt.datetime(2024, 3, 1, 16, 0, 0, tzinfo=dt.timezone.utc))], "seq long, ts timestamp")
    df = df.withColumn("day", local_day("ts")).withColumn("k", F.lit("k"))
    out = running(df, ["k", "day"], ["ts", "seq"], {"n": ("count", F.lit(1))})
    assert _col(out, "n") == [1, 1]
    assert _col(out, "day") == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_running_distinct_skips_blanks(spark):
    vals = [("a",), ("",), ("null",), ("a",), ("b",)]
    df = _ts(spark, [1, 2, 3, 4, 5], vals)
    v = F.when(~F.col("c0").isin("", "null"), F.col("c0"))
    df = first_seen(df, ["k"], v, ["ts", "seq"], "f")
    out = running(df, ["k"], ["ts", "seq"], {"n": ("sum", F.col("f").cast("long"))},
                  slice_by=F.floor(F.unix_seconds("ts") / 2))
    assert _col(out, "n") == [1, 1, 1, 1, 2]


def test_trailing_distinct(spark):
    df = _ts(spark, [0, 8, 12, 18], [("a",), ("a",), ("b",), ("b",)])
    out = trailing_distinct(df, ["k"], F.col("c0"), "ts", "seq", 10, "n")
    assert _col(out, "n") == [1, 1, 2, 1]


def test_row_lifetimes(spark):
    df = spark.createDataFrame([(0, 100, "p"), (1, 2, "p"), (5, 1, "q")], "ts long, d long, pol string")
    out = live_intervals(df.withColumn("k", F.lit("k")), ["k"], "ts", "d", "pol", "n", "m")
    assert _col(out, "n", "ts") == [1, 2, 2]
    assert _col(out, "m", "ts") == [1, 1, 2]


def test_board_changes_example(spark):
    df = _ts(spark, [1, 2, 3, 4], [("5",), ("7",), ("1",), ("6",)]).withColumn("score", F.col("c0").cast("long"))
    out = board_changes(df, ["k"], ["ts", "seq"], "score", 2, ["seq"])
    got = sorted((r["trigger_seq"], r["rank"], r["score"]) for r in out.collect())
    assert got == [(0, 1, 5), (1, 1, 7), (1, 2, 5), (3, 2, 6)]


def test_late_data_example(spark):
    rows = [(i, EPOCH + dt.timedelta(seconds=e), EPOCH + dt.timedelta(seconds=100 + i), "g")
            for i, e in enumerate([1, 13, 2, 14, 0])]
    df = spark.createDataFrame(rows, "seq long, event_time timestamp, recv_time timestamp, game_id string")
    out = label_lateness(df, "event_time", ["recv_time", "seq"], 3, 10, 1)
    assert _col(out, "status") == ["on_time", "on_time", "late", "on_time", "dropped"]


def test_recent_distinct_fifo(spark):
    vals = [(v,) for v in ["a", "b", "a", None, "c", "d", "e", "f", "g", "b"]]
    df = _ts(spark, list(range(10)), vals)
    out = recent_distinct(df, ["k"], ["ts", "seq"], "c0", 6, "ips", ["seq"])
    lists = _col(out, "ips")
    assert lists[2] == ["a", "b"] and lists[3] == ["a", "b"]
    assert lists[7] == ["a", "b", "c", "d", "e", "f"]
    assert lists[8] == ["b", "c", "d", "e", "f", "g"]
    assert lists[9] == ["b", "c", "d", "e", "f", "g"]


def test_constant_rule(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    actions = [(i, start + dt.timedelta(seconds=s), "g", "login", c) for i, s, c in
               ((1, 0, "x"), (2, 10, "x"), (3, 20, None), (4, 200, "x"), (5, 210, "y"))]
    spark.createDataFrame(actions, "log_id long, recv_time timestamp, game_id string, action string, channel string") \
        .write.parquet(str(tmp_path / "action_log.parquet"))
    rules = [(1, "g|login", "me", start, [("channel", "unique_rule", "")])]
    spark.createDataFrame(rules, "data_id long, feed_key string, owner string, updated_at timestamp, "
                                 "rules array<struct<col_name: string, rule_type: string, content: string>>") \
        .write.parquet(str(tmp_path / "quality_rules.parquet"))
    got = [(r.col_name, r.distinct_values) for r in dq_constant_check(spark, str(tmp_path)).collect()]
    assert got == [("channel", 2)]                             # only the second period holds two values


def test_range_and_length_rules(spark):
    df = spark.createDataFrame([
        ("range_rule", "0,+fn", "-1"), ("range_rule", "0,+fn", "5"), ("range_rule", "-fn,10", "abc"),
        ("range_rule", ",10", "10"), ("length_rule", "7,15", "1.2.3.4"), ("length_rule", "7,15", "1.2.3"),
        ("not_null_rule", "", "null"), ("not_null_rule", "", ""), ("zero_rule", "", "0"), ("zero_rule", "", None)],
        "t string, c string, v string")
    got = [r[0] for r in df.select(violates(F.col("t"), F.col("c"), F.col("v"))).collect()]
    assert got == [True, False, True, False, False, True, False, True, True, False]


def test_time_layouts(spark):
    df = spark.createDataFrame([("20240131",), ("7",), ("2024-02-30 01:00:00",), ("1709725771",),
                                ("2024/03/08 16:18:08",)], "s string")
    got = [r[0] for r in df.select(F.date_format(parse_multi_layout(F.col("s")) + F.expr("INTERVAL 8 HOURS"),
                                                 "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2024-01-31 00:00:00", None, None, "2024-03-06 19:49:31", "2024-03-08 16:18:08"]


def test_rows_frame_buckets_match_one_window(spark):
    from eventide.operators.running import rows_frame
    rows = [(i, EPOCH + dt.timedelta(seconds=(i * 37) % 500), i % 7 - 2, "k" if i % 3 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, v long, k string")
    aggs = {"n": ("count", F.lit(1)), "s": ("sum", F.col("v"))}
    one = rows_frame(df, ["k"], ["ts", "seq"], aggs, 9)
    many = rows_frame(df, ["k"], ["ts", "seq"], aggs, 9, slice_by=F.floor(F.unix_seconds("ts") / 60),
                      bucket_rows=13)
    assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in many.collect())


def test_anchored_periods_across_arrow_batches(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, EPOCH + dt.timedelta(seconds=rnd.randint(0, 400)), rnd.choice(["a", "b", None])) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, k string")
    expected = {}
    by_key = {}
    for seq, ts, k in sorted(rows, key=lambda r: (r[1], r[0])):
        by_key.setdefault(k, []).append((seq, ts))
    for k, rs in by_key.items():
        anchor = None
        for seq, ts in rs:
            if anchor is None or ts >= anchor + dt.timedelta(seconds=30):
                anchor = ts
            expected[seq] = anchor.replace(tzinfo=None)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.seq: r.period_start for r in anchored_periods(df, ["k"], "ts", 30).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == expected


def test_sequential_scans_across_arrow_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        test_board_changes_example(spark)
        test_recent_distinct_fifo(spark)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
