"""Values at the edges of the rules, and stream sinks across crashes, replays and new checkpoints."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventide.functions.text import split_keep_inner
from eventide.operators.reshape import policy_condition
from eventide.operators.running import rows_frame
from eventide.operators.periods import anchored_periods
from eventide.operators.scan import board_changes
from eventide.plans.windows import player_sessions
from eventide.session import ensure_checkpoint_dir
from eventide.sinks.keyed import BucketTable, KeyedTable
from eventide.sources.messages import is_json_object
from eventide.streaming.ranking import HourlyRankingSink


def test_json_objects_stand_alone(spark):
    cases = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1,"a":2}': True, "{}": True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, '{"a":1}] [': False, '{"a":1}} {': False, "[1]": False, "1": False, '{"a":': False, "": False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    assert {r.v: r.ok for r in df.select("v", is_json_object(F.col("v")).alias("ok")).collect()} == cases


def test_trailing_items_and_null_tags(spark):
    row = spark.createDataFrame([("a,\n", ["x", None])], "t string, tags array<string>")
    assert row.select(split_keep_inner(F.col("t"), ",")).first()[0] == ["a", "\n"]
    assert row.select(policy_condition(F.col("tags"), [(["x"], ["y"])])).first()[0] is True


def test_session_starts_after_exactly_one_gap(spark, tmp_path):
    start = dt.datetime(2024, 3, 1)
    rows = [(i, 1, start + dt.timedelta(seconds=s), None) for i, s in enumerate((0, 1799, 3599, 5398))]
    spark.createDataFrame(rows, "log_id long, uin long, event_time timestamp, amount long").write.parquet(str(tmp_path / "action_log.parquet"))
    assert sorted(r.events for r in player_sessions(spark, str(tmp_path)).collect()) == [2, 2]


def test_scans_keep_null_keys_and_long_integers(spark):
    big, t = 2**53 + 1, dt.datetime(2024, 3, 1)
    rows = spark.createDataFrame([(None, t, 5, big), (None, t + dt.timedelta(seconds=1), 4, None)], "k long, t timestamp, s long, p long")
    assert {r.p for r in anchored_periods(rows, ["k"], "t", 60).collect()} == {big, None}
    changes = [(r.trigger_p, r["rank"], r.s) for r in board_changes(rows, ["k"], ["t"], "s", 5, ["p"]).collect()]
    assert changes == [(big, 1, 5), (None, 2, 4)]


def test_keyed_table_replaces_a_half_written_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], ["v"])
    os.makedirs(tmp_path / "update=0" / "_in=3")
    (tmp_path / "update=0" / "_in=3" / "part-0.parquet").write_text("cut off")
    os.makedirs(tmp_path / "list=0")
    table.upsert(spark.createDataFrame([(1, 1)], "k int, v int"))
    assert table.read().count() == 1


def messages(spark, *products):
    value = '{"userID":"u","eventType":"click","eventTime":"2024-03-01 10:00:00","productID":"%s"}'
    return spark.createDataFrame([(value % p,) for p in products], "value string")


def test_ranking_survives_a_crash_between_its_writes(spark, tmp_path, monkeypatch):
    sink = HourlyRankingSink(spark, str(tmp_path))
    sink.apply(messages(spark, "a", "a", "b"), 0, "one")
    update = BucketTable.update

    def broken(self, changes, merge, batch):
        if self.root.endswith("ranking"):
            raise OSError("executor lost")
        return update(self, changes, merge, batch)

    monkeypatch.setattr(BucketTable, "update", broken)
    with pytest.raises(OSError):
        sink.apply(messages(spark, "b", "b"), 1, "one")
    monkeypatch.setattr(BucketTable, "update", update)
    for _ in range(2):  # the replay, and another one
        sink.apply(messages(spark, "b", "b"), 1, "one")
    assert {r.product_id: r.user_cnt for r in sink.read().collect()} == {"a": 2, "b": 3}
    sink.apply(messages(spark, "c"), 0, "two")  # a new checkpoint starts again at 0
    assert {r.product_id: r.user_cnt for r in sink.read().collect()} == {"a": 2, "b": 3, "c": 1}


def test_shared_folder_is_required_on_a_cluster():
    class Session:
        conf = type("Conf", (), {"get": staticmethod(lambda name, default: None)})
        sparkContext = type("Context", (), {"master": "spark://host:7077"})

    with pytest.raises(ValueError):
        ensure_checkpoint_dir(Session())


def test_frames_longer_than_a_bucket_are_refused(spark):
    rows = spark.range(5).selectExpr("id", "1 AS k")
    with pytest.raises(ValueError):
        rows_frame(rows, ["k"], ["id"], {"n": ("sum", F.col("id"))}, preceding=3, slice_by=F.col("id"), bucket_rows=2)
