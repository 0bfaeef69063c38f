"""Stream forms on small rows built here: output equals the table form across batches and a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from eventide.sources.messages import decode_csv_messages
from eventide.streaming.jobs import archive_clicks, ingest_unique, read_archive
from eventide.streaming.reconcile import match_streams, read_pairs, run_reconcile
from eventide.streaming.running import read_policy_running_counts, stream_policy_running_counts

EPOCH = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = T.StructType([T.StructField("log_id", T.LongType()), T.StructField("recv_time", T.TimestampType()),
                       T.StructField("action", T.StringType())])


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_drops_copies_across_batches_and_restart(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    rows = [(i, EPOCH + dt.timedelta(seconds=i), "login") for i in range(10)]
    _write(spark, rows[:4], SCHEMA, src)
    _write(spark, rows[3:6] + [rows[0]], SCHEMA, src)          # copies of ids 0 and 3 in a later file
    ingest_unique(spark, src, SCHEMA, ["log_id"], out, ckpt)
    _write(spark, rows[5:] + [rows[1]], SCHEMA, src)           # after the restart: copies of 1 and 5
    ingest_unique(spark, src, SCHEMA, ["log_id"], out, ckpt)
    got = sorted(r.log_id for r in spark.read.parquet(out).collect())
    assert got == list(range(10))


def test_ingest_keeps_seen_keys_on_disk_and_replays_a_batch(spark, tmp_path):
    src, out, ckpt = tmp_path / "src", tmp_path / "out", tmp_path / "ckpt"
    for ids in ([1, 2, 2, None], [2, 3, None, None], [3, 4, 4]):
        _write(spark, [(i, EPOCH, "login") for i in ids], SCHEMA, str(src))
        ingest_unique(spark, str(src), SCHEMA, ["log_id"], str(out), str(ckpt))
    for name in ("2", ".2.crc"):                               # as if the job had ended before it could note the last batch
        (ckpt / "commits" / name).unlink()
    ingest_unique(spark, str(src), SCHEMA, ["log_id"], str(out), str(ckpt))
    assert sorted(r.log_id or 0 for r in spark.read.parquet(str(out)).collect()) == [0, 1, 2, 3, 4]
    assert not (ckpt / "state").exists()                       # no state store, which would hold every key in memory


def test_archive_partitions_by_local_minute_in_orc(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                           T.StructField("broker_time", T.TimestampType()), T.StructField("value", T.StringType())])
    # made-up click messages: one well formed, one with 'T' in the time, one truncated, one array
    msgs = [(0, 1, EPOCH, '{"userID":"u1","eventType":"click","eventTime":"2024-03-01 23:59:30","productID":"p1"}'),
            (0, 2, EPOCH, '{"eventType":"click","eventTime":"2024-03-02T00:00:05","productID":"p2"}'),
            (0, 3, EPOCH, '{"userID":"u3","eventType":"click","eventTi'),
            (1, 1, EPOCH, '[1, 2]')]
    _write(spark, msgs[:2], schema, src)
    archive_clicks(spark, src, schema, out, ckpt, fmt="orc")
    _write(spark, msgs[2:], schema, src)
    archive_clicks(spark, src, schema, out, ckpt, fmt="orc")
    got = sorted((r.offset, r.dt, r.h, r.m) for r in read_archive(spark, out, "orc").collect())
    assert got == [(1, "2024-03-01", "23", "59"), (2, "2024-03-02", "00", "00")]


def test_csv_messages_decode(spark):
    # made-up records: plain, quoted, and broken in every way that counts
    good = {"u1,click,7": ("u1", "click", 7), '"a,""b""",\\x"y, +07 ': ('a,"b"', '\\x"y', 7), ',"two\nlines","-1"': ("", "two\nlines", -1)}
    bad = ["u2,view,x", "", None, "a,b", "a,b,1,2", '"a,b,1', '"a"b,c,1', "a,b,", "a,b,3000000000", "a,b,1.0", "a,b,1\n,"]
    df = spark.createDataFrame([(v,) for v in [*good, *bad]], "value string")
    found = {r.value: (r.user, r.kind, r.n) if r.valid else None for r in decode_csv_messages(df, "user string, kind string, n int").collect()}
    assert found == {**good, **dict.fromkeys(bad)}


def test_read_archive_schema(spark, tmp_path):
    empty = str(tmp_path / "arch")
    os.makedirs(empty)
    spark.createDataFrame([], "partition int, offset bigint, user_id string, event_type string, "
                              "product_id string, event_time timestamp, dt string, h string, m string") \
        .write.mode("append").partitionBy("dt", "h", "m").parquet(empty)
    assert read_archive(spark, empty).count() == 0


def test_running_counts_take_in_late_rows(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    schema = T.StructType.fromDDL("log_id long, game_id string, policy_id long, event_time timestamp, score long, amount long")
    rows = [(i, "g", 1, EPOCH + dt.timedelta(hours=h), i, None) for i, h in ((1, 0), (2, 24), (3, 1), (4, 25), (5, 24.5))]
    for part in (rows[:2], rows[2:4], [rows[4], rows[0]]):     # ids 3 and 5 come late, id 1 comes again
        _write(spark, part, schema, src)
        stream_policy_running_counts(spark, src, schema, out, ckpt)
    got = {r.log_id: (r.row_cnt, r.score_sum) for r in read_policy_running_counts(spark, out).collect()}
    assert got == {1: (1, 1), 3: (2, 4), 2: (1, 2), 5: (2, 7), 4: (3, 11)}


def test_receipts_match_in_any_order(spark, tmp_path):
    pays, recs, out, ckpt = (str(tmp_path / n) for n in ("pays", "recs", "out", "ckpt"))
    paid = T.StructType.fromDDL("order_id long, event_type string, tx_id string, ts long")
    received = T.StructType.fromDDL("tx_id string, pay_channel string, ts long")
    batches = [([(2, "pay", "t", 90_000)], [("t", "card", 95_000), ("u", "card", 1)]), ([(1, "pay", "t", 10)], [("t", None, 20), (None, "card", 5)])]
    for payments, receipts in batches:                         # the earlier payment arrives a day late
        _write(spark, payments, paid, pays)
        _write(spark, receipts, received, recs)
        run_reconcile(spark, pays, recs, paid, received, out, ckpt)
    got = sorted(tuple(r) for r in read_pairs(spark, out).select("order_id", "pay_ts", "receipt_ts", "pay_channel").collect())
    assert got == [(1, 10, 20, None), (2, 90_000, 95_000, "card")]


def test_receipts_are_matched_without_a_python_call_per_transaction(spark):
    def stream(*columns):
        return spark.readStream.format("rate").load().selectExpr(*columns)

    pairs = match_streams(stream("string(value) AS tx_id", "value AS order_id", "value AS ts"),
                          stream("string(value) AS tx_id", "'card' AS pay_channel", "value AS ts"))
    assert "Pandas" not in pairs._jdf.queryExecution().analyzed().toString()


def test_payments_and_receipts_at_one_time_keep_their_order(spark):
    paid = spark.createDataFrame([("t", 3, 5), ("t", 1, 5), ("t", 2, 5), ("t", 2, 5), ("", 1, 1)], "tx_id string, order_id long, ts long")
    received = spark.createDataFrame([("t", "b", 7), ("t", None, 7), ("t", "B", 7), ("", "a", 1)], "tx_id string, pay_channel string, ts long")
    got = match_streams(paid, received).orderBy("n").select("order_id", "pay_channel", "version").collect()
    assert [tuple(r) for r in got] == [(1, None, 7), (2, "B", 7), (2, "b", 7)]
