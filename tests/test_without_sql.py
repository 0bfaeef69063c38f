"""Jobs whose result SQL cannot state: checked against brute-force Python, exact counterparts or bounds."""

import datetime as dt
import ipaddress
import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import aggregates, actions, boards, enrich, penalties, running
from tests.conftest import data_root

WS = " \t\n\r\f\x0b"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def _unique_actions(spark, base):
    return [r.asDict() for r in spark.read.parquet(os.path.join(base, "action_log.parquet")).distinct().collect()]


def test_leaderboard_changes_brute_force(spark, base):
    rows = [r for r in _unique_actions(spark, base)
            if r["action"].strip(WS).lower() == "battle_end" and r["score"] is not None]
    groups = {}
    for r in rows:
        day = (r["event_time"] + dt.timedelta(hours=8)).astimezone(dt.timezone.utc).date()
        groups.setdefault((r["game_id"], r["policy_id"], day), []).append(r)
    expected = set()
    for (g, p, day), rs in groups.items():
        board = []
        for r in sorted(rs, key=lambda x: (x["event_time"], x["log_id"])):
            pos = 0
            while pos < len(board) and board[pos]["score"] > r["score"]:
                pos += 1
            if pos >= 5:
                continue
            board.insert(pos, r)
            del board[5:]
            for k in range(pos, len(board)):
                e = board[k]
                expected.add((r["log_id"], g, p, day, k + 1, e["log_id"], e["uin"], e["score"]))
    got = {tuple(x) for x in boards.leaderboard_changes(spark, base).collect()}
    assert got == expected


def test_recent_distinct_ips_brute_force(spark, base):
    rows = sorted((r for r in _unique_actions(spark, base) if r["uin"] is not None),
                  key=lambda x: (x["event_time"], x["log_id"]))
    fifo, expected = {}, {}
    for r in rows:
        lst = fifo.setdefault(r["uin"], [])
        ip = r["client_ip"]
        if ip not in (None, "", "null") and ip not in lst:
            lst.append(ip)
            if len(lst) > 6:
                lst.pop(0)
        expected[r["log_id"]] = (r["uin"], list(lst))
    got = {r["log_id"]: (r["uin"], list(r["ips"])) for r in running.recent_distinct_ips(spark, base).collect()}
    assert got == expected


def test_running_approx_within_error(spark):
    base = os.path.join(data_root(), "sf0.01")
    exact = running.game_running_distinct(spark, base)
    approx = running.game_running_distinct_approx(spark, base)
    j = exact.join(approx, ["log_id", "game_id", "day"])
    errs = []
    for e, a in (("uin_cnt", "uin_est"), ("ip_cnt", "ip_est"), ("device_cnt", "device_est")):
        rel = F.when(F.col(e) == 0, F.abs(F.col(a))).otherwise(F.abs(F.col(a) - F.col(e)) / F.col(e))
        errs.append(rel)
    stats = j.select(*[F.max(r).alias(f"m{i}") for i, r in enumerate(errs)],
                     *[F.avg((r <= 0.05).cast("double")).alias(f"p{i}") for i, r in enumerate(errs)]).collect()[0]
    for i in range(3):
        assert stats[f"m{i}"] <= 0.10
        assert stats[f"p{i}"] >= 0.99


def test_daily_approx_within_error(spark):
    base = os.path.join(data_root(), "sf0.01")
    approx = aggregates.daily_distinct_users_approx(spark, base)
    a = spark.read.parquet(os.path.join(base, "action_log.parquet"))
    from eventide.functions.columns import local_day
    exact = a.groupBy("game_id", local_day("event_time").alias("day")).agg(F.count_distinct("uin").alias("n"))
    j = exact.join(approx, ["game_id", "day"])
    assert j.count() == exact.count() == approx.count()
    rel = F.when(F.col("n") == 0, F.col("users_est")).otherwise(F.abs(F.col("users_est") - F.col("n")) / F.col("n"))
    assert j.select(F.max(rel)).collect()[0][0] <= 0.10


def _ext_keys(ext):
    if ext is None:
        return None
    keys = []
    for item in ext.split("&"):
        if "=" in item:
            k = item.split("=", 1)[0].strip(WS)
            if k:
                keys.append(k)
    return sorted(set(keys))


def test_action_json_object(spark, base):
    expected = {}
    for r in _unique_actions(spark, base):
        doc = {}
        for name in ("uin", "action", "score", "client_ip"):
            if r[name] is not None and r[name] != "":
                doc[name] = r[name]
        keys = _ext_keys(r["ext"])
        if keys:
            doc["ext_keys"] = keys
        expected[r["log_id"]] = doc
    got = {r["log_id"]: json.loads(r["doc"]) for r in actions.action_json_object(spark, base).collect()}
    assert got == expected


def test_arrival_stamp_is_processing_time(spark, base):
    before = dt.datetime.now(dt.timezone.utc)
    rows = actions.action_arrival_stamp(spark, base).select(F.min("handled_at"), F.max("handled_at")).collect()[0]
    after = dt.datetime.now(dt.timezone.utc)
    lo, hi = (v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v for v in rows)
    assert before - dt.timedelta(seconds=1) <= lo <= hi <= after + dt.timedelta(seconds=1)


def test_remote_enrichment_classes(spark, base):
    for r in enrich.action_remote_enrichment(spark, base).collect():
        ip = r["client_ip"]
        if ip is None:
            assert r["ip_class"] is None
            continue
        try:
            a = ipaddress.ip_address(ip.strip())
            want = "loopback" if a.is_loopback else "private" if a.is_private else "public"
        except ValueError:
            want = "invalid"
        assert r["ip_class"] == want


def test_running_rate_ends_at_rate(spark, base):
    final = penalties.penalty_complaint_running_rate(spark, base)
    last = final.groupBy("game_id", "policy_id", "source").agg(
        F.max("punished_users").alias("p"), F.max("complained_users").alias("c"))
    rate = penalties.penalty_complaint_rate(spark, base)
    j = rate.join(last, ["game_id", "policy_id", "source"], "full")
    bad = j.where((F.col("p") != F.col("punished_users")) | (F.col("c") != F.col("complained_users"))
                  | F.col("p").isNull() | F.col("punished_users").isNull())
    assert bad.count() == 0
