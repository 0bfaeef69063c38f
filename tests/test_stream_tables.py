"""Tables kept by streams on small made-up rows: late rows, copies, restarts and changed results."""

import datetime as dt
from eventide.streaming.rules import read_feed_rules, stream_feed_rules
from eventide.streaming.takeovers import read_takeover_alerts, stream_account_facts
from eventide.streaming.totals import stream_daily_kpis

NOON = dt.datetime(2024, 3, 1, 4)                                # 12:00 local time
ACTION = "log_id long, game_id string, event_time timestamp, uin long, device_id string, client_ip string, amount long"
REPORT = "report_id string, game_id string, reported_uin long, report_time string, reporter_uin long"
PENALTY = "game_id string, user_id string, ts long, policy_id string, source string"


def write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def test_daily_figures_count_every_value_once(spark, tmp_path):
    first = [(1, "g", NOON, 7, "d", "null", 5), (2, "g", NOON, 7, "", None, -2), (3, "g", NOON + dt.timedelta(hours=12), 7, "d", "i", None)]
    late = [(4, "g", NOON - dt.timedelta(hours=1), 8, "d", "i", 0), first[0], (5, None, NOON, None, None, None, None)]
    for rows, seen in ((first, (2, 1, 1, 0, 1, 3)), (late, (3, 2, 1, 1, 1, 3))):
        write(spark, rows, ACTION, tmp_path / "in")
        table = stream_daily_kpis(spark, str(tmp_path / "in"), ACTION, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        found = {(r.game_id, r.day.day): tuple(r)[2:] for r in table.read().collect()}
        assert found["g", 1] == seen and found["g", 2] == (1, 1, 1, 1, 0, 0)
    assert found[None, 1] == (1, 0, 0, 0, 0, 0)


def test_rules_apply_in_the_order_of_their_times_not_of_their_reading(spark, tmp_path):
    action = "log_id long, game_id string, action string, recv_time timestamp"
    rule = "feed_key string, data_id long, owner string, rules array<struct<col_name:string,rule_type:string,content:string>>, updated_at timestamp"
    at = [NOON + dt.timedelta(minutes=m) for m in range(6)]
    steps = [
        ([(1, "g", " Login", at[0]), (2, "g", "login", at[3])], [("g|login", 10, "x", [("a", "b", "c")], at[2])], {1: None, 2: 10}),
        ([(3, "g", "login", at[5]), (2, "g", "login", at[3])], [("g|login", 11, "y", None, at[0]), ("g|login", 12, "z", None, at[4])], {1: 11, 2: 10, 3: 12}),
        ([(4, "h", "login", at[5])], [("g|login", 13, "w", None, at[2])], {1: 11, 2: 13, 3: 12, 4: None}),
    ]
    for actions, rules, expected in steps:
        write(spark, actions, action, tmp_path / "actions")
        write(spark, rules, rule, tmp_path / "rules")
        stream_feed_rules(spark, str(tmp_path / "actions"), str(tmp_path / "rules"), action, rule, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        found = read_feed_rules(spark, str(tmp_path / "out")).collect()
        assert len(found) == len(expected) and {r.log_id: r.data_id for r in found} == expected
    assert {r.owner for r in found} == {"y", "w", "z", None}


def test_late_rows_add_change_and_take_back_takeover_alerts(spark, tmp_path):
    schema = "log_id long, uin long, action string, client_ip string, event_time timestamp, amount long"

    def at(log_id, minute, action, ip, amount=None):
        return log_id, 7, action, ip, NOON + dt.timedelta(minutes=minute), amount

    steps = [
        ([at(10, 0, " Login", "a", 3), at(11, 60, "buy", "null", 5), at(12, 61, "buy", "a", 7), at(13, 2, "login", "null")], {}),
        ([at(1, -1, "chat", None), at(11, 60, "buy", "null", 5)], {10: (1, 5)}),         # the account was known before
        ([at(9, 0, "buy", "b", 1), at(14, 0, "buy", "b", 2), at(15, 30, "login", "c")], {10: (2, 7), 15: (2, 12)}),
        ([at(2, -5, "chat", "a"), (3, None, "login", "a", NOON, 9)], {15: (2, 12)}),     # the address was known before
    ]
    for rows, expected in steps:
        write(spark, rows, schema, tmp_path / "in")
        stream_account_facts(spark, str(tmp_path / "in"), schema, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        found = {r.log_id: (r.purchases, r.amount_sum) for r in read_takeover_alerts(spark, str(tmp_path / "out")).collect()}
        assert found == expected
