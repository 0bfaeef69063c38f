"""Anchored periods of keys that are cut into many slices, against a walk through each key."""

import datetime as dt
import random

import pytest

from eventide.operators.periods import anchored_periods

EPOCH = dt.datetime(2024, 3, 1)


def walked(rows, ttl):
    out, open_at = {}, {}
    for seq, key, at in sorted((r for r in rows if r[2] is not None), key=lambda r: r[2]):
        if key not in open_at or at >= open_at[key] + dt.timedelta(seconds=ttl):
            open_at[key] = at
        out[seq] = open_at[key]
    return out


@pytest.mark.parametrize("slice_periods,batch", [(1, 10_000), (2, 9), (3, 10_000), (64, 50)])
def test_slices_do_not_change_the_periods(spark, slice_periods, batch):
    rnd = random.Random(slice_periods)
    rows = []
    for key, spread in (("hot", 4_000), ("thin", 90_000), (None, 700), ("", 300)):
        rows += [(key, EPOCH + dt.timedelta(seconds=rnd.randint(-spread, spread), microseconds=rnd.choice([0, 0, 1, 999_999]))) for _ in range(900)]
    rows += [("hot", None), ("one", EPOCH)]
    rows = [(i, *r) for i, r in enumerate(rows)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(batch))
    try:
        df = spark.createDataFrame(rows + rows[:50], "seq long, k string, t timestamp")
        found = anchored_periods(df, ["k"], "t", 30, drop_copies=True, slice_periods=slice_periods).collect()
    finally:
        spark.conf.set(name, before)
    assert len(found) == len(rows)
    assert {r.seq: r.period_start for r in found if r.t is not None} == walked(rows, 30)
    assert [r.period_start for r in found if r.t is None] == [None]


def test_only_a_small_part_of_a_busy_key_is_followed_in_one_task(spark):
    import pyarrow as pa

    from eventide.operators.periods import _summaries
    second, rows = 1_000_000, 100_000
    times = [i * second // 10 for i in range(rows)]                      # ten rows a second, periods of ten seconds
    width = 640 * second
    batch = pa.RecordBatch.from_pydict({"k": ["hot"] * rows, "_slice": [t - t % width for t in times], "_us": times})
    followed = sum(b.num_rows for b in _summaries(iter([batch]), ["k"], width, 10 * second))
    assert followed <= rows // 50
