"""Anchored periods: a key's first row opens ``[t, t + ttl)``, the first row at or after that end opens the next.

Where a period starts depends on all periods before it, yet no task walks through a whole key. Keys are cut into time
slices of many periods each:

1. Every slice is summed up by itself: for each row that could be the first to open a period there, the last period
   that the slice then opens. A period from before ends at most ``ttl`` into the slice, so only rows of that stretch
   and the one after it count.
2. These summaries, a small part of the rows, are followed from slice to slice, which gives the period that is open when
   each slice begins.
3. With that known, every slice lists its periods by itself, and its rows look theirs up.

Only the key and the time pass through Python; whole rows are joined to the periods of their slice.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import MICROS
from eventide.operators.running import null_free


def _borders(table: pa.Table | pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """For each row but the first, whether one of the columns differs from the row before."""
    out = np.zeros(max(0, table.num_rows - 1), bool)
    for name in names:
        column = table.column(name)
        out |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    return out


def _whole_groups(batches: Iterator[pa.RecordBatch], names: Sequence[str]) -> Iterator[pa.Table]:
    """Rows sorted by ``names`` in tables that no group crosses; memory holds a batch and one group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = np.flatnonzero(_borders(batch, names)) + 1
        if held:
            seam = pa.Table.from_batches([held[-1].slice(held[-1].num_rows - 1), batch.slice(0, 1)]).combine_chunks()
            if _borders(seam, names)[0]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
        if len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, int(starts[-1]))]).combine_chunks()
            held = [batch.slice(int(starts[-1]))]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


class _Slices:
    """Times of whole slices, each row linked to the one that opens the period after its own (``following``)."""

    def __init__(self, table: pa.Table, names: Sequence[str], width: int, ttl: int):
        self.times = table.column("_us").to_numpy()
        self.first = np.concatenate([[True], _borders(table, names)])
        self.starts = np.flatnonzero(self.first)
        self.ends = np.append(self.starts[1:], len(self.times))
        self.offset = self.times - table.column("_slice").to_numpy()
        self.width, self.ttl = width, ttl
        self.group = np.cumsum(self.first) - 1
        self.following = self.at_or_after(self.group, self.offset + ttl)

    def at_or_after(self, group: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """The first row of each given slice at or after an offset into it, or the end of the slice."""
        out = np.empty(len(group), np.int64)
        many = 2**62 // (3 * self.width)  # slices laid end to end, as many as 64 bits allow
        for low in range(0, len(self.starts), many):
            rows = slice(self.starts[low], self.ends[min(low + many, len(self.ends)) - 1])
            line = self.offset[rows] + (self.group[rows] - low) * (3 * self.width)
            asked = (group >= low) & (group < low + many)
            wanted = np.clip(offset[asked], 0, 2 * self.width) + (group[asked] - low) * (3 * self.width)
            out[asked] = rows.start + np.searchsorted(line, wanted)
        return out


def _summaries(batches: Iterator[pa.RecordBatch], keys: list[str], width: int, ttl: int) -> Iterator[pa.RecordBatch]:
    names = [*keys, "_slice"]
    for table in _whole_groups(batches, names):
        s = _Slices(table, names, width, ttl)
        last = np.where(s.following < s.ends[s.group], s.following, np.arange(len(s.times)))
        while (last[last] != last).any():
            last = last[last]
        entry = np.flatnonzero(s.first | (np.roll(s.offset, 1) < ttl))
        more = np.append((last[entry[1:]] != last[entry[:-1]]) | s.first[entry[1:]], True)
        entry = entry[more]  # of neighbours with the same outcome, the latest stands for all
        part = table.take(pa.array(entry)).combine_chunks()
        columns = [part.column(c).combine_chunks() for c in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(s.times[entry]), pa.array(s.times[last[entry]])], names=[*names, "_upto", "_last"])


def _open_periods(batches: Iterator[pa.RecordBatch], keys: list[str], ttl: int) -> Iterator[pa.RecordBatch]:
    """For every slice, the start of the period that is open when it begins; null for the first of a key."""
    before, anchor, seen = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        borders = np.concatenate([[0], np.flatnonzero(_borders(batch, [*keys, "_slice"])) + 1, [batch.num_rows]]).tolist()
        fresh = set((np.flatnonzero(_borders(batch, keys)) + 1).tolist())
        if before is None or _borders(pa.Table.from_batches([before, batch.slice(0, 1)]).combine_chunks(), keys)[0]:
            fresh.add(0)
        slices, upto, last = (batch.column(c).to_pylist() for c in ("_slice", "_upto", "_last"))
        rows, anchors = [], []
        for low, high in zip(borders, borders[1:]):
            if low in fresh:
                anchor, seen = None, None
            if slices[low] != seen:
                seen = slices[low]
                rows.append(low)
                anchors.append(anchor)
            i = low if anchor is None else bisect_left(upto, anchor + ttl, low, high)
            if i < high:
                anchor = last[i]
        before = batch.slice(batch.num_rows - 1)
        part = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*(part.column(c) for c in (*keys, "_slice")), pa.array(anchors, pa.int64())], names=[*keys, "_slice", "_open"])


def _period_lists(batches: Iterator[pa.RecordBatch], keys: list[str], width: int, ttl: int) -> Iterator[pa.RecordBatch]:
    """One row per slice with the starts of all periods that its rows may belong to.

    The first row of each slice, set before its begin, brings the period that is open by then.
    """
    names = [*keys, "_slice"]
    for table in _whole_groups(batches, names):
        head = pc.less(table.column("_us"), table.column("_slice"))
        opened, table = table.filter(head).column("_open").combine_chunks(), table.filter(pc.invert(head))
        s = _Slices(table, names, width, ttl)
        known = opened.is_valid().to_numpy(zero_copy_only=False)
        start = opened.fill_null(0).to_numpy()
        begins = table.column("_slice").to_numpy()[s.starts]
        groups = np.arange(len(s.starts))
        at = np.where(known, s.at_or_after(groups, start + ttl - begins), s.starts)
        opens = np.zeros(len(s.times), bool)
        while len(groups):
            inside = at < s.ends[groups]
            groups, at = groups[inside], at[inside]
            opens[at] = True
            at = s.following[at]
        counts = np.add.reduceat(opens.astype(np.int64), s.starts) + known
        ends = np.cumsum(counts)
        values = np.insert(s.times[opens], np.concatenate([[0], np.cumsum(np.add.reduceat(opens.astype(np.int64), s.starts))[:-1]])[known], start[known])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))
        part = table.take(pa.array(s.starts))
        yield pa.RecordBatch.from_arrays([*(part.column(c).combine_chunks() for c in names), lists], names=[*names, "_periods"])


def anchored_periods(df: DataFrame, keys: Sequence[str], ts: str, ttl_seconds: int, out: str = "period_start",
                     drop_copies: bool = False, slice_periods: int = 64) -> DataFrame:
    """Add the start of each row's anchored period, as a timestamp; null for rows without a time.

    A null key is a value like any other. ``drop_copies`` removes exact duplicate rows. ``slice_periods`` is the least
    number of periods that a slice spans; it changes how the work is spread, not the result.
    """
    ttl = ttl_seconds * MICROS
    width = ttl * slice_periods
    rows, sk = null_free(df.withColumn("_us", F.unix_micros(ts)), keys)
    rows = rows.withColumn("_slice", F.coalesce(F.col("_us") - F.pmod("_us", F.lit(width)), F.lit(0)))
    names = [*sk, "_slice"]
    times = rows.where("_us is not null").select(*names, "_us").repartition(*names).distinct()
    if drop_copies:
        rows = rows.repartition(*names).distinct()  # copies meet where the rows are needed anyway
    key_fields = [rows.schema[c] for c in names]

    def schema(*more: T.StructField) -> T.StructType:
        return T.StructType([*key_fields, *more])

    long = T.LongType()
    summaries = times.sortWithinPartitions(*names, "_us").mapInArrow(
        lambda b: _summaries(b, sk, width, ttl), schema(T.StructField("_upto", long), T.StructField("_last", long)))
    opened = summaries.repartition(*sk).sortWithinPartitions(*names, "_upto").mapInArrow(
        lambda b: _open_periods(b, sk, ttl), schema(T.StructField("_open", long)))
    heads = opened.select(*names, (F.col("_slice") - 1).alias("_us"), "_open")
    lists = times.withColumn("_open", F.lit(None).cast(long)).union(heads).repartition(*names).sortWithinPartitions(*names, "_us").mapInArrow(
        lambda b: _period_lists(b, sk, width, ttl), schema(T.StructField("_periods", T.ArrayType(long))))
    start = F.array_max(F.filter("_periods", lambda p: p <= F.col("_us")))
    return rows.join(lists, names, "left").select(*df.columns, F.timestamp_micros(start).alias(out))
