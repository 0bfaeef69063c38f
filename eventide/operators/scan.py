"""Sequential per-key operators, run as a streaming scan over sorted partitions.

Board change feeds and bounded first-in-first-out lists
depend on the previous state of their key, so no window expression computes
them. The input is hash-partitioned by key and sorted within partitions by
(key, order); ``mapInArrow`` then walks the Arrow batches in order, carrying
a small state per key (five board entries, six values). A key is
never collected: memory per task is one batch plus that state, whatever the
size of the key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.rank import top_n

#: Rows that a replay looks at between two comparisons with the last place of the board.
REPLAYED = 1000


def _sorted(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order)


def _key_tuples(batch: pa.RecordBatch, keys: Sequence[str]) -> list[tuple]:
    return list(zip(*(batch.column(k).to_pylist() for k in keys)))


def _enters(board: list[tuple], score, sign: int, n: int) -> int:
    """The place that a new score takes: below better ones, above equal ones; ``n`` if it misses the board."""
    place = 0
    while place < len(board) and board[place][0] * sign < score * sign:
        place += 1
    return min(place, n)


def board_changes(df: DataFrame, keys: Sequence[str], order: Sequence[str], score: str, n: int,
                  payload: Sequence[str], ascending: bool = False, slice_by: Column | None = None) -> DataFrame:
    """Change feed of a per-key board of ``n`` entries.

    Rows are processed in ``order``; the board keeps the best ``n`` scores
    (descending unless ``ascending``), a new row going above entries with an
    equal score. When an arrival lands on the board, one row is emitted for each
    entry from its rank down to the last place, with the new ranks;
    ``trigger_*`` columns identify the arrival.

    With ``slice_by``, which must not decrease along ``order`` within a key, a
    board is cut into slices that different tasks replay. The best ``n`` rows of
    each slice are enough to know the board at the start of every later one, and
    only rows that beat that board can change it.
    """
    columns = list(dict.fromkeys([*keys, *order, score, *payload]))
    rows = df.select(*columns, (F.lit(0) if slice_by is None else slice_by).cast("long").alias("_slice"), F.lit(0).alias("_place"))
    sign = 1 if ascending else -1
    best = F.col(score).asc() if ascending else F.col(score).desc()
    tops = top_n(rows, [*keys, "_slice"], [best, *(F.col(o).desc() for o in order)], n, rank_col="_rank").drop("_rank")
    schema = T.StructType([rows.schema[c] for c in rows.columns])

    def opening_boards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The board at the start of each slice, as rows with places from -n to -1."""
        current, at, board = None, None, []
        for batch in batches:
            out = []
            places = zip(_key_tuples(batch, keys), batch.column("_slice").to_pylist(), batch.to_pylist())
            for key, part, row in places:
                if key != current:
                    current, at, board = key, part, []
                if part != at:
                    at = part
                    out += [{**entry, "_slice": part, "_place": i - n} for i, (_, entry) in enumerate(board)]
                place = _enters(board, row[score], sign, n)
                if place < n:
                    board.insert(place, (row[score], row))
                    del board[n:]
            yield pa.RecordBatch.from_pylist(out, schema=batch.schema)

    if slice_by is not None:
        opened = _sorted(tops, keys, ["_slice", *order]).mapInArrow(opening_boards, schema)
        rows = rows.unionByName(opened)
    d = _sorted(rows, [*keys, "_slice"], ["_place", *order])
    fields = [d.schema[k] for k in keys]
    trig = [T.StructField(f"trigger_{p}", d.schema[p].dataType, True) for p in payload]
    entry = [T.StructField(p, d.schema[p].dataType, True) for p in payload]
    schema_out = T.StructType(trig + fields + [T.StructField("rank", T.IntegerType(), False),
                                               T.StructField(score, d.schema[score].dataType, True)] + entry)

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, board = None, []
        for whole in batches:
            rows_out = []
            for start in range(0, whole.num_rows, REPLAYED):
                batch = whole.slice(start, REPLAYED)
                groups = _key_tuples(batch, [*keys, "_slice"])
                if len(board) == n and groups[0] == groups[-1] == current:
                    # one slice goes on: what does not reach its last place now never will
                    last = pa.scalar(board[-1][0], batch.schema.field(score).type)
                    reaches = pc.less_equal(batch.column(score), last) if ascending else pc.greater_equal(batch.column(score), last)
                    batch = batch.filter(reaches)
                    groups = groups[: batch.num_rows]
                pays = zip(*(batch.column(p).to_pylist() for p in payload))
                for group, s, place, pay in zip(groups, batch.column(score).to_pylist(), batch.column("_place").to_pylist(), pays):
                    if group != current:
                        current, board = group, []
                    if place < 0:
                        board.append((s, pay))
                        continue
                    first = _enters(board, s, sign, n)
                    if first < n:
                        board.insert(first, (s, pay))
                        del board[n:]
                        rows_out += [pay + group[:-1] + (r + 1, *board[r][:1], *board[r][1]) for r in range(first, len(board))]
            kinds = [whole.schema.field(name).type for name in [*payload, *keys]] + [pa.int32()]
            kinds += [whole.schema.field(name).type for name in [score, *payload]]
            found = zip(*rows_out) if rows_out else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], names=schema_out.names)

    return d.mapInArrow(replay, schema_out)


def recent_distinct(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, capacity: int,
                    out: str, passthrough: Sequence[str]) -> DataFrame:
    """Per row, the key's list of at most ``capacity`` distinct values, oldest first.

    A non-null value not in the list is appended and the oldest entry leaves
    when the list overflows; a value already present does not move; nulls
    change nothing.
    """
    cols = list(dict.fromkeys([*keys, *order, value, *passthrough]))
    d = _sorted(df.select(*cols), keys, order)
    schema = T.StructType([d.schema[c] for c in dict.fromkeys([*keys, *passthrough])] +
                          [T.StructField(out, T.ArrayType(T.StringType()), True)])
    names = [f.name for f in schema.fields]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur_key, fifo = object(), []
        for batch in batches:
            kt = _key_tuples(batch, keys)
            vals = batch.column(value).to_pylist()
            lists = []
            for k, v in zip(kt, vals):
                if k != cur_key:
                    cur_key, fifo = k, []
                if v is not None and v not in fifo:
                    fifo.append(v)
                    if len(fifo) > capacity:
                        fifo.pop(0)
                lists.append(list(fifo))
            columns = [batch.column(c) for c in names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lists, pa.list_(pa.string()))], names=names)

    return d.mapInArrow(scan, schema)
