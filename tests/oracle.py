"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck_connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(e, tuple) for e in v):
            return tuple(sorted((str(k), _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if json_cols and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _rows_key(row):
    return tuple("\x00" if x is None else repr(x) for x in row)


def spark_rows(df, json_columns=()):
    names = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[i], names[i] in json_columns) for i in range(len(names))))
    return names, sorted(out, key=_rows_key)


def duck_rows(con, sql, json_columns=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    out = [tuple(_norm(r[i], names[i] in json_columns) for i in range(len(names))) for r in rows]
    return names, sorted(out, key=_rows_key)


def assert_same(df, con, sql, json_columns=()):
    s_names, s_rows = spark_rows(df, json_columns)
    d_names, d_rows = duck_rows(con, sql, json_columns)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}"
