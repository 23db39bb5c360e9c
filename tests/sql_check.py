"""Compare a Spark result with DuckDB running the result SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per Parquet table in ``root``, named after the table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in sorted(os.listdir(root)):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            path = os.path.join(root, fname)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def spark_rows(df):
    cols = df.columns
    return cols, _rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = [dict(zip(names, row)) for row in res.fetchall()]
    return _rows(data, columns)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(df, con, sql, tol=1e-6, ignore=()):
    """Rows of ``df`` equal the rows of ``sql`` as multisets, floats within ``tol``."""
    cols = [c for c in df.columns if c not in ignore]
    got = sorted(_rows([r.asDict() for r in df.collect()], cols), key=_key)
    want = sorted(duck_rows(con, sql, cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def assert_same_frames(a, b, tol=1e-9):
    """Two DataFrames hold the same rows as multisets, floats (also nested) within ``tol``."""
    cols = a.columns
    got = sorted(_rows([r.asDict(recursive=False) for r in a.collect()], cols), key=_key)
    want = sorted(_rows([r.asDict(recursive=False) for r in b.select(*cols).collect()], cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
