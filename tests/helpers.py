"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def norm(v):
    """A comparable form of one value: floats rounded, timestamps as naive UTC."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df, columns=None):
    """Spark rows as sorted tuples of normalised values."""
    columns = columns or df.columns
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(norm(r[c].asDict(recursive=True) if hasattr(r[c], "asDict") else r[c]) for c in columns))
    return sorted(out, key=repr)


def duck_rows(sql: str, data_dir: str, tables, columns):
    """Rows of ``sql`` run by DuckDB over the parquet tables, as sorted tuples."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    out = [tuple(norm(v) for v in r) for r in rel.fetchall()]
    con.close()
    return sorted(out, key=repr)
