"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from pathlib import Path

import duckdb

TABLES = ["topic_records", "change_records", "source_orders", "source_customers",
          "metric_samples", "corpus_files", "chunk_index", "questions", "model_replies",
          "sql_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({str(k): _norm(x, places) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), places)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):  # Decimal
        return str(v)
    if isinstance(v, bytes):
        return v.hex()
    return v


def rows_of_spark(df, columns, places=6):
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(_norm(r[c], places) for c in columns))
    return out


def rows_of_duck(con, sql, columns, places=6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i], places) for i in idx) for row in rel.fetchall()]


def _split(row):
    key = tuple(None if isinstance(v, float) else v for v in row)
    nums = tuple(v for v in row if isinstance(v, float))
    return key, nums


def assert_same(spark_df, con, sql, columns=None, places=9, rel=1e-6):
    """Equal as multisets; floats equal within a relative tolerance."""
    columns = columns or spark_df.columns
    a = rows_of_spark(spark_df, columns, places)
    b = rows_of_duck(con, sql, columns, places)
    ga, gb = {}, {}
    for rows, g in ((a, ga), (b, gb)):
        for r in rows:
            k, n = _split(r)
            g.setdefault(k, []).append(n)
    only_spark = [k for k in ga if k not in gb or len(ga[k]) != len(gb[k])]
    only_duck = [k for k in gb if k not in ga]
    assert not only_spark and not only_duck, (
        f"{len(a)} Spark rows, {len(b)} reference rows; keys only in Spark e.g. {only_spark[:3]}; "
        f"only in reference e.g. {only_duck[:3]}")
    for k in ga:
        for x, y in zip(sorted(ga[k]), sorted(gb[k])):
            for u, v in zip(x, y):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (k, x, y)
