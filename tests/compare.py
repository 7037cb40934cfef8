"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["aws_cost_responses", "gcp_export_lines", "gcp_credit_lines", "spend_versions",
          "spend_current"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        with decimal.localcontext() as ctx:
            ctx.prec = 60
            return str(v.quantize(decimal.Decimal("1e-10")))
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same(df, data_dir: str, sql: str, exclude: tuple[str, ...] = ()) -> int:
    cols, expected = duck_rows(data_dir, sql)
    keep = [i for i, c in enumerate(cols) if c not in exclude]
    cols = [cols[i] for i in keep]
    expected = [tuple(row[i] for i in keep) for row in expected]
    got = spark_rows(df, cols)
    e = Counter(tuple(norm(v) for v in r) for r in expected)
    g = Counter(tuple(norm(v) for v in r) for r in got)
    missing = list((e - g).items())[:5]
    extra = list((g - e).items())[:5]
    assert not missing and not extra, (
        f"columns {cols}: {sum((e - g).values())} expected rows missing, e.g. {missing}; "
        f"{sum((g - e).values())} unexpected rows, e.g. {extra}"
    )
    return len(got)
