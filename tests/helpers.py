"""Row-set comparison between a Spark DataFrame and DuckDB reference rows."""

from __future__ import annotations

import datetime as dt
import math
from importlib import resources

import duckdb

TABLES = (
    "obs_hourly",
    "obs_synop",
    "obs_daily",
    "obs_tempsum",
    "obs_snow",
    "responses",
    "product_catalog",
    "customer",
)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def reference_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((0,) if v is None else (1, str(type(v).__name__), v if not isinstance(v, tuple) else str(v)) for v in row)


def _close(a, b, tol: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and a == ("nan",):
        return b == ("nan",)
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(b, tuple) or isinstance(a, tuple):
            return False
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, key: list[str], tol: float = 1e-9, loose: dict | None = None):
    """Spark rows equal DuckDB rows as multisets, matched by ``key``.

    ``loose`` maps column name -> absolute tolerance for columns whose values
    may legitimately differ (for example a rounded mean whose tie can flip with
    summation order).
    """
    loose = loose or {}
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    ref_cols = [d[0] for d in res.description]
    assert [c.lower() for c in ref_cols] == [c.lower() for c in cols], (ref_cols, cols)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [cols.index(k) for k in key]
    g = sorted(got, key=lambda r: _sort_key([r[i] for i in idx]))
    w = sorted(want, key=lambda r: _sort_key([r[i] for i in idx]))
    bad = []
    for a, b in zip(g, w):
        for i, c in enumerate(cols):
            at = loose.get(c, 0.0)
            if not _close(a[i], b[i], tol, max(at, 1e-12)):
                bad.append((c, [a[j] for j in idx], a[i], b[i]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
