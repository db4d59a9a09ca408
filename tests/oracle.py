"""Compare a Spark result with DuckDB SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import re

import duckdb

TABLES = [
    "movies_raw",
    "feed_pages",
    "genre_list",
    "movie_details",
    "wanted_films",
    "detail_records",
    "app_listings",
    "rental_rows",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "nation",
    "feed_refetches",
    "documents",
    "actor_lines",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple(repr(x[1]) if isinstance(x, tuple) and x and x[0] == "f" else repr(x) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        if a and a[0] == "f" and b and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rounded_key(row):
    out = []
    for x in row:
        if isinstance(x, tuple) and x and x[0] == "f":
            out.append(("f", round(x[1], 6)))
        else:
            out.append(x)
    return repr(out)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9):
    """Multiset equality of rows, with a relative tolerance on floating values."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=rounded_key)
    want.sort(key=rounded_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"


def column_names(sql: str) -> list[str]:
    return re.findall(r"AS (\w+)", sql)
