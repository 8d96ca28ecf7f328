"""Comparison of a DataFrame with SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

PROJECT_TABLES = (
    "search_responses", "place_listings", "web_listings", "market_listings", "site_pages",
    "contact_log", "campaign_contacts", "delivery_receipts", "search_terms",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_df(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(root: str, sql: str) -> Counter:
    con = duck(root)
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, root: str, sql: str, show: int = 5) -> None:
    """The DataFrame and the SQL return the same multiset of rows."""
    got, want = rows_of_df(df), rows_of_sql(root, sql)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
