"""Compare a DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("raw_comments", "comment_feed", "report_left", "report_right")


def canon(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def rows_of(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, columns):
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(canon(v) for v in r) for r in rel.fetchall()), key=repr)


def assert_matches(df, con, sql: str):
    got = rows_of(df)
    want = sql_rows(con, sql, df.columns)
    if got != want:
        only_got = sorted(set(got) - set(want), key=repr)[:3]
        only_want = sorted(set(want) - set(got), key=repr)[:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; only Spark {only_got}; only DuckDB {only_want}")
