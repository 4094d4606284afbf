"""Multiset comparison of Spark results with expected SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("temperature_topic", "humidity_topic", "probe_samples")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return int(value)
    if value is pd.NaT:
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat") and hasattr(value, "tzinfo"):
        ts = pd.Timestamp(value)
        return _norm(ts)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    out: Counter = Counter()
    frame = pdf[columns].astype(object)
    for record in frame.itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in record)] += 1
    return out


def spark_rows(df) -> Counter:
    pdf = df.toPandas()
    return rows(pdf, list(df.columns))


def sql_rows(con, sql: str, columns: list[str]) -> Counter:
    pdf = con.execute(sql).df()
    return rows(pdf, columns)


def rounded(counts: Counter, digits: int) -> Counter:
    """The same rows with fractions cut to ``digits`` places, for sums whose order is free."""
    out: Counter = Counter()
    for row, count in counts.items():
        out[tuple(round(v, digits) if isinstance(v, float) else v for v in row)] += count
    return out


def assert_same_rows(df, con, sql: str, digits: int | None = None) -> None:
    got = spark_rows(df)
    want = sql_rows(con, sql, list(df.columns))
    if digits is not None:
        got, want = rounded(got, digits), rounded(want, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
