"""Shared helpers: comparing DataFrames with SQL run on DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("dump_lines", "page_view_facts", "file_ledger", "blocklist", "run_requests",
          "fetch_attempts", "folder_listing", "report_lines", "load_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    if hasattr(value, "item") and not hasattr(value, "isoformat"):
        value = value.item()
    if hasattr(value, "isoformat"):
        return str(pd.Timestamp(value))
    if isinstance(value, float):
        return round(value, 6)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql).fetchdf()
    return list(result.columns), rows_of(result.itertuples(index=False))
