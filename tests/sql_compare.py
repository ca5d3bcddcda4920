"""Run reference SQL in DuckDB over a folder of Parquet tables."""

from __future__ import annotations

import os

import duckdb


def duckdb_rows(folder: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]
