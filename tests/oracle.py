"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "raw_player_stats", "raw_players", "raw_teams", "raw_coaches", "team_names",
    "landed_csv_lines", "stat_payloads", "roster_payloads",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str | None:
    """None when both are equal as multisets, else a short description."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows\nonly spark: {only_a}\nonly sql: {only_b}"
