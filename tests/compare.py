"""Helpers to compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "user_docs", "auth_token_docs", "content_docs", "pin_location_docs", "pin_docs", "pin_request_docs",
    "upload_docs", "pin_sync_request_docs", "backup_docs", "migration_runs", "metric_counters",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return int(value)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
