"""Plain tables that sit next to the document exports: the run ledger and the stored counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run ledger ``(id, cid, duration, dump_started_at, dump_ended_at, inserted_at)``."""
    return read_table(spark, source_dir, "migration_runs")


def read_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored source counters ``(key, value, updated)``."""
    return read_table(spark, source_dir, "metric_counters")
