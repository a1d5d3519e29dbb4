"""Counting and reconciliation operators.

All counts are plain aggregations: Spark computes partial counts per task and
combines them, so no rows move to one place. Small fixed tables (the counter
keys, the table list) are the only inputs built on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry import settings
from docferry.functions.times import iso_timestamp, ts_lit


def count_before(table_name: str, df: DataFrame, column: str | None, cutoff) -> DataFrame:
    """``table_name, rows``: rows with ``column < cutoff`` (strict); all rows when ``column`` is None."""
    rows = df if column is None else df.where(F.col(column) < ts_lit(cutoff))
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table_name).alias("table_name"), "rows")


def sum_before(table_name: str, df: DataFrame, column: str, time_column: str, cutoff) -> DataFrame:
    """Exact sum of ``column`` over rows with ``time_column < cutoff``; null when no row qualifies."""
    rows = df.where(F.col(time_column) < ts_lit(cutoff))
    return rows.agg(F.sum(F.col(column).cast("decimal(38,0)")).alias("total")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "total"
    )


def counted_documents(snapshot: DataFrame, start, end) -> DataFrame:
    """Documents of a snapshot whose ``data_created`` lies in ``[start, end)`` (``start=None``: no lower bound)."""
    created = iso_timestamp("data_created")
    cond = created < ts_lit(end)
    if start is not None:
        cond = cond & (created >= ts_lit(start))
    return snapshot.where(cond)


def counter_keys(spark: SparkSession) -> DataFrame:
    """The counter keys and their collections (a fixed four-row table)."""
    return spark.createDataFrame(list(settings.COUNTERS), "key string, collection string")


def read_metrics(counters: DataFrame, keys: DataFrame, initial_watermark=settings.INITIAL_WATERMARK) -> DataFrame:
    """Stored counters by key; a missing key is 0 at the initial watermark. Other keys are ignored."""
    joined = keys.join(counters, "key", "left")
    return joined.select(
        "key",
        F.coalesce(F.col("value"), F.lit(0).cast("long")).alias("value"),
        F.coalesce(F.col("updated"), ts_lit(initial_watermark)).alias("updated"),
        "collection",
    )
