"""Document exports: one row per document version, body fields as ``data_*`` columns.

An export table holds ``ref_id`` (the document), ``ref_collection``, ``ts``
(the change time of the version) and one column per body field. A reference
field ``f`` is two columns, ``data_f_collection`` and ``data_f_id``.

Scans select versions by change time. The time predicate is a plain column
filter, so it reaches the Parquet scan as a pushed filter. Most documents have
one version in the time asked for, and stay where they are. The "latest version
per document" step for the others is a top-1 window that Spark runs as a partial
``WindowGroupLimit`` before the shuffle, so many versions of one hot document
are reduced on the map side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry.functions.times import ts_lit
from docferry.operators.matching import split_by_repeat
from docferry.spec import TableSpec, spec_for


def read_export(spark: SparkSession, source_dir: str, table: TableSpec | str) -> DataFrame:
    """Read the export of a collection (``<source_dir>/<export>.parquet``)."""
    spec = spec_for(table) if isinstance(table, str) else table
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{spec.export}.parquet")


def latest_per_key(df: DataFrame, key: str | list[str] = "ref_id", order: str = "ts") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows that tie on key and order are exact repeats in an export, so any of
    them may survive.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(window)).where("_version_rank = 1").drop("_version_rank")


Read = Callable[[DataFrame], DataFrame]


def latest_versions(versions: DataFrame, read: Read | None = None) -> DataFrame:
    """The latest version of each document. Only documents with several versions are shuffled.

    ``read`` is applied to the versions before that, for example to make them shorter.
    """
    several, single = split_by_repeat(versions, ["ref_id"])
    if read:
        several, single = read(several), read(single)
    return single.unionByName(latest_per_key(several))


def scan_snapshot(docs: DataFrame, cutoff, read: Read | None = None) -> DataFrame:
    """State of every document at ``cutoff``: its latest version with ``ts < cutoff``."""
    return latest_versions(docs.where(F.col("ts") < ts_lit(cutoff)), read)


def scan_changes(docs: DataFrame, start, end, read: Read | None = None) -> DataFrame:
    """Documents changed in the half-open window ``[start, end)``, one row each.

    The latest version before ``end`` of a document changed in the window lies
    in the window, so only window rows are read. ``start=None`` means no lower
    bound.
    """
    cond = F.col("ts") < ts_lit(end)
    if start is not None:
        cond = cond & (F.col("ts") >= ts_lit(start))
    return latest_versions(docs.where(cond), read)


def scan_for_run(docs: DataFrame, spec: TableSpec, start, end, read: Read | None = None) -> DataFrame:
    """The rows an incremental run reads for a table.

    Collections without a change index are read whole (a full refresh that
    ignores the window start); the others are read as a change window.
    """
    if not spec.change_indexed or start is None:
        return scan_snapshot(docs, end, read)
    return scan_changes(docs, start, end, read)


def distinct_versions(docs: DataFrame) -> DataFrame:
    """One row per version ``(ref_id, ts)``; exact repeats in the export collapse."""
    return docs.dropDuplicates(["ref_id", "ts"])


def existing_documents(docs: DataFrame, cutoff) -> DataFrame:
    """``(ref_collection, ref_id)`` of every document that has a version before ``cutoff``."""
    return docs.where(F.col("ts") < ts_lit(cutoff)).select("ref_collection", "ref_id").distinct()
