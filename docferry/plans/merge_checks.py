"""Checks of what a merge did: replaying it, keys that collide, counts by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry import settings
from docferry.functions.times import as_instant, iso_timestamp, ts_lit
from docferry.operators.flatten import DOCUMENT
from docferry.operators.integrity import NOT_NULL
from docferry.operators.merge import merge_counts, merge_with_actions
from docferry.operators.reconcile import counted_documents
from docferry.plans.migrate import Export, checkpointed, full_load_targets, merge_tables
from docferry.plans.missing import compare_tables
from docferry.spec import CONTENT, MAIN_TABLES, REQUEST_TABLES, spec_for

S = settings.FULL_LOAD_CUTOFF
F_END = settings.WINDOW_END


def merge_replay(spark: SparkSession, source_dir: str, *, start=S, end=F_END, specs=(*MAIN_TABLES, *REQUEST_TABLES)) -> DataFrame:
    """Merge a window's deltas, then the same deltas into the result, and count what the second merge does.

    ``changed_rows`` counts the keys whose row differs between the two results. A merge that can be repeated safely changes
    and inserts nothing.
    """
    export = Export(spark, source_dir, materialize=checkpointed)
    merged = merge_tables(export, full_load_targets(export, specs, start), specs, start, end)
    parts = []
    for spec in specs:
        once = merged[spec.name].with_actions.drop("merge_action")
        twice = checkpointed(merge_with_actions(once, merged[spec.name].delta, spec.merge, once.columns))
        changes = compare_tables(once, twice, spec).select((F.col("added") + F.col("gone") + F.col("changed")).alias("changed_rows"))
        counts = merge_counts(twice).crossJoin(changes)  # one row each
        parts.append(counts.select(
            F.lit(spec.name).alias("table_name"), (F.col("inserted") + F.col("applied") + F.col("kept")).alias("delta_rows"),
            "inserted", "applied", "kept", "changed_rows", "final_rows",
        ))
    return reduce(DataFrame.unionByName, parts)


def content_key_collisions_after_merge(spark: SparkSession, source_dir: str, *, start=S, end=F_END) -> DataFrame:
    """Content documents of a window whose canonical identifier is stored from another document.

    ``overwrites`` tells whether the merge applies the incoming row to the stored one, or refuses it because several
    incoming documents share the identifier.
    """
    export = Export(spark, source_dir)
    stored = full_load_targets(export, [CONTENT], start)
    merged = merge_tables(export, stored, [CONTENT], start, end)[CONTENT.name]
    incoming = merged.checked.where(F.col("rule").isNull() | (F.col("rule") != NOT_NULL))
    owners = stored[CONTENT.name].select("cid", F.col(DOCUMENT).alias("stored_id"))
    return incoming.join(owners, "cid").where(F.col(DOCUMENT) != F.col("stored_id")).select(
        F.col(DOCUMENT).alias("incoming_id"), "stored_id", "cid", F.col("rule").isNull().alias("overwrites")
    )


def utc_day(at) -> F.Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))


def reconcile_by_day(spark: SparkSession, source_dir: str, *, since=settings.DAILY_COUNTS_SINCE, start=S, end=F_END) -> DataFrame:
    """Source documents and target rows created on each UTC day of ``[since, end)``, after a window was merged.

    Every day of the range is listed for every counted table, so that a day without rows shows too.
    """
    export = Export(spark, source_dir, materialize=checkpointed)
    merged = merge_tables(export, full_load_targets(export, MAIN_TABLES, start), MAIN_TABLES, start, end)
    parts = []
    for name, collection, table in settings.RECONCILED:
        source = counted_documents(export.snapshot(spec_for(collection), end), since, end)
        target = merged[table].result.where((F.col("inserted_at") >= ts_lit(since)) & (F.col("inserted_at") < ts_lit(end)))
        parts.append(source.select(utc_day(iso_timestamp("data_created")).alias("day"), F.lit(name).alias("name"), F.lit(1).alias("s"), F.lit(0).alias("t")))
        parts.append(target.select(utc_day(F.col("inserted_at")).alias("day"), F.lit(name).alias("name"), F.lit(0).alias("s"), F.lit(1).alias("t")))
    first, last = as_instant(since).date(), as_instant(end)
    days = (last.date() - first).days + (last.time() != last.min.time())
    grid = spark.range(days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"),
        F.explode(F.array(*[F.lit(name) for name, _, _ in settings.RECONCILED])).alias("name"), F.lit(0).alias("s"), F.lit(0).alias("t"),
    )
    counts = reduce(DataFrame.unionByName, [grid, *parts]).groupBy("day", "name").agg(F.sum("s").alias("source"), F.sum("t").alias("target"))
    return counts.select("day", "name", "source", "target", (F.col("source") - F.col("target")).alias("difference"))
