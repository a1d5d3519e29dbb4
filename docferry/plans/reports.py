"""Reports over an export: counts, counters, reconciliation, ledger and change analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry import settings
from docferry.functions.times import iso_timestamp, ts_lit
from docferry.operators.flatten import audit_columns, reference_keys, with_content
from docferry.operators.reconcile import (
    count_before, counted_documents, counter_keys, read_metrics as stored_metrics, sum_before,
)
from docferry.plans.migrate import (
    Export, checkpointed, full_load_targets, merge_tables,
)
from docferry.plans.tables import merged_window
from docferry.session import new_work_dir
from docferry.sources.documents import distinct_versions, read_export
from docferry.sources.tables import read_counters, read_ledger
from docferry.spec import (
    ALL_TABLES, AUTH_KEY, BACKUP, CONTENT, MAIN_TABLES, PIN, PIN_LOCATION, PIN_SYNC_REQUEST, REQUEST_TABLES, UPLOAD,
    USER, spec_for,
)

E = settings.FULL_LOAD_CUTOFF
F_END = settings.WINDOW_END


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


# ---- per-version column work ----------------------------------------------------------------

def audit_timestamps(spark: SparkSession, source_dir: str, *, run_ts=settings.CATCH_UP_END) -> DataFrame:
    """Typed audit columns of every Upload version; a missing update time takes ``run_ts``."""
    return audit_columns(distinct_versions(read_export(spark, source_dir, UPLOAD)), run_ts)


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing-value defaults of every Content and PinLocation version."""
    content = distinct_versions(read_export(spark, source_dir, CONTENT)).select(
        F.col("ref_collection").alias("collection"), F.col("ref_id").try_cast("long").alias("id"), "ts",
        F.coalesce(F.col("data_dagSize").cast("long"), F.lit(0).cast("long")).alias("dag_size"),
        F.lit(None).cast("string").alias("peer_id"), F.lit(None).cast("string").alias("peer_name"),
    )
    peers = distinct_versions(read_export(spark, source_dir, PIN_LOCATION)).select(
        F.col("ref_collection").alias("collection"), F.col("ref_id").try_cast("long").alias("id"), "ts",
        F.lit(None).cast("long").alias("dag_size"),
        F.coalesce(F.col("data_peerId"), F.lit("")).alias("peer_id"),
        F.coalesce(F.col("data_peerName"), F.lit("")).alias("peer_name"),
    )
    return content.unionByName(peers)


def refs_to_keys(spark: SparkSession, source_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Every version's references as bigint keys, flagged when required.

    Versions that lack a required reference are written to ``missing_required`` in ``out_dir``, by default a new
    folder under the shared work folder.
    """
    specs = (AUTH_KEY, PIN, UPLOAD, PIN_SYNC_REQUEST, BACKUP)
    keys = _union([reference_keys(distinct_versions(read_export(spark, source_dir, s)), s) for s in specs])
    out_dir = out_dir or new_work_dir(spark, "reference-keys")
    missing_required_references(keys).write.parquet(f"{out_dir}/missing_required")
    return keys


def missing_required_references(keys: DataFrame) -> DataFrame:
    """Versions whose required reference is absent (an error for a load)."""
    return keys.where(F.col("required") & F.col("ref_id").isNull())


def resolve_reference(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Each Pin and Upload document's content reference, resolved to the raw identifier in the Content snapshot."""
    export = Export(spark, source_dir)
    parts = []
    for spec in (PIN, UPLOAD):
        joined = with_content(export.snapshot(spec, cutoff), export.lookup(cutoff))
        parts.append(joined.select(
            F.col("ref_collection").alias("collection"), F.col("ref_id").try_cast("long").alias("id"),
            F.col("data_content_id").try_cast("long").alias("content_id"), F.col("_source_cid").alias("source_cid"),
            F.col("_content_found").isNotNull().alias("resolved"),
        ))
    return _union(parts)


# ---- target-side counts ---------------------------------------------------------------------

def loaded_targets(spark, source_dir, cutoff, specs=MAIN_TABLES) -> dict[str, DataFrame]:
    return full_load_targets(Export(spark, source_dir), specs, cutoff)


def count_as_of(spark: SparkSession, source_dir: str, *, load_cutoff=E, cutoff=settings.COUNT_CUTOFF) -> DataFrame:
    """Rows of user, content, upload and pin last updated before ``cutoff``, after a full load at ``load_cutoff``."""
    tables = loaded_targets(spark, source_dir, load_cutoff)
    return _union([count_before(name, tables[name], "updated_at", cutoff) for name in ("user", "content", "upload", "pin")])


def sum_as_of(spark: SparkSession, source_dir: str, *, load_cutoff=E, cutoff=settings.COUNT_CUTOFF) -> DataFrame:
    """Exact total ``dag_size`` of content rows last updated before ``cutoff``."""
    tables = full_load_targets(Export(spark, source_dir), [CONTENT], load_cutoff)
    return sum_before("content", tables["content"], "dag_size", "updated_at", cutoff)


def count_all_tables(spark: SparkSession, source_dir: str, *, load_cutoff=E, cutoff=settings.COUNT_CUTOFF) -> DataFrame:
    """Rows of all nine tables as of ``cutoff``: by ``updated_at``, else ``inserted_at``; peers count whole."""
    tables = loaded_targets(spark, source_dir, load_cutoff, MAIN_TABLES)
    tables.update(loaded_targets(spark, source_dir, load_cutoff, REQUEST_TABLES))
    parts = []
    for spec in ALL_TABLES:
        names = spec.column_names
        column = "updated_at" if "updated_at" in names else "inserted_at" if "inserted_at" in names else None
        parts.append(count_before(spec.name, tables[spec.name], column, cutoff))
    return _union(parts)


# ---- source-side counts and counters --------------------------------------------------------

def count_in_range(spark: SparkSession, source_dir: str, *, start=settings.RANGE_START, end=E) -> DataFrame:
    """Documents created in ``[start, end)`` per counted collection, judged by their latest version before ``end``."""
    export = Export(spark, source_dir)
    parts = []
    for collection in ("User", "Upload", "Content", "Pin"):
        snap = export.snapshot(spec_for(collection), end)
        parts.append(counted_documents(snap, start, end).agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(collection).alias("collection"), "documents"
        ))
    return _union(parts)


def read_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four stored counters; a missing one is 0 at the initial watermark."""
    return stored_metrics(read_counters(spark, source_dir), counter_keys(spark)).drop("collection")


def metric_increments(spark: SparkSession, source_dir: str, run_time) -> DataFrame:
    """Per counter: stored value and watermark, and ``added``, the documents created since the watermark."""
    export = Export(spark, source_dir)
    metrics = stored_metrics(read_counters(spark, source_dir), counter_keys(spark))
    created = []
    for collection in ("User", "Upload", "Content", "Pin"):
        snap = export.snapshot(spec_for(collection), run_time)
        created.append(snap.select(F.lit(collection).alias("collection"), iso_timestamp("data_created").alias("created")))
    docs = _union(created).where(F.col("created") < ts_lit(run_time))
    # The counter table has four rows by definition: broadcasting it is bounded.
    joined = docs.join(F.broadcast(metrics.select("collection", "updated")), "collection")
    added = joined.where(F.col("created") >= F.col("updated")).groupBy("collection").agg(F.count(F.lit(1)).alias("added"))
    return metrics.join(added, "collection", "left").select(
        "key", "value", "updated", F.coalesce(F.col("added"), F.lit(0).cast("long")).alias("added")
    )


def update_metrics(spark: SparkSession, source_dir: str, *, run_time=F_END, out_dir: str | None = None) -> DataFrame:
    """Advance each counter by the documents created since its own watermark; idle counters keep theirs.

    The full counter table (other keys unchanged) is saved to ``out_dir``, by
    default a new folder under the shared work folder.
    """
    inc = metric_increments(spark, source_dir, run_time)
    out = inc.select(
        "key",
        (F.col("value") + F.col("added")).alias("value"),
        F.when(F.col("added") > 0, ts_lit(run_time)).otherwise(F.col("updated")).alias("updated"),
        "added",
    )
    stored = read_counters(spark, source_dir)
    changed = out.select("key", F.col("value").alias("_v"), F.col("updated").alias("_u"))
    saved = stored.join(changed, "key", "left").select(
        "key", F.coalesce("_v", "value").alias("value"), F.coalesce("_u", "updated").alias("updated")
    )
    missing = out.join(stored, "key", "left_anti").select("key", "value", "updated")
    saved.unionByName(missing).write.parquet(out_dir or new_work_dir(spark, "counters"))
    return out


def source_counts(export: Export, cutoff) -> DataFrame:
    """One row: distinct documents per reconciled collection created before ``cutoff`` (latest version before it)."""
    aggs = []
    for column, collection, _ in settings.RECONCILED:
        snap = export.snapshot(spec_for(collection), cutoff)
        aggs.append(counted_documents(snap, None, cutoff).agg(F.count(F.lit(1)).alias(column)))
    return reduce(lambda a, b: a.crossJoin(b), aggs)


def target_counts(tables: dict[str, DataFrame], cutoff) -> DataFrame:
    aggs = [
        tables[table].where(F.col("updated_at") < ts_lit(cutoff)).agg(F.count(F.lit(1)).alias(column))
        for column, _, table in settings.RECONCILED
    ]
    return reduce(lambda a, b: a.crossJoin(b), aggs)


def reconcile(source: DataFrame, target: DataFrame, cutoff) -> DataFrame:
    """Three rows: source, target and source minus target (labelled with the cutoff; a mismatch is reported)."""
    cols = [c for c, _, _ in settings.RECONCILED]
    src = source.select(F.lit("source").alias("name"), *cols, ts_lit(cutoff).alias("updated"))
    tgt = target.select(F.lit("target").alias("name"), *cols, ts_lit(cutoff).alias("updated"))
    diff = source.crossJoin(target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])).select(
        F.lit("difference").alias("name"), *[(F.col(c) - F.col(f"_t_{c}")).alias(c) for c in cols],
        F.lit(None).cast("timestamp").alias("updated"),
    )
    return src.unionByName(tgt).unionByName(diff)


def reconcile_counts(spark: SparkSession, source_dir: str, *, start=E, cutoff=F_END) -> DataFrame:
    """Source versus target counts after merging the window ``[start, cutoff)`` (run time = cutoff)."""
    export = Export(spark, source_dir, materialize=checkpointed)
    targets = full_load_targets(export, MAIN_TABLES, start)
    merged = merge_tables(export, targets, MAIN_TABLES, start, cutoff)
    tables = {name: m.result for name, m in merged.items()}
    return reconcile(source_counts(export, cutoff), target_counts(tables, cutoff), cutoff)


# ---- ledger ---------------------------------------------------------------------------------

def latest_run(ledger: DataFrame) -> DataFrame:
    """The ledger row with the greatest id (no row for an empty ledger)."""
    return ledger.orderBy(F.col("id").desc()).limit(1)


def latest_checkpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest run of the ledger; its window end starts the next run."""
    return latest_run(read_ledger(spark, source_dir))


def ledger_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, overlaps, repeated windows and full loads between consecutive ledger runs.

    The ledger holds one row per run, so ordering it in one partition is bounded.
    """
    w = Window.orderBy("id")
    runs = read_ledger(spark, source_dir).select(
        "id", "dump_started_at", "dump_ended_at",
        F.lag("id").over(w).alias("prev_id"), F.lag("dump_started_at").over(w).alias("prev_start"),
        F.lag("dump_ended_at").over(w).alias("prev_end"),
    ).where(F.col("prev_id").isNotNull())
    start, end = F.col("dump_started_at"), F.col("dump_ended_at")
    kind = (
        F.when(start.eqNullSafe(F.col("prev_start")) & end.eqNullSafe(F.col("prev_end")), F.lit("repeat"))
        .when(start.isNull(), F.lit("full"))
        .when(start > F.col("prev_end"), F.lit("gap"))
        .when(start < F.col("prev_end"), F.lit("overlap"))
    )
    return runs.select("id", "prev_id", kind.alias("kind"), "prev_end", start.alias("start")).where(F.col("kind").isNotNull())


CHANGE_COLLECTIONS = ("User", "Content", "AuthToken", "Pin", "Upload", "Backup")


def changes_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct documents changed in each ledger run's window, per main collection (zeros included).

    Runs are matched to versions through day buckets: each run lists the days
    its window touches and versions join on their day, then the exact time
    test applies. This replaces a rows-times-runs comparison by an equi-join.
    """
    runs = read_ledger(spark, source_dir).select("id", "dump_started_at", "dump_ended_at")
    docs = _union([
        read_export(spark, source_dir, spec_for(c)).select(F.lit(c).alias("collection"), "ref_id", "ts")
        for c in CHANGE_COLLECTIONS
    ]).withColumn("day", F.to_date("ts"))
    first_day = docs.agg(F.min("day").alias("first_day"))
    run_days = runs.crossJoin(first_day).select(
        "id", "dump_started_at", "dump_ended_at",
        F.explode(F.sequence(
            F.coalesce(F.to_date("dump_started_at"), F.col("first_day")),
            F.greatest(F.to_date("dump_ended_at"), F.coalesce(F.to_date("dump_started_at"), F.col("first_day"))),
        )).alias("day"),
    )
    in_window = (F.col("ts") < F.col("dump_ended_at")) & (
        F.col("dump_started_at").isNull() | (F.col("ts") >= F.col("dump_started_at"))
    )
    hits = docs.join(run_days, "day").where(in_window)
    counts = hits.groupBy(F.col("id").alias("run_id"), "collection").agg(F.countDistinct("ref_id").alias("changed"))
    collections = runs.sparkSession.createDataFrame([(c,) for c in CHANGE_COLLECTIONS], "collection string")
    grid = runs.select(F.col("id").alias("run_id")).crossJoin(collections)
    return grid.join(counts, ["run_id", "collection"], "left").select(
        "run_id", "collection", F.coalesce(F.col("changed"), F.lit(0).cast("long")).alias("changed")
    )


# ---- change analysis ------------------------------------------------------------------------

def late_arrivals(spark: SparkSession, source_dir: str, *, start=E, end=F_END) -> DataFrame:
    """Versions changed in ``[start, end)`` whose own update time lies before the window, per collection."""
    parts = []
    for spec in ALL_TABLES:
        docs = read_export(spark, source_dir, spec)
        window = docs.where((F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end)))
        if "data_updated" in docs.columns:
            late = window.where(iso_timestamp("data_updated") < ts_lit(start))
        else:
            late = window.where(F.lit(False))
        versions = late.select("ref_id", "ts").distinct()
        parts.append(versions.agg(
            F.count(F.lit(1)).alias("late_versions"), F.countDistinct("ref_id").alias("late_documents")
        ).select(F.lit(spec.collection).alias("collection"), "late_versions", "late_documents"))
    return _union(parts)


def stale_upload_changes(spark: SparkSession, source_dir: str, *, start=E, end=F_END, run_ts=None) -> DataFrame:
    """Deduplicated upload changes the recency guard refuses (not newer than the stored row)."""
    merged = merged_window(spark, source_dir, UPLOAD, start=start, end=end, run_ts=run_ts)[UPLOAD.name]
    key = ["user_id", "source_cid"]
    # A refused change leaves the stored row as it was.
    stored = merged.with_actions.where("merge_action = 'kept'").select(*key, F.col("updated_at").alias("target_updated_at"))
    return merged.delta.select(*key, "id", F.col("updated_at").alias("delta_updated_at")).join(stored, key)


def diff_against_snapshot(spark: SparkSession, source_dir: str, *, start=E, end=F_END) -> DataFrame:
    """Compare the incrementally merged user table with a fresh snapshot at ``end``, row by row."""
    merged = merged_window(spark, source_dir, USER, start=start, end=end)["user"].result
    fresh = Export(spark, source_dir).flatten_at(USER, end, end)
    cols = [c for c in USER.column_names if c != "id"]
    m = merged.select("id", *[F.col(c).alias(f"_m_{c}") for c in cols], F.lit(True).alias("_in_m"))
    s = fresh.select("id", *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    joined = m.join(s, "id", "full")
    differing = F.concat_ws(",", *[
        F.when(~F.col(f"_m_{c}").eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in cols
    ])
    kind = (
        F.when(F.col("_in_s").isNull(), F.lit("only_merged"))
        .when(F.col("_in_m").isNull(), F.lit("only_snapshot"))
        .when(differing != "", F.lit("changed"))
    )
    return joined.select(
        "id", kind.alias("kind"), F.when(kind == "changed", differing).otherwise(F.lit("")).alias("columns")
    ).where(F.col("kind").isNotNull())
