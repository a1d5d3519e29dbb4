"""End-to-end jobs: full loads, incremental merges, exports, archives and the catch-up run.

Jobs that write take ``store_root`` or ``out_dir``; by default they use a
fresh folder under the session's shared checkpoint root. Tables are written
in load order and read back before children are checked against them, so a
parent is computed once and a lost executor re-reads it instead of
recomputing the chain.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry import settings
from docferry.functions.times import ts_lit
from docferry.operators.flatten import DOCUMENT
from docferry.operators.merge import merge_counts
from docferry.plans.migrate import (
    DEDUPE_MAP, Export, Loaded, Merged, checkpointed, full_load_targets, load_tables, merge_tables,
)
from docferry.plans.reports import reconcile, source_counts, target_counts
from docferry.session import new_work_dir
from docferry.sources.archive import archive_extract as write_archive, archive_name, archived_columns, manifest_id
from docferry.sources.csv_extract import header_line, read_csv_extract as read_extract, write_csv_extract as write_extract
from docferry.sources.store import RunStore, Stopwatch
from docferry.sources.tables import read_ledger
from docferry.spec import BACKUP, EXPORT_ORDER, MAIN_TABLES, PIN, REQUEST_TABLES, UPLOAD, USER

E = settings.FULL_LOAD_CUTOFF
F_END = settings.WINDOW_END


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def _store(spark, store_root) -> RunStore:
    return RunStore(spark, store_root or new_work_dir(spark, "store"))


# ---- full load --------------------------------------------------------------------------------

def load_report(loaded: dict[str, Loaded], specs) -> DataFrame:
    return _union([
        loaded[s.name].checked.agg(
            F.count_if(F.col("rule").isNull()).alias("loaded"), F.count("rule").alias("rejected")
        ).select(F.lit(s.name).alias("table_name"), "loaded", "rejected")
        for s in specs
    ])


def migrate_full(spark: SparkSession, source_dir: str, *, cutoff=E, run_ts=None, store_root: str | None = None,
                 specs=MAIN_TABLES) -> DataFrame:
    """Snapshot, flatten, validate and load ``specs`` at ``cutoff``, parents first; record the run in the ledger.

    Returns ``table_name, loaded, rejected`` per table.
    """
    store = _store(spark, store_root)
    watch = Stopwatch()
    run_id = store.next_run_id()
    run_dir = store.new_run_dir(run_id)
    loaded = load_tables(Export(spark, source_dir, materialize=checkpointed), specs, cutoff, run_ts, store.keeper(run_dir))
    store.append_ledger(run_id, f"run-{run_id}", watch.millis(), None, cutoff, run_dir,
                        {spec.name: f"checked/{spec.name}" for spec in specs})
    return load_report(loaded, specs)


def migrate_full_pin_requests(spark: SparkSession, source_dir: str, *, cutoff=E, run_ts=None,
                              store_root: str | None = None) -> DataFrame:
    """Full load of the request layer (pin_request, pin_sync_request). It may share a store with the main tables."""
    return migrate_full(spark, source_dir, cutoff=cutoff, run_ts=run_ts, store_root=store_root, specs=REQUEST_TABLES)


# ---- incremental merge ------------------------------------------------------------------------

def merge_into(store: RunStore, run_id: int, run_dir: str, export: Export, targets: dict[str, DataFrame], specs, start, end,
               run_ts=None) -> dict[str, Merged]:
    """Merge one window into ``targets`` and write every step to the run's folder."""
    write = store.keeper(run_dir)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return write(df.withColumn("run_id", F.lit(run_id).cast("long")) if name == DEDUPE_MAP else df, name)

    earlier = store.dedupe_maps(DEDUPE_MAP) if UPLOAD in specs else None
    return merge_tables(export, targets, specs, start, end, run_ts, keep, earlier)


def merged_paths(specs) -> dict[str, str]:
    """Where a merge leaves its tables and its map of discarded uploads, within the run's folder."""
    return {spec.name: spec.name for spec in specs} | ({DEDUPE_MAP: DEDUPE_MAP} if UPLOAD in specs else {})


def merge_report(merged: dict[str, Merged], specs) -> DataFrame:
    parts = []
    for spec in specs:
        counts = merge_counts(merged[spec.name].with_actions)
        parts.append(counts.select(
            F.lit(spec.name).alias("table_name"),
            (F.col("inserted") + F.col("applied") + F.col("kept")).alias("delta_rows"),
            "inserted", "applied", "kept", "final_rows",
        ))
    return _union(parts)


def empty_table(spark: SparkSession, spec) -> DataFrame:
    return spark.createDataFrame([], spec.schema).withColumn(DOCUMENT, F.lit(None).cast("long"))


def migrate_incremental(spark: SparkSession, source_dir: str, *, start=E, end=F_END, run_ts=None,
                        store_root: str | None = None, specs=MAIN_TABLES) -> DataFrame:
    """Stage the window ``[start, end)`` of ``specs`` and merge each table under its policy.

    The targets are the store's current tables; a store that lacks one of them
    is first loaded in full at ``start``. Every merged table goes to a new run
    folder and the run is published by appending its ledger row last, so either
    all tables of the run become visible or none. Returns ``table_name,
    delta_rows, inserted, applied, kept, final_rows``.
    """
    store = _store(spark, store_root)
    targets = store.tracked(specs)
    if any(target is None for target in targets.values()):
        migrate_full(spark, source_dir, cutoff=start, store_root=store.root, specs=specs)
        targets = store.tracked(specs)
    watch = Stopwatch()
    run_id = store.next_run_id()
    run_dir = store.new_run_dir(run_id)
    export = Export(spark, source_dir, materialize=checkpointed)
    merged = merge_into(store, run_id, run_dir, export, targets, specs, start, end, run_ts)
    store.append_ledger(run_id, f"run-{run_id}", watch.millis(), start, end, run_dir, merged_paths(specs))
    return merge_report(merged, specs)


def migrate_incremental_pin_requests(spark: SparkSession, source_dir: str, *, start=E, end=F_END, run_ts=None,
                                     store_root: str | None = None) -> DataFrame:
    """Incremental merge of the request layer: attempts overwrite, sync requests insert only."""
    return migrate_incremental(spark, source_dir, start=start, end=end, run_ts=run_ts, store_root=store_root,
                               specs=REQUEST_TABLES)


# ---- extracts ---------------------------------------------------------------------------------

def export_tables(spark: SparkSession, source_dir: str, out_dir: str, specs, cutoff=E, run_ts=None) -> DataFrame:
    """Write each table's flattened snapshot as a CSV extract; return ``table_name, header, rows`` read back."""
    export = Export(spark, source_dir)
    parts = []
    for spec in specs:
        path = write_extract(export.flatten_at(spec, cutoff, run_ts), f"{out_dir}/{spec.name}", spec)
        parts.append(read_extract(spark, path, spec).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.name).alias("table_name"), F.lit(header_line(spec)).alias("header"), "rows"
        ))
    return _union(parts)


def export_all(spark: SparkSession, source_dir: str, *, cutoff=E, run_ts=None, out_dir: str | None = None) -> DataFrame:
    """Export all nine collections at one shared cutoff as CSV extracts, without loading them."""
    return export_tables(spark, source_dir, out_dir or new_work_dir(spark, "export"), EXPORT_ORDER, cutoff, run_ts)


def write_csv_extract(spark: SparkSession, source_dir: str, *, cutoff=E, out_dir: str | None = None) -> DataFrame:
    """Write the user table as a CSV extract named ``user`` and return it read back with its types."""
    out_dir = out_dir or new_work_dir(spark, "extract")
    path = write_extract(Export(spark, source_dir).flatten_at(USER, cutoff), f"{out_dir}/user", USER)
    return read_extract(spark, path, USER)


def read_csv_extract(spark: SparkSession, source_dir: str, *, cutoff=E, out_dir: str | None = None) -> DataFrame:
    """Read back the upload extract of an export run, binding columns by position."""
    out_dir = out_dir or new_work_dir(spark, "export")
    write_extract(Export(spark, source_dir).flatten_at(UPLOAD, cutoff), f"{out_dir}/upload", UPLOAD)
    return read_extract(spark, f"{out_dir}/upload", UPLOAD)


# ---- loads, copies and archives ----------------------------------------------------------------

def bulk_load(spark: SparkSession, source_dir: str, *, start=E, end=F_END, out_dir: str | None = None) -> DataFrame:
    """Append a window's pin rows to a pin table loaded at ``start``, with no conflict handling."""
    export = Export(spark, source_dir)
    path = f"{out_dir or new_work_dir(spark, 'bulk-load')}/pin"
    export.flatten_at(PIN, start).write.mode("errorifexists").parquet(path)
    export.flatten_window(PIN, start, end).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*PIN.column_names)


def snapshot_table(spark: SparkSession, source_dir: str, *, cutoff=E, out_dir: str | None = None) -> DataFrame:
    """Keep safety copies ``upload_safe`` and ``backup_safe``; an existing copy is never replaced."""
    out_dir = out_dir or new_work_dir(spark, "safety")
    export = Export(spark, source_dir)
    for spec in (UPLOAD, BACKUP):
        export.flatten_at(spec, cutoff).write.mode("errorifexists").parquet(f"{out_dir}/{spec.name}_safe")
    return spark.read.parquet(f"{out_dir}/upload_safe").select(*UPLOAD.column_names)


def window_extract(export: Export, specs, start, end, run_ts=None) -> dict[str, DataFrame]:
    """Each table's flattened change window (tables without a change index: all documents)."""
    return {s.name: export.flatten_window(s, start, end, run_ts) for s in specs}


def archive_extract(spark: SparkSession, source_dir: str, *, start=E, end=F_END, archive_root: str | None = None) -> DataFrame:
    """Archive a window's extract of the main tables under ``migration-<end ms>``; return the manifest."""
    root = archive_root or new_work_dir(spark, "archive")
    tables = window_extract(Export(spark, source_dir), MAIN_TABLES, start, end)
    tables = {name: checkpointed(df) for name, df in tables.items()}
    manifest = write_archive(tables, MAIN_TABLES, root, end)
    path = f"{root}/_manifests/{int(datetime.now().timestamp() * 1000)}"
    manifest.write.parquet(path)
    return spark.read.parquet(path)


def redact_sensitive_columns(spark: SparkSession, source_dir: str, *, start=E, end=F_END,
                             archive_root: str | None = None) -> DataFrame:
    """The columns that archived main tables keep.

    Archives the tables only if the caller gives a folder, and then lists the columns that the files hold.
    """
    if archive_root:
        archive_extract(spark, source_dir, start=start, end=end, archive_root=archive_root)
    rows = []
    for spec in MAIN_TABLES:
        columns = archived_columns(spec)
        if archive_root:
            files = f"{archive_root}/{archive_name(end)}/{spec.name}"
            columns = spark.read.option("header", "true").csv(files).columns
        rows.append((spec.name, ",".join(columns)))
    return spark.createDataFrame(rows, "table_name string, columns string")


# ---- catch-up ---------------------------------------------------------------------------------

def catch_up(spark: SparkSession, source_dir: str, *, end=settings.CATCH_UP_END, run_ts=None,
             store_root: str | None = None, archive_root: str | None = None) -> DataFrame:
    """Resume from the ledger, merge ``[last end, end)`` into the main tables, archive, record and reconcile.

    The window starts at the window end of the last run that covered the main
    tables (no lower bound for an empty ledger); runs of other tables in the
    same store don't count. The tables before the run are the store's tables
    of that run when present, else a full load at the window start. The ledger
    row is appended only after every table is written; a stop before that
    leaves the ledger as it was, so a rerun repeats the window. Each attempt
    has its own folder, in the store and in the archive. Returns the appended
    ledger row.
    """
    store = _store(spark, store_root)
    store.seed_ledger(read_ledger(spark, source_dir))
    start, run_id = store.covered_until(USER.name), store.next_run_id()
    export = Export(spark, source_dir, materialize=checkpointed)
    watch = Stopwatch()
    targets = store.tracked(MAIN_TABLES)
    if start is None:
        targets = {s.name: empty_table(spark, s) for s in MAIN_TABLES}
    elif any(table is None for table in targets.values()):
        targets = full_load_targets(export, MAIN_TABLES, start)
    run_dir = store.new_run_dir(run_id)
    merged = merge_into(store, run_id, run_dir, export, targets, MAIN_TABLES, start, end, run_ts)
    duration = watch.millis()
    extract = {name: m.staged.drop(DOCUMENT) for name, m in merged.items()}
    attempt = run_dir.rsplit("/", 1)[-1]
    manifest = write_archive(extract, MAIN_TABLES, f"{archive_root or f'{store.root}/archive'}/{attempt}", end)
    cid = manifest_id(manifest.collect())
    appended = store.append_ledger(run_id, cid, duration, start, end, run_dir, merged_paths(MAIN_TABLES))
    tables = {name: m.result for name, m in merged.items()}
    reconcile(source_counts(export, end), target_counts(tables, end), end).write.parquet(f"{run_dir}/reports/reconcile")
    return appended


def catch_up_all_tables(spark: SparkSession, source_dir: str, *, starts=(E, F_END), end=settings.CATCH_UP_END,
                        store_root: str | None = None) -> DataFrame:
    """Load the main and the request tables at ``starts``, then bring all nine to the same end in one run."""
    store = _store(spark, store_root)
    for specs, cutoff in zip((MAIN_TABLES, REQUEST_TABLES), starts):
        migrate_full(spark, source_dir, cutoff=cutoff, store_root=store.root, specs=specs)
    return bring_up_to(store, source_dir, (*MAIN_TABLES, *REQUEST_TABLES), end)


def bring_up_to(store: RunStore, source_dir: str, specs, end, run_ts=None) -> DataFrame:
    """Merge into each table what changed since the last run that covered it, up to ``end``, and publish all at once.

    A table that no run covers starts empty, with no lower bound. Returns the counts of ``migrate_incremental`` with each
    table's window.
    """
    spark = store.spark
    watch, run_id = Stopwatch(), store.next_run_id()
    run_dir = store.new_run_dir(run_id)
    runs = store.runs()
    starts = {spec.name: store.covered_until(spec.name, runs) for spec in specs}
    targets = store.tracked(specs)
    targets = {spec.name: empty_table(spark, spec) if targets[spec.name] is None else targets[spec.name] for spec in specs}
    export = Export(spark, source_dir, materialize=checkpointed)
    merged = merge_into(store, run_id, run_dir, export, targets, specs, starts, end, run_ts)
    known = [at for at in starts.values() if at]
    first = min(known) if len(known) == len(starts) else None
    store.append_ledger(run_id, f"run-{run_id}", watch.millis(), first, end, run_dir, merged_paths(specs), starts)
    windows = spark.createDataFrame([(name, at) for name, at in starts.items()], "table_name string, window_start timestamp")
    return merge_report(merged, specs).join(windows, "table_name").select(
        "table_name", "window_start", ts_lit(end).alias("window_end"), "delta_rows", "inserted", "applied", "kept", "final_rows"
    )


# ---- reading the tables of a store --------------------------------------------------------------

def current_tables(spark: SparkSession, source_dir: str, *, start=E, end=F_END, store_root: str | None = None) -> DataFrame:
    """Migrate both layers into one store, merge a window into the main tables, and read every table by its name.

    Returns ``table_name, as_of`` (end of the last run that covers the table), ``header`` and ``rows``.
    """
    store = _store(spark, store_root)
    migrate_full(spark, source_dir, cutoff=start, store_root=store.root)
    migrate_full_pin_requests(spark, source_dir, cutoff=start, store_root=store.root)
    migrate_incremental(spark, source_dir, start=start, end=end, store_root=store.root)
    parts = []
    for spec in (*MAIN_TABLES, *REQUEST_TABLES):
        table = store.current(spec.name)
        parts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.name).alias("table_name"), ts_lit(store.covered_until(spec.name)).alias("as_of"),
            F.lit(",".join(table.columns)).alias("header"), "rows",
        ))
    return _union(parts)


def migrate_successive_windows(spark: SparkSession, source_dir: str, *, cutoffs=(E, F_END, settings.CATCH_UP_END),
                               store_root: str | None = None) -> DataFrame:
    """Take both layers through successive windows in one store; the counts of ``migrate_incremental`` per window."""
    store = _store(spark, store_root)
    for specs in (MAIN_TABLES, REQUEST_TABLES):
        migrate_full(spark, source_dir, cutoff=cutoffs[0], store_root=store.root, specs=specs)
    reports = []
    for start, end in zip(cutoffs, cutoffs[1:]):
        for specs in (MAIN_TABLES, REQUEST_TABLES):
            report = migrate_incremental(spark, source_dir, start=start, end=end, store_root=store.root, specs=specs)
            reports.append(report.select(ts_lit(end).alias("window_end"), "*"))
    return _union(reports)
