"""Why documents have no row in the migrated tables, and how to bring in those that can have one.

Loads and merges carry the document that each row was inserted from, so a document without a row is one that no row names.
Its reason is the rule kept with the rows that the run which last took the document refused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry import settings
from docferry.functions.times import from_micros, ts_lit
from docferry.operators.flatten import DOCUMENT
from docferry.operators.integrity import with_rule
from docferry.operators.matching import split_by_partner, with_partner
from docferry.operators.merge import APPLIED, INSERTED
from docferry.plans.jobs import migrate_incremental
from docferry.plans.migrate import Export, checkpointed, parents_first, remap_uploads
from docferry.session import new_work_dir
from docferry.sources.documents import read_export, scan_snapshot
from docferry.sources.store import RunStore, Stopwatch
from docferry.sources.tables import read_ledger
from docferry.spec import BACKUP, MAIN_TABLES, UPLOAD, TableSpec, spec_for

S = settings.FULL_LOAD_CUTOFF
F_END = settings.WINDOW_END

# Reasons beside the rules of a load: another document holds the key, or no run's window has the last change.
DUPLICATE = "duplicate"
NOT_READ = "not_read"
ADDED = "added"
REFUSED = "refused"


def took(run, spec: TableSpec):
    """Whether a run took the document state that changed at ``ts``."""
    start = from_micros((run["starts"] or {}).get(spec.name, run["start_us"]))
    before_end = F.col("ts") < ts_lit(from_micros(run["end_us"]))
    return before_end if start is None or not spec.change_indexed else before_end & (F.col("ts") >= ts_lit(start))


def missing_documents(store: RunStore, export: Export, specs=MAIN_TABLES) -> DataFrame:
    """Documents that own no row in the store's current tables: ``table_name, document, reason``."""
    tables, runs, parts = store.tracked(specs), store.runs(), []
    for spec in specs:
        covering = [run for run in store.runs_of(spec.name, runs) if run["folder"]]
        end = ts_lit(from_micros(covering[0]["end_us"]))
        last = export.docs(spec).where(F.col("ts") < end).groupBy(F.col("ref_id").try_cast("long").alias(DOCUMENT)).agg(F.max("ts").alias("ts"))
        missing = last.join(tables[spec.name].select(DOCUMENT), DOCUMENT, "left_anti")
        # The number of the run that took a document last; runs are few and listed the latest first.
        taker = F.coalesce(*[F.when(took(run, spec), F.lit(run["id"])) for run in covering], F.lit(None).cast("long"))
        refused = reduce(DataFrame.unionByName, [
            store.spark.read.parquet(f"{store.root}/{run['folder']}/checked/{spec.name}").where("rule is not null")
            .select(DOCUMENT, "rule", F.lit(run["id"]).alias("taker"))
            for run in covering
        ])
        reason = F.when(F.col("taker").isNull(), F.lit(NOT_READ)).otherwise(F.coalesce("rule", F.lit(DUPLICATE)))
        parts.append(missing.withColumn("taker", taker).join(refused, [DOCUMENT, "taker"], "left").select(
            F.lit(spec.name).alias("table_name"), DOCUMENT, reason.alias("reason")
        ))
    return reduce(DataFrame.unionByName, parts)


def migrated_store(spark: SparkSession, source_dir: str, start, end, store_root: str | None) -> RunStore:
    """A store with the main tables loaded at ``start`` and one window merged."""
    root = store_root or new_work_dir(spark, "store")
    migrate_incremental(spark, source_dir, start=start, end=end, store_root=root)
    return RunStore(spark, root)


def explain_missing_rows(spark: SparkSession, source_dir: str, *, start=S, end=F_END, store_root: str | None = None) -> DataFrame:
    """Every document of the main collections that owns no row after a window was merged, with the reason.

    Reasons are ``not_null``, ``domain``, ``repeated_key`` and ``missing_parent`` (rules of the run that last took the
    document), ``duplicate`` (another document's row won or already held its key) and ``not_read`` (no run's window has its
    last change).
    """
    return missing_documents(migrated_store(spark, source_dir, start, end, store_root), Export(spark, source_dir))


# ---- repair -----------------------------------------------------------------------------------

def surviving_uploads(export: Export, backups: DataFrame, uploads: DataFrame, end) -> DataFrame:
    """For backups of uploads without a row: ``discarded_id`` and the id of the row that holds that upload's key."""
    lost = backups.select(F.col("upload_id").alias("id")).where("id is not null").distinct().join(
        uploads.select("id"), "id", "left_anti"
    )
    docs = with_partner(export.docs(UPLOAD), "ref_id", lost.select(F.col("id").cast("string").alias("ref_id")))
    rows = export.flatten_documents(UPLOAD, scan_snapshot(docs, end), end, end)
    key = list(UPLOAD.merge.key)
    return rows.select(F.col("id").alias("discarded_id"), *key).join(
        uploads.select(*key, F.col("id").alias("surviving_id")), key
    ).select("discarded_id", "surviving_id")


def with_outcome(checked: DataFrame, spec: TableSpec, target: DataFrame) -> DataFrame:
    """Add ``outcome``: refused by a ``rule``, a duplicate of a stored row or of a better candidate, or added."""
    key = list(spec.merge.key)
    newest = [F.col("updated_at").desc()] if "updated_at" in spec.column_names else []
    order = [F.col("id").asc()] if spec.name == BACKUP.name else [*newest, F.col(DOCUMENT).desc()]
    held = split_by_partner(target, key, checked)[0].select(*key, F.lit(True).alias("_held")).distinct()
    # Only candidates are ranked, and refused ones apart from the others.
    best = F.row_number().over(Window.partitionBy(F.col("rule").isNull(), *key).orderBy(*order)) == 1
    outcome = F.when(F.col("rule").isNotNull(), F.lit(REFUSED)).when(F.col("_held") | ~best, F.lit(DUPLICATE)).otherwise(F.lit(ADDED))
    return checked.join(held, key, "left").select(*checked.columns, outcome.alias("outcome"))


def repair(store: RunStore, source_dir: str) -> DataFrame:
    """Add rows for documents that earlier runs refused or passed over and that can have one now; publish all tables.

    Tables are repaired after their parents, so that a child finds rows added here. Existing rows never change. Candidates
    are kept under ``checked`` with their rule and outcome. Returns ``table_name, document, outcome``.
    """
    spark, watch, run_id = store.spark, Stopwatch(), store.next_run_id()
    export = Export(spark, source_dir, materialize=checkpointed)
    end = store.covered_until(UPLOAD.name)
    run_dir = store.new_run_dir(run_id)
    keep = store.keeper(run_dir)
    missing = keep(missing_documents(store, export), "missing")
    targets = store.tracked(MAIN_TABLES)

    def repair_table(spec: TableSpec, parents: dict) -> tuple[DataFrame, DataFrame]:
        wanted = missing.where(F.col("table_name") == spec.name).select(F.col(DOCUMENT).cast("string").alias("ref_id"))
        docs = scan_snapshot(with_partner(export.docs(spec), "ref_id", wanted), end)
        rows = keep(export.flatten_documents(spec, docs, end, end, track=True), f"staged/{spec.name}")
        tables = {name: table for name, (table, _) in parents.items()}
        if spec.name == BACKUP.name:
            rows = remap_uploads(rows, surviving_uploads(export, rows, tables[UPLOAD.name], end))
        checked = keep(with_outcome(with_rule(rows, spec, [], tables, keep), spec, targets[spec.name]), f"checked/{spec.name}")
        added = checked.where(F.col("outcome") == ADDED).select(*targets[spec.name].columns)
        return keep(targets[spec.name].unionByName(added), spec.name), checked

    repaired = parents_first(MAIN_TABLES, repair_table)
    store.append_ledger(run_id, f"repair-{run_id}", watch.millis(), end, end, run_dir, {s.name: s.name for s in MAIN_TABLES})
    return reduce(DataFrame.unionByName, [
        checked.select(F.lit(name).alias("table_name"), DOCUMENT, "outcome") for name, (_, checked) in repaired.items()
    ])


def repair_missing_rows(spark: SparkSession, source_dir: str, *, start=S, end=F_END, store_root: str | None = None) -> DataFrame:
    """Merge a window, then add rows for the documents that have none but can: ``table_name, document, outcome``."""
    return repair(migrated_store(spark, source_dir, start, end, store_root), source_dir)


# ---- changes that no run took -----------------------------------------------------------------

def covered_spans(ledger: DataFrame) -> list[tuple]:
    """The union of all runs' windows as ``(start, end)`` in microseconds; a start of None has no lower bound."""
    windows = ledger.select(F.unix_micros("dump_started_at").alias("s"), F.unix_micros("dump_ended_at").alias("e")).collect()
    spans: list[tuple] = []
    for start, end in sorted(windows, key=lambda w: (w["s"] is not None, w["s"] or 0)):
        if spans and (start is None or start <= spans[-1][1]):
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def missed_changes(spark: SparkSession, source_dir: str, *, ledger: DataFrame | None = None) -> DataFrame:
    """Documents whose last change before the ledger's end lies in no run's window.

    ``state`` is ``stale`` if a run took an earlier version, else ``absent``. Storage peers are left out, as every run reads
    them whole. ``ledger`` is by default the run history beside the exports.
    """
    spans = covered_spans(read_ledger(spark, source_dir) if ledger is None else ledger)
    end = ts_lit(from_micros(max((end for _, end in spans), default=0)))
    bounds = F.array(*[
        F.struct(F.lit(start).cast("long").alias("start"), F.lit(end).cast("long").alias("end")) for start, end in spans
    ]) if spans else F.array().cast("array<struct<start: bigint, end: bigint>>")
    at = F.unix_micros("ts")
    taken = F.exists(bounds, lambda w: (w["start"].isNull() | (at >= w["start"])) & (at < w["end"]))
    parts = []
    for spec in MAIN_TABLES:
        if spec.change_indexed and spans:
            documents = read_export(spark, source_dir, spec).where(F.col("ts") < end).select("ref_id", "ts", taken.alias("taken"))
            last = documents.groupBy("ref_id").agg(
                F.max("ts").alias("ts"), F.max_by("taken", "ts").alias("last_taken"), F.bool_or("taken").alias("any_taken")
            )
            parts.append(last.where("not last_taken").select(
                F.lit(spec.collection).alias("collection"), F.col("ref_id").try_cast("long").alias(DOCUMENT), "ts",
                F.when(F.col("any_taken"), F.lit("stale")).otherwise(F.lit("absent")).alias("state"),
            ))
    if not parts:
        return spark.createDataFrame([], "collection string, document bigint, ts timestamp, state string")
    return reduce(DataFrame.unionByName, parts)


# ---- undoing a run ----------------------------------------------------------------------------

def roll_back_migration(spark: SparkSession, source_dir: str, *, start=S, end=F_END, store_root: str | None = None) -> DataFrame:
    """Merge a window and take that run back: ``table_name, removed, restored, rows``."""
    return roll_back(migrated_store(spark, source_dir, start, end, store_root))


def roll_back(store: RunStore) -> DataFrame:
    """Take back the last run that covered the main tables.

    One ledger row undoes it for all tables. The tables before it are still in their folders and are current again; nothing
    is copied or deleted. Returns, per table, the keys that the run had inserted, the keys whose row it had changed, and
    the rows that are left.
    """
    run = store.runs_of(UPLOAD.name)[0]
    merged = store.tracked(MAIN_TABLES)
    written = {spec.name: store.spark.read.parquet(store.path_of(run, spec.name)) for spec in MAIN_TABLES} if run["folder"] else merged
    store.roll_back(run, from_micros(run["start_us"]))
    before = store.tracked(MAIN_TABLES)
    parts = []
    for spec in MAIN_TABLES:
        name = spec.name
        if "merge_action" in written[name].columns:
            changes = compare_merged(before[name], written[name], spec)
        else:  # a run that was no merge, such as a repair
            changes = compare_tables(before[name], merged[name], spec)
        parts.append(changes.select(
            F.lit(name).alias("table_name"), F.col("added").alias("removed"), F.col("changed").alias("restored"), "rows"
        ))
    return reduce(DataFrame.unionByName, parts)


def compare_merged(before: DataFrame, merged: DataFrame, spec: TableSpec) -> DataFrame:
    """What a merge made of ``before``: keys ``added``, keys whose row ``changed`` (null equals null), and the ``rows`` before.

    ``merged`` has the ``merge_action`` of each row. Only rows that the merge overwrote are compared with those before.
    """
    key = list(spec.merge.key)
    rest = [c for c in spec.column_names if c not in key]
    applied = merged.where(F.col("merge_action") == APPLIED).select(*key, F.struct(*rest).alias("new"))
    old = split_by_partner(before, key, applied)[0].select(*key, F.struct(*rest).alias("old"))
    changed = applied.join(old, key).agg(F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))
    added = merged.agg(F.count_if(F.col("merge_action") == INSERTED).alias("added"))
    return added.crossJoin(changed).crossJoin(before.agg(F.count("*").alias("rows")))  # one row each


def compare_tables(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: keys ``added`` and ``gone``, keys whose row ``changed`` (null equals null), and the ``rows`` before."""
    key = list(spec.merge.key)
    rest = [c for c in spec.column_names if c not in key]
    old = before.select(*key, F.struct(*rest).alias("old"))
    both = old.join(after.select(*key, F.struct(*rest).alias("new")), key, "full")
    return both.agg(
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("gone"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
        F.count("old").alias("rows"),
    )
