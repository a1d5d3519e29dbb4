"""Per-table jobs over an export directory: scans, flattening and merges.

Each job takes a session and an export directory; times default to the
standard migration window in :mod:`docferry.settings` and can be passed
explicitly. All return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry import settings
from docferry.plans.migrate import (
    DEDUPE_MAP, Export, checkpointed, full_load_targets, merge_parents, merge_tables,
)
from docferry.session import new_work_dir
from docferry.sources.documents import read_export, scan_changes, scan_snapshot
from docferry.spec import (
    AUTH_KEY, BACKUP, CONTENT, MAIN_TABLES, PIN, PIN_LOCATION, PIN_REQUEST, PIN_SYNC_REQUEST, REQUEST_TABLES, UPLOAD,
    USER, TableSpec, spec_for,
)

E = settings.FULL_LOAD_CUTOFF
F_END = settings.WINDOW_END


# ---- scans -------------------------------------------------------------------------------------

def scan_snapshot_job(spark: SparkSession, source_dir: str, *, table: str = "upload", cutoff=E) -> DataFrame:
    """Each document's latest version before ``cutoff``, all export columns unchanged."""
    return scan_snapshot(read_export(spark, source_dir, spec_for(table)), cutoff)


def scan_changes_job(spark: SparkSession, source_dir: str, *, table: str = "upload", start=E, end=F_END) -> DataFrame:
    """Documents changed in ``[start, end)``: their latest version in the window."""
    return scan_changes(read_export(spark, source_dir, spec_for(table)), start, end)


def scan_full_refresh_job(spark: SparkSession, source_dir: str, *, table: str = "pin_location",
                          start=E, end=F_END) -> DataFrame:
    """A collection without a change index, read whole at ``end``; ``start`` is ignored."""
    return scan_snapshot(read_export(spark, source_dir, spec_for(table)), end)


# ---- flattening ------------------------------------------------------------------------------

def flatten_table(spark: SparkSession, source_dir: str, table: TableSpec | str, *, cutoff=E, run_ts=None) -> DataFrame:
    """Table rows of a collection's snapshot at ``cutoff``; nothing is checked or dropped."""
    spec = spec_for(table) if isinstance(table, str) else table
    return Export(spark, source_dir).flatten_at(spec, cutoff, run_ts)


def flatten_users(spark, source_dir, *, cutoff=E, run_ts=None):
    return flatten_table(spark, source_dir, USER, cutoff=cutoff, run_ts=run_ts)


def flatten_content(spark, source_dir, *, cutoff=E, run_ts=None):
    return flatten_table(spark, source_dir, CONTENT, cutoff=cutoff, run_ts=run_ts)


def flatten_pin_locations(spark, source_dir, *, cutoff=E, run_ts=None):
    return flatten_table(spark, source_dir, PIN_LOCATION, cutoff=cutoff, run_ts=run_ts)


def flatten_auth_keys(spark, source_dir, *, cutoff=E, run_ts=None):
    return flatten_table(spark, source_dir, AUTH_KEY, cutoff=cutoff, run_ts=run_ts)


def flatten_pins(spark, source_dir, *, cutoff=E, run_ts=None):
    return flatten_table(spark, source_dir, PIN, cutoff=cutoff, run_ts=run_ts)


def flatten_pin_requests(spark, source_dir, *, cutoff=E, run_ts=None):
    return flatten_table(spark, source_dir, PIN_REQUEST, cutoff=cutoff, run_ts=run_ts)


def flatten_uploads(spark, source_dir, *, cutoff=E, run_ts=None):
    return flatten_table(spark, source_dir, UPLOAD, cutoff=cutoff, run_ts=run_ts)


def flatten_pin_sync_requests(spark, source_dir, *, cutoff=E, run_ts=None):
    return flatten_table(spark, source_dir, PIN_SYNC_REQUEST, cutoff=cutoff, run_ts=run_ts)


def flatten_backups(spark, source_dir, *, cutoff=E, run_ts=None):
    return flatten_table(spark, source_dir, BACKUP, cutoff=cutoff, run_ts=run_ts)


# ---- merges ----------------------------------------------------------------------------------

def layer_of(spec: TableSpec):
    return REQUEST_TABLES if spec in REQUEST_TABLES else MAIN_TABLES


def merged_window(spark: SparkSession, source_dir: str, table: TableSpec | str, *, start=E, end=F_END, run_ts=None,
                  keep=checkpointed):
    """Merge results of one window for ``table`` and the parents it is checked against.

    Targets are the rows a full load at ``start`` keeps. ``keep`` stores the
    steps of the merge; the merged ``table`` itself is left to be computed.
    """
    spec = spec_for(table) if isinstance(table, str) else table
    export = Export(spark, source_dir, materialize=checkpointed)
    specs = merge_parents(spec, layer_of(spec))
    targets = full_load_targets(export, specs, start)

    def keep_steps(df: DataFrame, name: str) -> DataFrame:
        return df if name == spec.name else keep(df, name)

    return merge_tables(export, targets, specs, start, end, run_ts, keep_steps)


def merge_table_job(spark, source_dir, table, *, start=E, end=F_END, run_ts=None) -> DataFrame:
    spec = spec_for(table) if isinstance(table, str) else table
    return merged_window(spark, source_dir, spec, start=start, end=end, run_ts=run_ts)[spec.name].result


def merge_users(spark, source_dir, *, start=E, end=F_END, run_ts=None):
    """Users of a change window merged in; only profile columns change on a match."""
    return merge_table_job(spark, source_dir, USER, start=start, end=end, run_ts=run_ts)


def merge_content(spark, source_dir, *, start=E, end=F_END, run_ts=None):
    """Content of a change window merged on the canonical identifier."""
    return merge_table_job(spark, source_dir, CONTENT, start=start, end=end, run_ts=run_ts)


def merge_pin_locations(spark, source_dir, *, start=E, end=F_END, run_ts=None):
    """Every storage peer merged in (the collection has no change index)."""
    return merge_table_job(spark, source_dir, PIN_LOCATION, start=start, end=end, run_ts=run_ts)


def merge_auth_keys(spark, source_dir, *, start=E, end=F_END, run_ts=None):
    """Auth keys of a change window merged in, carrying soft deletes and restores."""
    return merge_table_job(spark, source_dir, AUTH_KEY, start=start, end=end, run_ts=run_ts)


def merge_pins(spark, source_dir, *, start=E, end=F_END, run_ts=None):
    """Pins of a change window merged in; status overwrites with no recency guard."""
    return merge_table_job(spark, source_dir, PIN, start=start, end=end, run_ts=run_ts)


def merge_pin_requests(spark, source_dir, *, start=E, end=F_END, run_ts=None):
    """Pin requests of a change window merged in; attempts overwrite, nulls included."""
    return merge_table_job(spark, source_dir, PIN_REQUEST, start=start, end=end, run_ts=run_ts)


def merge_uploads(spark, source_dir, *, start=E, end=F_END, run_ts=None, out_dir: str | None = None):
    """Uploads merged on (user_id, source_cid), applied only when strictly newer; ids stay.

    Discarded upload ids and those that replace them are written to ``upload_dedupe`` in ``out_dir``, by default a new
    folder named merge-uploads under the shared work folder.
    """
    path = f"{out_dir or new_work_dir(spark, 'merge-uploads')}/upload_dedupe"

    def keep(df: DataFrame, name: str) -> DataFrame:
        if name != DEDUPE_MAP:
            return checkpointed(df, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    return merged_window(spark, source_dir, UPLOAD, start=start, end=end, run_ts=run_ts, keep=keep)[UPLOAD.name].result


def merge_pin_sync_requests(spark, source_dir, *, start=E, end=F_END, run_ts=None):
    """New pin sync requests inserted by id; existing rows never change."""
    return merge_table_job(spark, source_dir, PIN_SYNC_REQUEST, start=start, end=end, run_ts=run_ts)


def merge_backups(spark, source_dir, *, start=E, end=F_END, run_ts=None):
    """Backups with a new url inserted; existing rows never change."""
    return merge_table_job(spark, source_dir, BACKUP, start=start, end=end, run_ts=run_ts)

