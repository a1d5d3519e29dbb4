"""Retrofitting unique keys onto loaded tables, and the upload dedupe map.

The upload rebuild keeps one row per ``(user_id, source_cid)``: identity
columns from the group's lowest id, mutable columns from its newest row.
It is a grouped aggregation with ``min_by``/``max_by``, so a large group is
reduced by partial aggregates on the map side instead of being gathered in
one task. Backups are then re-pointed at surviving uploads and made unique on
``url`` (lowest id kept). Safety copies are written first and never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry import settings
from docferry.operators.integrity import check_foreign_key, repeated_values
from docferry.operators.merge import distinct_on
from docferry.plans.migrate import (
    Export, checkpointed, full_load_targets, remap_uploads, upload_dedupe_map as dedupe_map,
)
from docferry.session import new_work_dir
from docferry.spec import AUTH_KEY, BACKUP, CONTENT, UPLOAD, USER

E = settings.FULL_LOAD_CUTOFF
F_END = settings.WINDOW_END
UPLOAD_KEY = ["user_id", "source_cid"]


def rebuild_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(one upload per natural key, map of every upload id to the kept id)``."""
    keyed = uploads.where(F.col("user_id").isNotNull() & F.col("source_cid").isNotNull())
    kept_cols = ["id", "auth_key_id", "content_cid", "type", "inserted_at"]
    newest_cols = ["name", "updated_at", "deleted_at"]
    grouped = keyed.groupBy(*UPLOAD_KEY).agg(
        F.min_by(F.struct(*kept_cols), F.col("id")).alias("_kept"),
        F.max_by(F.struct(*newest_cols), F.struct("updated_at", "id")).alias("_newest"),
    )
    rebuilt = grouped.select(
        F.col("_kept.id").alias("id"), *UPLOAD_KEY, *[F.col(f"_kept.{c}").alias(c) for c in kept_cols[1:]],
        *[F.col(f"_newest.{c}").alias(c) for c in newest_cols],
    ).select(*UPLOAD.column_names)
    mapping = keyed.select("id", *UPLOAD_KEY).join(
        rebuilt.select(*UPLOAD_KEY, F.col("id").alias("surviving_id")), UPLOAD_KEY
    ).select("id", "surviving_id")
    return rebuilt, mapping


def rebuild_backups(backups: DataFrame, upload_ids: DataFrame) -> DataFrame:
    """Backups pointing at surviving uploads, one per url (lowest id); orphans and null urls left out."""
    mapping = upload_ids.select(F.col("id").alias("upload_id"), "surviving_id")
    pointed = backups.where(F.col("url").isNotNull()).join(mapping, "upload_id").select(
        "id", F.col("surviving_id").alias("upload_id"), "url", "inserted_at"
    )
    return distinct_on(pointed, ["url"], [F.col("id").asc()]).select(*BACKUP.column_names)


def retrofit_backups(spark: SparkSession, source_dir: str, *, cutoff=E, out_dir: str | None = None) -> DataFrame:
    """The backup table rebuilt so urls are unique and every backup points at a surviving upload.

    Keeps the table as it was under ``backup_safe`` in ``out_dir``, by default a new folder, and reads that copy.
    """
    export = Export(spark, source_dir)
    safe = f"{out_dir or new_work_dir(spark, 'retrofit-backups')}/{BACKUP.name}_safe"
    export.flatten_at(BACKUP, cutoff).write.mode("errorifexists").parquet(safe)
    _, mapping = rebuild_uploads(export.flatten_at(UPLOAD, cutoff))
    return rebuild_backups(spark.read.parquet(safe), mapping)


def retrofit_constraints(spark: SparkSession, source_dir: str, *, cutoff=E, out_dir: str | None = None) -> DataFrame:
    """Rebuild upload (unique ``(user_id, source_cid)``) and backup after writing safety copies.

    Writes ``upload_safe`` and ``backup_safe`` first (refusing to replace an
    existing copy), then the rebuilt tables and the id map, and fails if the
    rebuilt tables still hold a repeated key or a dangling upload reference.
    Returns the rebuilt upload table.
    """
    out_dir = out_dir or new_work_dir(spark, "retrofit")
    export = Export(spark, source_dir)
    for spec in (UPLOAD, BACKUP):
        export.flatten_at(spec, cutoff).write.mode("errorifexists").parquet(f"{out_dir}/{spec.name}_safe")
    uploads = spark.read.parquet(f"{out_dir}/upload_safe")
    backups = spark.read.parquet(f"{out_dir}/backup_safe")
    rebuilt, mapping = rebuild_uploads(uploads)
    rebuilt.write.mode("errorifexists").parquet(f"{out_dir}/upload")
    mapping.write.mode("errorifexists").parquet(f"{out_dir}/_maps/upload_ids")
    new_uploads = spark.read.parquet(f"{out_dir}/upload")
    rebuild_backups(backups, spark.read.parquet(f"{out_dir}/_maps/upload_ids")).write.mode("errorifexists").parquet(
        f"{out_dir}/backup"
    )
    new_backups = spark.read.parquet(f"{out_dir}/backup")
    problems = (
        repeated_values(new_uploads, ["id"]).count() + repeated_values(new_uploads, UPLOAD_KEY).count()
        + repeated_values(new_backups, ["url"]).count()
        + check_foreign_key("backup", new_backups, "upload_id", new_uploads, "id").count()
    )
    if problems:
        raise RuntimeError(f"retrofit left {problems} key or reference violations in {out_dir}")
    return new_uploads


def upload_dedupe_map(spark: SparkSession, source_dir: str, *, start=E, end=F_END, run_ts=None) -> DataFrame:
    """Upload ids a window's merge drops (batch dedupe or natural-key match), mapped to the kept id."""
    export = Export(spark, source_dir)
    target = full_load_targets(export, [USER, CONTENT, AUTH_KEY, UPLOAD], start)["upload"]
    return dedupe_map(checkpointed(export.flatten_window(UPLOAD, start, end, run_ts)), target)


def remap_backup_uploads(spark: SparkSession, source_dir: str, *, start=E, end=F_END, run_ts=None) -> DataFrame:
    """A window's backups pointed at surviving upload ids, before they are merged."""
    export = Export(spark, source_dir)
    mapping = checkpointed(upload_dedupe_map(spark, source_dir, start=start, end=end, run_ts=run_ts))
    return remap_uploads(export.flatten_window(BACKUP, start, end, run_ts), mapping)
