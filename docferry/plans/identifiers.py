"""Identifier jobs: canonical forms, legacy keys, collisions and re-keying."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry import settings
from docferry.functions.cid import canonical_cid_column
from docferry.operators.flatten import column_of, flatten
from docferry.operators.identifiers import canonical_map, legacy_keys, legacy_map, rekey
from docferry.operators.integrity import repeated_values
from docferry.plans.migrate import Export, checkpointed
from docferry.session import new_work_dir
from docferry.sources.documents import read_export
from docferry.spec import CONTENT, PIN, PIN_REQUEST, UPLOAD, TableSpec

E = settings.FULL_LOAD_CUTOFF


def raw_cids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-null ``data_cid`` of the Content and PinRequest exports, all rows."""
    parts = [read_export(spark, source_dir, spec).select("data_cid") for spec in (CONTENT, PIN_REQUEST)]
    return parts[0].unionByName(parts[1]).where(F.col("data_cid").isNotNull())


def canonicalize_cids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw identifier and its canonical version 1 base32 form."""
    return canonical_map(raw_cids(spark, source_dir), "data_cid")


def approx_distinct_content(spark: SparkSession, source_dir: str, *, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct canonical identifiers (HyperLogLog++).

    The sketch is merged from per-task partial sketches, so no identifier is
    shuffled. ``rsd=0.01`` keeps the error within 2% at 95% confidence.
    """
    cids = raw_cids(spark, source_dir).select(canonical_cid_column("data_cid").alias("cid"))
    return cids.agg(F.approx_count_distinct("cid", rsd).cast("double").alias("distinct_cids"))


def content_raw_snapshot(export: Export, cutoff=E) -> DataFrame:
    """The content table as loaded before canonical forms: ``cid`` is the raw identifier."""
    fields = [replace(field, read="value") if field.name == "cid" else field for field in CONTENT.fields]
    return export.snapshot(CONTENT, cutoff).select(*[column_of(field, cutoff) for field in fields])


def children_with_raw_cids(export: Export, spec: TableSpec, cutoff=E) -> DataFrame:
    """Pin or upload rows whose ``content_cid`` is the raw identifier (as loaded before canonical forms)."""
    lookup = export.lookup(cutoff).withColumn("_content_cid", F.col("_source_cid"))
    return flatten(spec, export.snapshot(spec, cutoff), cutoff, lookup)


def find_legacy_keys(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Content keys still in the legacy version 0 form, in a table loaded with raw identifiers."""
    export = Export(spark, source_dir)
    return legacy_keys(export.snapshot(CONTENT, cutoff), "data_cid")


def cid_collisions(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Canonical identifiers held by two or more Content documents, with their number of raw spellings."""
    snap = Export(spark, source_dir).snapshot(CONTENT, cutoff).where(F.col("data_cid").isNotNull())
    canon = snap.select("ref_id", "data_cid", canonical_cid_column("data_cid").alias("cid"))
    grouped = canon.groupBy("cid").agg(
        F.count(F.lit(1)).alias("documents"), F.countDistinct("data_cid").alias("spellings")
    )
    return grouped.where("documents >= 2")


def upload_spelling_pairs(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Users holding separate uploads of one identifier under different raw spellings."""
    uploads = Export(spark, source_dir).flatten_at(UPLOAD, cutoff)
    pairs = uploads.where(F.col("user_id").isNotNull() & F.col("content_cid").isNotNull())
    grouped = pairs.groupBy("user_id", "content_cid").agg(
        F.countDistinct("source_cid").alias("spellings"), F.count(F.lit(1)).alias("uploads")
    )
    return grouped.where("spellings >= 2")


def rekey_table(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Pins loaded with raw identifiers, re-keyed with the content table's legacy-to-canonical map."""
    export = Export(spark, source_dir)
    mapping = legacy_map(content_raw_snapshot(export, cutoff), "cid")
    return rekey(children_with_raw_cids(export, PIN, cutoff), "content_cid", mapping)


def normalize_content_cids(spark: SparkSession, source_dir: str, *, cutoff=E, out_dir: str | None = None) -> DataFrame:
    """Re-key legacy identifiers of a content table loaded with raw identifiers.

    Returns one row per content row with its ``previous_cid``. The job also
    re-keys ``content_cid`` of pins and uploads with the same map, and writes
    the re-keyed children and the identifiers the re-key makes collide under
    ``out_dir`` (a fresh folder under the checkpoint root by default).
    """
    export = Export(spark, source_dir)
    content = checkpointed(content_raw_snapshot(export, cutoff))
    mapping = checkpointed(legacy_map(content, "cid"))
    rekeyed = rekey(content.withColumn("previous_cid", F.col("cid")), "cid", mapping)
    out = rekeyed.select("previous_cid", "cid", "dag_size", "inserted_at", "updated_at")
    out_dir = out_dir or new_work_dir(spark, "normalize-content-cids")
    for spec in (PIN, UPLOAD):
        rekey(children_with_raw_cids(export, spec, cutoff), "content_cid", mapping).write.parquet(f"{out_dir}/{spec.name}")
    gained = out.where(~F.col("previous_cid").eqNullSafe(F.col("cid"))).select("cid").distinct()
    repeated_values(out, ["cid"]).join(gained, "cid", "left_semi").write.parquet(f"{out_dir}/_collisions")
    return out
