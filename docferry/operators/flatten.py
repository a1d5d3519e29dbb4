"""Flatten document versions into typed table rows.

The table's specification declares for every column its source, how its text
is read and what stands in for a missing value; ``flatten`` turns these
declarations into one projection.

Pins and uploads reference a Content document; their identifier is looked up
in the Content snapshot at the same cutoff (the whole collection, not only the
change window). The canonical form is computed once per content document on
the lookup side, before the join, so the UDF runs once per content document
rather than once per referencing row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.cid import canonical_cid_column
from docferry.functions.times import iso_timestamp, ts_lit
from docferry.spec import RUN_TIME, Field, TableSpec


def content_lookup(content_snapshot: DataFrame) -> DataFrame:
    """``(content ref id, raw cid, canonical cid)`` for every content document of a snapshot."""
    return content_snapshot.select(
        F.col("ref_id").try_cast("long").alias("_content_ref"),
        F.col("data_cid").alias("_source_cid"),
        canonical_cid_column("data_cid").alias("_content_cid"),
        F.lit(True).alias("_content_found"),
    )


def with_content(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the referenced content's raw and canonical identifier (left join, nothing dropped).

    Absent or dangling references get nulls. The lookup has one row per
    content document, so the join never multiplies rows.
    """
    keyed = docs.withColumn("_content_ref", F.col("data_content_id").try_cast("long"))
    return keyed.join(lookup, "_content_ref", "left")


READERS = {
    "value": F.col,
    "time": iso_timestamp,
    "number": lambda source: F.col(source).try_cast("long"),
    "identifier": canonical_cid_column,
}


def column_of(field: Field, run_ts) -> Column:
    """The expression that a field's declaration stands for."""
    value = READERS[field.read](field.source).cast(field.kind)
    if field.absent is not None:
        value = F.coalesce(value, ts_lit(run_ts) if field.absent is RUN_TIME else F.lit(field.absent).cast(field.kind))
    return value.alias(field.name)


def typed(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """Versions with times and document ids read from their text, which :func:`flatten` takes as well.

    They are less than half as long as the text, so ranking versions and looking up content shuffles less.
    """
    read = {f.source: READERS[f.read](f.source) for f in spec.fields if f.read in ("time", "number") and f.source != "ref_id"}
    return docs.withColumns(read) if read else docs


# Column that names the document a row was inserted from. Loads and merges carry it beside a table's own columns.
DOCUMENT = "document"


def flatten(spec: TableSpec, docs: DataFrame, run_ts, lookup: DataFrame | None = None, track: bool = False) -> DataFrame:
    """Project document versions onto the table's ordered, typed columns.

    ``docs`` is usually a snapshot or change scan (one version per document).
    ``lookup`` (from :func:`content_lookup`) is required for tables that
    resolve a content reference. ``track`` adds the column ``document``.
    Nothing is checked or dropped here.
    """
    if spec.resolves_content:
        if lookup is None:
            raise ValueError(f"{spec.name} needs a content lookup")
        docs = with_content(docs, lookup)
    document = [F.col("ref_id").try_cast("long").alias(DOCUMENT)] if track else []
    return docs.select(*[column_of(field, run_ts) for field in spec.fields], *document)


def audit_columns(docs: DataFrame, run_ts) -> DataFrame:
    """Typed audit columns of each version: created, updated (default ``run_ts``) and deleted."""
    return docs.select(
        F.col("ref_id").try_cast("long").alias("id"),
        F.col("ts"),
        iso_timestamp("data_created").alias("inserted_at"),
        F.coalesce(iso_timestamp("data_updated"), ts_lit(run_ts)).alias("updated_at"),
        iso_timestamp("data_deleted").alias("deleted_at"),
    )


def reference_keys(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per version and reference field: the referenced id as bigint, and whether it is required."""
    parts = [
        docs.select(
            F.col("ref_collection").alias("collection"),
            F.col("ref_id").try_cast("long").alias("id"),
            F.col("ts"),
            F.lit(ref.field).alias("field"),
            F.col(f"data_{ref.field}_id").try_cast("long").alias("ref_id"),
            F.lit(ref.required).alias("required"),
        )
        for ref in spec.references
        if ref.field
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
