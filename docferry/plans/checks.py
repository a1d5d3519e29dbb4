"""Integrity jobs over the nine loaded tables of an export at a cutoff.

The loaded tables stand in as each collection's flattened snapshot at the
cutoff (nothing refused yet), so these jobs show what a load would refuse and
why.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry import settings
from docferry.operators.integrity import (
    check_domains as domain_rows, check_foreign_key, check_not_null as not_null_counts, check_unique as unique_rows,
    cascade_delete as cascade, domain_violation, flag_missing_parent, flag_repeated, key_text, null_violation, with_rule,
)
from docferry.plans.migrate import Export, checkpointed, parents_first
from docferry.session import new_work_dir
from docferry.sources.documents import distinct_versions, existing_documents, read_export, scan_snapshot
from docferry.spec import ALL_TABLES, BACKUP, UPLOAD, spec_for

E = settings.FULL_LOAD_CUTOFF


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def loaded_tables(spark: SparkSession, source_dir: str, cutoff=E, tables=ALL_TABLES, materialize=None) -> dict[str, DataFrame]:
    """Flattened snapshot of each table at ``cutoff``, optionally materialized once."""
    export = Export(spark, source_dir, materialize=materialize)
    if materialize:
        return parents_first(tables, lambda spec, _: materialize(export.flatten_at(spec, cutoff)))
    return {spec.name: export.flatten_at(spec, cutoff) for spec in tables}


def quarantine_invalid_rows(spark: SparkSession, source_dir: str, *, cutoff=E, out_dir: str | None = None) -> DataFrame:
    """Rows of the nine tables that break a rule: ``table_name, row_key, rule`` (first failing rule).

    Writes each table's valid rows to ``valid/<table>`` and the others, with their rule, to ``rejected/<table>`` in
    ``out_dir``, by default a new folder under the shared work folder.
    """
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    tables = loaded_tables(spark, source_dir, cutoff, materialize=checkpointed)

    def split(spec, _) -> DataFrame:
        ruled = checkpointed(with_rule(tables[spec.name], spec, keep=checkpointed))
        ruled.where("rule is null").drop("rule").write.parquet(f"{out_dir}/valid/{spec.name}")
        rejected = ruled.where("rule is not null")
        rejected.write.parquet(f"{out_dir}/rejected/{spec.name}")
        return rejected.select(F.lit(spec.name).alias("table_name"), key_text(spec.primary_key).alias("row_key"), "rule")

    return _union(list(parents_first(ALL_TABLES, split).values()))


def check_not_null(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Null counts of every required column of the nine tables, zero counts included."""
    tables = loaded_tables(spark, source_dir, cutoff)
    return _union([not_null_counts(spec.name, tables[spec.name], spec) for spec in ALL_TABLES])


def check_unique(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Primary and unique key values held by two or more rows of the nine tables."""
    tables = loaded_tables(spark, source_dir, cutoff)
    return _union([unique_rows(spec.name, tables[spec.name], key) for spec in ALL_TABLES for key in spec.keys])


def check_foreign_keys(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Rows whose non-null reference no parent row holds."""
    tables = loaded_tables(spark, source_dir, cutoff, materialize=checkpointed)
    return _union([
        check_foreign_key(spec.name, tables[spec.name], ref.column, tables[ref.parent], ref.parent_column)
        for spec in ALL_TABLES for ref in spec.references
    ])


def check_domains(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Pin statuses and upload types outside their labels."""
    export = Export(spark, source_dir)
    return _union([domain_rows(spec.name, export.flatten_at(spec, cutoff), spec) for spec in ALL_TABLES if spec.labels])


def cascade_delete(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Backups left after removing the backups of soft-deleted uploads."""
    export = Export(spark, source_dir)
    uploads = export.flatten_at(UPLOAD, cutoff)
    removed = uploads.where(F.col("deleted_at").isNotNull()).select("id")
    return cascade(export.flatten_at(BACKUP, cutoff), "upload_id", removed)


def integrity_report(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Per table: rows, and rows breaking the not-null, label, key and reference rules."""
    tables = loaded_tables(spark, source_dir, cutoff, materialize=checkpointed)
    parts = []
    for spec in ALL_TABLES:
        df = tables[spec.name]
        flags = []
        for i, key in enumerate(spec.keys):
            df = flag_repeated(df, key, f"_dup{i}")
            flags.append(f"_dup{i}")
        dangling = []
        for i, ref in enumerate(spec.references):
            df = flag_missing_parent(df, ref.column, tables[ref.parent], ref.parent_column, f"_dangling{i}")
            dangling.append(f"_dangling{i}")
        any_dup = reduce(lambda a, b: a | b, [F.col(f) for f in flags])
        any_dangling = reduce(lambda a, b: a | b, [F.col(f) for f in dangling]) if dangling else F.lit(False)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(null_violation(spec)).alias("not_null"),
            F.count_if(domain_violation(spec)).alias("domain"),
            F.count_if(any_dup).alias("repeated_key"),
            F.count_if(any_dangling).alias("dangling"),
        ).select(F.lit(spec.name).alias("table_name"), "*"))
    return _union(parts)


# (collection, body field) pairs that hold a reference.
REFERENCE_FIELDS = (
    ("AuthToken", "user"),
    ("Pin", "content"),
    ("Pin", "location"),
    ("Upload", "user"),
    ("Upload", "authToken"),
    ("Upload", "content"),
    ("PinSyncRequest", "pin"),
    ("Backup", "upload"),
)


def dangling_references(spark: SparkSession, source_dir: str, *, cutoff=E) -> DataFrame:
    """Present references whose target collection's snapshot has no document with that id."""
    export = Export(spark, source_dir)
    refs = []
    for collection, field in REFERENCE_FIELDS:
        snap = scan_snapshot(export.docs(spec_for(collection)), cutoff)
        refs.append(snap.where(F.col(f"data_{field}_id").isNotNull()).select(
            F.col("ref_collection").alias("collection"),
            F.col("ref_id").try_cast("long").alias("id"),
            F.lit(field).alias("field"),
            F.col(f"data_{field}_collection").alias("target_collection"),
            F.col(f"data_{field}_id").alias("_target_id"),
        ))
    targets = {spec_for(c).collection for c in ("User", "AuthToken", "Content", "PinLocation", "Pin", "Upload")}
    existing = _union([existing_documents(export.docs(spec_for(c)), cutoff) for c in sorted(targets)]).select(
        F.col("ref_collection").alias("target_collection"), F.col("ref_id").alias("_target_id")
    )
    dangling = _union(refs).join(existing, ["target_collection", "_target_id"], "left_anti")
    return dangling.select("collection", "id", "field", "target_collection", F.col("_target_id").try_cast("long").alias("ref_id"))


# ---- values that don't parse ------------------------------------------------------------------

GREATEST_BIGINT = 9_223_372_036_854_775_807
TIME_COLUMNS = ("data_created", "data_updated", "data_deleted")


def parses_as_bigint(value: Column) -> Column:
    """ASCII digits only, at most the greatest 64-bit integer."""
    digits = F.regexp_extract(value, r"^0*([0-9]+)\z", 1)  # empty without a match
    fits = (F.length(digits) < 19) | ((F.length(digits) == 19) & (digits <= F.lit(str(GREATEST_BIGINT))))
    return (digits != "") & fits


def parses_as_timestamp(value: Column) -> Column:
    """``YYYY-MM-DDThh:mm:ss``, optionally a fraction of up to nine digits, then ``Z``, naming a real date and time."""
    shape = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z")
    return shape & F.try_to_timestamp(F.concat(F.substring(value, 1, 19), F.lit("Z"))).isNotNull()


PARSERS = {"bigint": parses_as_bigint, "timestamp": parses_as_timestamp}


def typed_columns(docs: DataFrame) -> list[tuple[str, str]]:
    """Text columns of an export that stand for another type, and that type."""
    ids = [(c, "bigint") for c in docs.columns if c == "ref_id" or c.endswith("_id")]
    return ids + [(c, "timestamp") for c in TIME_COLUMNS if c in docs.columns]


def checked_values(docs: DataFrame) -> DataFrame:
    """Every value that must parse: ``ref_id, ts, column_name, value, parsed``. Each version counts once."""
    values = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), PARSERS[kind](F.col(name)).alias("parsed"))
        for name, kind in typed_columns(docs)
    ])
    return distinct_versions(docs).select("ref_id", "ts", F.inline(values))


def unparsed_values(spark: SparkSession, source_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """How many ids, references and times of each document table don't parse, per column, zero counts included.

    A load turns such values into nulls, which the not-null rule may refuse without showing why. Each is written unchanged,
    with its document, version and column, to ``out_dir``, by default a new folder under the shared work folder.
    """
    out_dir = out_dir or new_work_dir(spark, "unparsed-values")
    counts = []
    for spec in ALL_TABLES:
        docs = read_export(spark, source_dir, spec)
        values = checked_values(docs).select(F.lit(spec.export).alias("table_name"), "*")
        values.where("value is not null and not parsed").drop("parsed").write.parquet(f"{out_dir}/{spec.export}")
        columns = spark.createDataFrame(typed_columns(docs), "column_name string, type string")
        found = values.groupBy("column_name").agg(
            F.count("value").alias("present"), F.count_if(F.col("value").isNotNull() & ~F.col("parsed")).alias("unparsed")
        )
        counts.append(columns.join(found, "column_name", "left").select(
            F.lit(spec.export).alias("table_name"), "column_name", "type",
            F.coalesce("present", F.lit(0)).cast("long").alias("present"), F.coalesce("unparsed", F.lit(0)).cast("long").alias("unparsed"),
        ))
    return _union(counts)
