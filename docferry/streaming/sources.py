"""Streaming reads of collection change files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.sources.documents import read_export
from docferry.spec import TableSpec


def change_files(source_dir: str, spec: TableSpec) -> str:
    """Glob of a collection's change files: the export and any later ``<export>*.parquet`` file."""
    return f"{source_dir.rstrip('/')}/{spec.export}*.parquet"


def read_changes_stream(spark: SparkSession, source_dir: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the collection's versions; the schema is taken from the export, never inferred per file."""
    schema = read_export(spark, source_dir, spec).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(change_files(source_dir, spec))
