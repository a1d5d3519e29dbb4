"""Content identifier operators: canonical maps, legacy keys, re-keying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.cid import canonical_cid_column


def canonical_map(values: DataFrame, column: str) -> DataFrame:
    """``(source_cid, cid)`` for each distinct non-null value of ``column``.

    Values are deduplicated before the UDF runs, so each spelling converts once.
    """
    distinct = values.select(F.col(column).alias("source_cid")).where(F.col("source_cid").isNotNull()).distinct()
    return distinct.select("source_cid", canonical_cid_column("source_cid").alias("cid"))


def legacy_keys(df: DataFrame, column: str = "cid") -> DataFrame:
    """Distinct non-null keys in the legacy version 0 form (case-sensitive ``Qm`` prefix, no trimming)."""
    return df.where(F.col(column).startswith("Qm")).select(F.col(column).alias("cid")).distinct()


def legacy_map(df: DataFrame, column: str = "cid") -> DataFrame:
    """``(old, new)``: each legacy key and its canonical form."""
    keys = legacy_keys(df, column)
    return keys.select(F.col("cid").alias("old"), canonical_cid_column("cid").alias("new"))


def rekey(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` found in ``mapping(old, new)``; other values, null included, stay.

    Idempotent when mapped values are canonical (they never start with ``Qm``).
    """
    m = mapping.select(F.col("old").alias(column), F.col("new").alias("_rekeyed"))
    joined = df.join(m, column, "left")
    return joined.select(*[F.coalesce(F.col("_rekeyed"), F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns])
