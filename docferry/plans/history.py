"""Every state that a document was in, kept with its period of validity.

Migrated tables hold the latest state only. The history keeps the earlier ones after the source is gone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry.functions.times import ts_lit
from docferry.session import new_work_dir
from docferry.sources.documents import distinct_versions, read_export
from docferry.spec import ALL_TABLES, spec_for


def document_states(docs: DataFrame) -> DataFrame:
    """The states of all documents of a collection, with the ``data_`` columns of the version that began each.

    Neighbouring versions that differ only in ``data_updated`` are one state. Adds ``document``, ``valid_from``,
    ``valid_to`` (null for the last state), ``versions`` and ``changed``, the columns that differ from the state before.
    """
    body = [c for c in docs.columns if c.startswith("data_")]
    compared = [c for c in body if c != "data_updated"]
    of_document = Window.partitionBy("ref_id")
    in_order = of_document.orderBy("ts")
    versions = distinct_versions(docs).withColumns({
        "before": F.lag(F.struct(*compared)).over(in_order), "number": F.row_number().over(in_order),
        "total": F.count("*").over(of_document),
    })
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared])
    first = F.col("number") == 1
    states = versions.withColumn("changed", F.when(first, F.lit("")).otherwise(changed)).where(first | (F.col("changed") != ""))
    following = F.coalesce(F.lead("number").over(in_order), F.col("total") + 1)
    return states.select(
        F.col("ref_id").try_cast("long").alias("document"), F.col("ts").alias("valid_from"), F.lead("ts").over(in_order).alias("valid_to"),
        (following - F.col("number")).alias("versions"), "changed", *body,
    )


def keep_version_history(spark: SparkSession, source_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Write the states of all nine collections to ``out_dir``, by default a new folder, and list them without their data."""
    out_dir = out_dir or new_work_dir(spark, "history")
    parts = []
    for spec in ALL_TABLES:
        document_states(read_export(spark, source_dir, spec)).write.mode("errorifexists").parquet(f"{out_dir}/{spec.export}")
        parts.append(spark.read.parquet(f"{out_dir}/{spec.export}").select(
            F.lit(spec.collection).alias("collection"), "document", "valid_from", "valid_to", "versions", "changed"
        ))
    return reduce(DataFrame.unionByName, parts)


def collection_as_of(spark: SparkSession, history_dir: str, collection: str, at) -> DataFrame:
    """The documents of a collection in the state that was valid at a time."""
    states = spark.read.parquet(f"{history_dir}/{spec_for(collection).export}")
    return states.where((F.col("valid_from") <= ts_lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts_lit(at))))
