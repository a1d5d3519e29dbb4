"""Streaming source counters.

The four counted collections are read as one stream. For every document of a
batch, Spark's own aggregates give its earliest creation time and its latest
change; these are written to ``documents/batch_id=<n>``, which a replayed batch
overwrites. Both are a minimum and a maximum, so a document's parts from several
batches combine to the same values in whatever order and grouping they came,
and a document is counted once however often it arrives: when its earliest
creation lies at or after its counter's watermark.

Before a run takes new files, it combines the parts of earlier runs to one row
per document, so what it reads doesn't grow with the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.times import iso_timestamp
from docferry.operators.reconcile import counter_keys, read_metrics
from docferry.session import new_work_dir
from docferry.sources.store import path_exists
from docferry.sources.tables import read_counters
from docferry.spec import spec_for
from docferry.streaming.sources import read_changes_stream

DOCUMENTS = "collection string, ref_id string, created timestamp, changed timestamp"
# Parts of more batches than this are combined.
BATCHES_KEPT = 16


def combined(parts: DataFrame) -> DataFrame:
    """One row per document: its earliest creation and its latest change."""
    return parts.groupBy("collection", "ref_id").agg(F.min("created").alias("created"), F.max("changed").alias("changed"))


class DocumentParts:
    """Parts of documents by batch. A combined set covers all batches up to the one in its name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def folders(self) -> tuple[list[str], int]:
        """The folders that hold every part once, and the last batch that is combined (-1 before the first)."""
        if not path_exists(self.spark, self.root):
            return [], -1
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        names = [f.getPath().getName() for f in path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
        # A set without its marker was being written when a run stopped.
        upto = max((int(n.split("=")[1]) for n in names if n.startswith("upto=") and path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")), default=-1)
        batches = [n for n in names if n.startswith("batch_id=") and int(n.split("=")[1]) > upto]
        return [f"{self.root}/{n}" for n in ([f"upto={upto}"] if upto >= 0 else []) + batches], upto

    def read(self) -> DataFrame:
        folders, _ = self.folders()
        return combined(self.spark.read.schema(DOCUMENTS).parquet(*folders) if folders else self.spark.createDataFrame([], DOCUMENTS))

    def save(self, batch: DataFrame, batch_id: int) -> None:
        combined(batch).write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def compact(self, last_committed: int) -> None:
        """Combine all parts up to a batch that won't be replayed."""
        folders, upto = self.folders()
        ready = [f for f in folders if "upto=" in f or int(f.rsplit("=", 1)[1]) <= last_committed]
        if len(ready) > BATCHES_KEPT and last_committed > upto:
            parts = self.spark.read.schema(DOCUMENTS).parquet(*ready)
            combined(parts).write.mode("overwrite").parquet(f"{self.root}/upto={last_committed}")


def update_metrics_stream(spark: SparkSession, source_dir: str, *, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the counter stream over the arrived files; return ``key, value, updated`` per counter.

    ``updated`` is the latest change of the counted documents, or the stored watermark if there are none.
    """
    work_dir = work_dir or new_work_dir(spark, "metrics-stream")
    metrics = read_metrics(read_counters(spark, source_dir), counter_keys(spark))
    collections = [row["collection"] for row in metrics.select("collection").collect()]  # four
    changes = reduce(DataFrame.unionByName, [
        read_changes_stream(spark, source_dir, spec_for(collection), max_files_per_trigger).select(
            F.lit(collection).alias("collection"), "ref_id", iso_timestamp("data_created").alias("created"), F.col("ts").alias("changed")
        )
        for collection in collections
    ])
    parts = DocumentParts(spark, f"{work_dir}/documents")
    query = (
        changes.writeStream.foreachBatch(parts.save)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.lastProgress:
        parts.compact(query.lastProgress["batchId"] - 1)  # the last batch might still be replayed
    counted = parts.read().join(F.broadcast(metrics.select("collection", F.col("updated").alias("mark"))), "collection").where("created >= mark")
    totals = counted.groupBy("collection").agg(F.count("*").alias("added"), F.max("changed").alias("last"))
    return metrics.join(totals, "collection", "left").select(
        "key", (F.col("value") + F.coalesce("added", F.lit(0))).alias("value"), F.coalesce("last", "updated").alias("updated")
    )
