"""Insert-only streaming of pin sync requests.

Each micro-batch takes, per document, its earliest version at or after the
start; that version decides the document once and for all: it is inserted
when its ``pin_id`` and ``inserted_at`` are present, otherwise the id is
recorded as refused. Later versions and repeats of a decided id change
nothing. Decisions are written to ``decisions/batch_id=<n>`` and the batch's
own folder is excluded when checking earlier decisions, so a replayed batch
rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry import settings
from docferry.functions.times import ts_lit
from docferry.operators.flatten import flatten
from docferry.plans.migrate import Export, load_tables
from docferry.session import new_work_dir
from docferry.sources.store import path_exists
from docferry.spec import PIN_SYNC_REQUEST
from docferry.streaming.sources import read_changes_stream

COLUMNS = PIN_SYNC_REQUEST.column_names


def earliest_per_key(df: DataFrame) -> DataFrame:
    window = Window.partitionBy("ref_id").orderBy(F.col("ts").asc())
    return df.withColumn("_first", F.row_number().over(window)).where("_first = 1").drop("_first")


def sync_requests_stream(spark: SparkSession, source_dir: str, *, start=settings.FULL_LOAD_CUTOFF,
                         work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until the arrived files are processed; return the stored table.

    The stored table starts as the request layer's full load at ``start``
    (written once; a rerun with the same ``work_dir`` resumes from its checkpoint).
    """
    work_dir = work_dir or new_work_dir(spark, "sync-requests-stream")
    decisions = f"{work_dir}/decisions"
    if not path_exists(spark, f"{decisions}/batch_id=-1"):
        base = load_tables(Export(spark, source_dir), [PIN_SYNC_REQUEST], start)[PIN_SYNC_REQUEST.name].rows
        base.withColumn("accepted", F.lit(True)).write.mode("overwrite").parquet(f"{decisions}/batch_id=-1")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first = earliest_per_key(batch.where(F.col("ts") >= ts_lit(start)))
        rows = flatten(PIN_SYNC_REQUEST, first, start)
        decided = session.read.parquet(decisions).where(F.col("batch_id") != batch_id).select("id")
        fresh = rows.join(decided, "id", "left_anti")
        accepted = F.col("id").isNotNull() & F.col("pin_id").isNotNull() & F.col("inserted_at").isNotNull()
        fresh.withColumn("accepted", accepted).write.mode("overwrite").parquet(f"{decisions}/batch_id={batch_id}")

    query = (
        read_changes_stream(spark, source_dir, PIN_SYNC_REQUEST, max_files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(decisions).where("accepted").select(*COLUMNS)
