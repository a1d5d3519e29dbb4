"""Continuous catch-up: change files of the main collections merged as they arrive.

Each collection is a file stream processed with ``foreachBatch``; the streams
run in load order (parents first) with ``availableNow``, so a child batch is
checked against parents that already hold the same arrivals. A batch is
merged exactly as an incremental run merges a window (latest version per
document in the batch, the table's conflict policy, parent checks, the upload
dedupe map for backups).

Tables are split into buckets by the key that merges match on. A batch reads
and rewrites only the buckets that its rows fall into, each into a folder of
its own, and then appends them to the version log in one step; readers take
the last logged version of every bucket. A batch that is replayed after a stop
starts from the versions before it again, so restarts neither lose nor
duplicate rows. Rows are kept with the rule that refuses them, per table and batch.

The stream starts after the window end of the ledger's latest run: earlier
versions are covered by the tables that run produced, which stand in as a
full load at that time. All tables of that load are logged at once, so a stop
before that leaves no log, and the next start loads them again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.times import from_micros, ts_lit
from docferry.operators.flatten import DOCUMENT
from docferry.plans.migrate import (
    DEDUPE_MAP, Export, checkpointed, load_tables, merge_table, upload_dedupe_map, with_earlier_discards,
)
from docferry.plans.reports import latest_run
from docferry.session import new_work_dir
from docferry.sources.documents import scan_snapshot
from docferry.sources.store import COMPRESSION, path_exists
from docferry.sources.tables import read_ledger
from docferry.spec import BACKUP, CONTENT, MAIN_TABLES, UPLOAD, TableSpec, spec_for
from docferry.streaming.sources import change_files, read_changes_stream

LOG_SCHEMA = "table_name string, version bigint, bucket int, buckets int, path string, logged_at timestamp"
# Tables of billions of rows want more.
BUCKETS = 16
# Version of the tables that the first load writes.
FIRST = -1


class BucketedTables:
    """Tables under ``root/tables`` in buckets, each with versions, and an append-only log of these."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = self.log().first()["buckets"] if self.started else buckets

    @property
    def log_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def started(self) -> bool:
        return path_exists(self.spark, self.log_path)

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def bucket(self, spec: TableSpec) -> Column:
        """The bucket of a row: rows with an equal merge key share it."""
        return F.pmod(F.xxhash64(*spec.merge.key), F.lit(self.buckets)).cast("int")

    def write(self, spec: TableSpec, version: int, rows: DataFrame, touched: list[int]) -> list[tuple]:
        """Write a new version of the ``touched`` buckets, which ``rows`` fill, and return their log entries."""
        path = f"{self.root}/tables/{spec.name}/v{version}-{uuid.uuid4().hex[:12]}"
        bucketed = rows.select(*spec.column_names, DOCUMENT, self.bucket(spec).alias("bucket"))
        # Spark splits a bucket over several tasks when it is large.
        bucketed.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").mode("errorifexists").parquet(
            path, compression=COMPRESSION
        )
        now = datetime.now(timezone.utc)
        folders = {bucket: f"{path}/bucket={bucket}" for bucket in touched}
        return [
            (spec.name, int(version), bucket, self.buckets, folder, now)
            for bucket, folder in folders.items() if path_exists(self.spark, folder)
        ]

    def publish(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def tracked(self, spec: TableSpec, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """A table with the document of each row: all buckets or ``only`` some, as batches ``before`` one left them."""
        log = self.log().where(F.col("table_name") == spec.name)
        if before is not None:
            log = log.where(F.col("version") < before)
        if only is not None:
            log = log.where(F.col("bucket").isin(only))
        latest = log.groupBy("bucket").agg(F.max_by("path", F.struct("version", "logged_at")).alias("path"))
        paths = [row["path"] for row in latest.collect()]  # one per bucket
        schema = spec.schema.add(DOCUMENT, "long")
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def current(self, spec: TableSpec) -> DataFrame:
        return self.tracked(spec).select(*spec.column_names)


def first_load(store: BucketedTables, source_dir: str, start: datetime | None) -> None:
    """Load the main tables as of ``start`` (empty without one) and log them all in one step."""
    spark, entries, every = store.spark, [], list(range(store.buckets))
    if start is None:
        rows = {s.name: spark.createDataFrame([], s.schema.add(DOCUMENT, "long")) for s in MAIN_TABLES}
    else:
        loaded = load_tables(Export(spark, source_dir, materialize=checkpointed), MAIN_TABLES, start)
        rows = {name: table.rows for name, table in loaded.items()}
    for spec in MAIN_TABLES:
        entries += store.write(spec, FIRST, rows[spec.name], every)
    # Without any rows there is still an entry, of no bucket, so that the log shows the load.
    store.publish(entries or [("", FIRST, None, store.buckets, None, datetime.now(timezone.utc))])


def catch_up_stream(spark: SparkSession, source_dir: str, *, work_dir: str | None = None,
                    max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Apply all arrived change files of the main collections; return per table its latest version and rows."""
    work_dir = work_dir or new_work_dir(spark, "catch-up-stream")
    store = BucketedTables(spark, work_dir, buckets)
    last = latest_run(read_ledger(spark, source_dir)).select(F.unix_micros("dump_ended_at").alias("us")).first()
    start = from_micros(last["us"]) if last else None
    if not store.started:
        first_load(store, source_dir, start)
    maps_path = f"{work_dir}/{DEDUPE_MAP}"

    def batch_handler(spec: TableSpec):
        def apply(batch: DataFrame, batch_id: int) -> None:
            session, attempt = batch.sparkSession, f"{batch_id}-{uuid.uuid4().hex[:12]}"

            def keep(df: DataFrame, name: str) -> DataFrame:
                if name == spec.name:
                    return df
                df.write.parquet(f"{work_dir}/{name}/{attempt}")
                return session.read.schema(df.schema).parquet(f"{work_dir}/{name}/{attempt}")

            rows = batch if start is None else batch.where(F.col("ts") >= ts_lit(start))
            top = rows.agg(F.unix_micros(F.max("ts")).alias("us")).first()["us"]
            if top is None:
                return
            end = from_micros(top) + timedelta(microseconds=1)
            arrived = session.read.parquet(change_files(source_dir, CONTENT))
            export = Export(session, source_dir, overrides={CONTENT.name: arrived, spec.name: rows})
            staged = keep(export.flatten_documents(spec, scan_snapshot(rows, end), end, end, track=True), f"staged/{spec.name}")
            touched = [r["bucket"] for r in staged.select(store.bucket(spec).alias("bucket")).distinct().collect()]
            target = store.tracked(spec, batch_id, touched)
            parents = {ref.parent: store.current(spec_for(ref.parent)) for ref in spec.references if ref.enforced}
            discards = None
            if spec.name == UPLOAD.name:
                found = upload_dedupe_map(staged, target).withColumn("run_id", F.lit(batch_id).cast("long"))
                keep(found, DEDUPE_MAP)
            if spec.name == BACKUP.name and path_exists(session, maps_path):
                discards = with_earlier_discards(None, session.read.parquet(f"{maps_path}/*"), parents[UPLOAD.name])
            merged = merge_table(spec, target, staged, parents, keep, discards, store.tracked(spec, batch_id))
            entries = store.write(spec, batch_id, merged.with_actions, touched)
            if entries:
                store.publish(entries)

        return apply

    for spec in MAIN_TABLES:
        query = (
            read_changes_stream(spark, source_dir, spec, max_files_per_trigger)
            .writeStream.foreachBatch(batch_handler(spec))
            .option("checkpointLocation", f"{work_dir}/checkpoints/{spec.name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    counts = None
    for spec in MAIN_TABLES:
        part = store.current(spec).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(spec.name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    versions = store.log().groupBy("table_name").agg(F.max("version").alias("version"))
    return counts.join(versions, "table_name", "left")
