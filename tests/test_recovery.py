"""Stopped runs can be repeated, replayed stream batches change nothing, and archives notice every change."""

import os
import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from docferry.plans import checks, jobs
from docferry.plans.reports import latest_run
from docferry.sources.archive import row_digest
from docferry.sources.store import RunStore
from docferry.sources.tables import read_ledger
from docferry.spec import MAIN_TABLES, UPLOAD, USER
from docferry.streaming import counters
from docferry.streaming.catch_up import BucketedTables, catch_up_stream
from tests.compare import data_dir


class Stopped(Exception):
    pass


def rows_of(store_root, spark):
    store = RunStore(spark, store_root)
    return {spec.name: sorted(map(repr, store.current(spec).collect())) for spec in MAIN_TABLES}


@pytest.mark.parametrize("job", [jobs.migrate_full, jobs.catch_up])
def test_run_stopped_before_its_ledger_row_can_be_repeated(spark, tmp_path, monkeypatch, job):
    src, calm, stopped = data_dir("odd"), str(tmp_path / "calm"), str(tmp_path / "stopped")
    job(spark, src, store_root=calm)
    with monkeypatch.context() as patch:
        def stop(*_):
            raise Stopped

        patch.setattr(RunStore, "append_ledger", stop)
        with pytest.raises(Stopped):
            job(spark, src, store_root=stopped)
    assert RunStore(spark, stopped).current("user") is None
    job(spark, src, store_root=stopped)
    assert rows_of(stopped, spark) == rows_of(calm, spark)


def test_stopped_load_stays_hidden_when_another_layer_takes_its_number(spark, tmp_path, monkeypatch):
    src, root = data_dir("odd"), str(tmp_path)
    with monkeypatch.context() as patch:
        def stop(*_, **__):
            raise Stopped

        patch.setattr(RunStore, "append_ledger", stop)
        with pytest.raises(Stopped):
            jobs.migrate_full(spark, src, store_root=root)
    jobs.migrate_full_pin_requests(spark, src, store_root=root)
    store = RunStore(spark, root)
    assert store.current("user") is None and store.current("pin_request").count() > 0


def test_catch_up_starts_where_the_main_tables_stopped(spark, tmp_path):
    """The request tables were loaded later, from a later export."""
    src, root = data_dir("odd"), str(tmp_path)
    september, november = datetime(2021, 9, 1, tzinfo=timezone.utc), datetime(2021, 11, 1, tzinfo=timezone.utc)
    jobs.migrate_full(spark, src, cutoff=september, store_root=root)
    jobs.migrate_full_pin_requests(spark, src, cutoff=november, store_root=root)
    row = jobs.catch_up(spark, src, store_root=root).first()
    assert row["dump_started_at"] == september.replace(tzinfo=None) and row["id"] == 3
    alone = str(tmp_path / "alone")
    jobs.migrate_full(spark, src, cutoff=september, store_root=alone)
    jobs.catch_up(spark, src, store_root=alone)
    assert rows_of(root, spark) == rows_of(alone, spark)


def test_digest_notices_a_microsecond(spark):
    at = datetime(2021, 4, 6, 15, 42, 18, 257123)
    digests = {
        row_digest(spark.createDataFrame([(1, value)], "id int, at timestamp")).first()["digest"]
        for value in (at, at.replace(microsecond=257124), None)
    }
    assert len(digests) == 3


def test_stream_finds_content_in_later_files_and_survives_a_replay(spark, tmp_path):
    src, split = data_dir("odd"), tmp_path / "split"
    split.mkdir()
    for name in os.listdir(src):
        if name != "content_docs.parquet":
            os.symlink(f"{src}/{name}", split / name)
    content = spark.read.parquet(f"{src}/content_docs.parquet")
    start = latest_run(read_ledger(spark, src)).first()["dump_ended_at"]
    early = F.col("ts") < F.lit(start)
    for part, name in ((early, "content_docs"), (~early, "content_docs_later")):
        content.where(part).coalesce(1).write.parquet(str(tmp_path / name))
        file = next(f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))
        shutil.copy(tmp_path / name / file, split / f"{name}.parquet")
    whole = sorted(map(tuple, catch_up_stream(spark, src).select("table_name", "rows").collect()))
    work = str(tmp_path / "work")
    assert sorted(map(tuple, catch_up_stream(spark, str(split), work_dir=work).select("table_name", "rows").collect())) == whole
    # Without its commit, the last batch of each stream counts as unfinished and is replayed.
    for table in ("upload", "content"):
        commits = f"{work}/checkpoints/{table}/commits"
        for name in os.listdir(commits):
            if name.strip(".").startswith("0"):
                os.remove(f"{commits}/{name}")
    assert sorted(map(tuple, catch_up_stream(spark, str(split), work_dir=work).select("table_name", "rows").collect())) == whole


@pytest.mark.parametrize("stop_at", [0, 6])
def test_stream_restarts_after_a_stop_in_its_first_load(spark, tmp_path, monkeypatch, stop_at):
    src, work = data_dir("odd"), str(tmp_path)
    write = BucketedTables.write

    def stop(self, spec, *rest):
        if spec is MAIN_TABLES[stop_at]:
            raise Stopped
        return write(self, spec, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(BucketedTables, "write", stop)
        with pytest.raises(Stopped):
            catch_up_stream(spark, src, work_dir=work)
    counts = {r.table_name: r.rows for r in catch_up_stream(spark, src, work_dir=work).collect()}
    assert all(counts[spec.name] > 0 for spec in MAIN_TABLES)


def linked_exports(src, folder):
    folder.mkdir()
    for name in os.listdir(src):
        os.symlink(f"{src}/{name}", folder / name)
    return str(folder)


def add_file(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}-{name}")
    file = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    shutil.copy(f"{folder}-{name}/{file}", f"{folder}/{name}.parquet")


def test_one_changed_row_rewrites_one_bucket(spark, tmp_path):
    src, work = linked_exports(data_dir("odd"), tmp_path / "src"), str(tmp_path / "work")
    catch_up_stream(spark, src, work_dir=work, buckets=8)
    store = BucketedTables(spark, work)
    entries, names = store.log().count(), {r.id: r.name for r in store.current(USER).collect()}
    changed = max(names)  # later documents carry no change after this one
    user = spark.read.parquet(f"{data_dir('odd')}/user_docs.parquet").where(F.col("ref_id") == str(changed)).orderBy(F.desc("ts")).limit(1)
    add_file(user.withColumn("data_name", F.lit("made up")).withColumn("ts", F.col("ts") + F.expr("interval 90 days")), src, "user_docs_later")
    catch_up_stream(spark, src, work_dir=work)
    assert store.log().count() == entries + 1
    assert {r.id: r.name for r in store.current(USER).collect()} == names | {changed: "made up"}


def test_streamed_tables_equal_the_batch_run(spark, tmp_path):
    src = data_dir("odd")
    jobs.catch_up(spark, src, store_root=str(tmp_path / "store"))
    catch_up_stream(spark, src, work_dir=str(tmp_path / "stream"))
    store, stream = RunStore(spark, str(tmp_path / "store")), BucketedTables(spark, str(tmp_path / "stream"))
    for spec in MAIN_TABLES:
        names = [c for c in spec.column_names if c != "updated_at"]  # its default is the end of the run
        batch, streamed = (sorted(map(repr, s.current(spec).select(*names).collect())) for s in (store, stream))
        assert batch == streamed, spec.name


def test_counters_do_not_depend_on_batches(spark, tmp_path, monkeypatch):
    src = data_dir("odd")
    whole = sorted(map(tuple, counters.update_metrics_stream(spark, src).collect()))
    split = tmp_path / "split"
    linked_exports(src, split)
    os.remove(split / "upload_docs.parquet")
    uploads = spark.read.parquet(f"{src}/upload_docs.parquet")
    for part, name in enumerate(["upload_docs", "upload_docs_2", "upload_docs_3"]):
        add_file(uploads.where(F.pmod(F.xxhash64("ref_id", "ts"), F.lit(3)) == part), str(split), name)
    monkeypatch.setattr(counters, "BATCHES_KEPT", 2)
    for _ in range(2):  # the second run finds nothing new
        found = counters.update_metrics_stream(spark, str(split), work_dir=str(tmp_path / "work"), max_files_per_trigger=1)
        assert sorted(map(tuple, found.collect())) == whole
    assert counters.DocumentParts(spark, str(tmp_path / "work/documents")).folders()[1] >= 0


def test_values_that_do_not_parse(spark):
    """Made-up values, right and wrong ones."""
    times = {"2021-05-01T10:00:00Z": True, "2021-05-01T10:00:00.123456789Z": True, "2021-02-30T10:00:00Z": False, "": False,
             "2021-05-01T10:00:00": False, " 2021-05-01T10:00:00Z": False, "2021-05-01T10:00:00Z\n": False, "2021-05-01": False}
    ids = {"0": True, "9223372036854775807": True, "9223372036854775808": False, "007": True, "-1": False, "+1": False,
           "1.0": False, "": False, " 1": False, "1\n": False, "\u0661": False}
    for values, parses in ((times, checks.parses_as_timestamp), (ids, checks.parses_as_bigint)):
        rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", parses(F.col("v")).alias("ok")).collect()
        assert {r.v: r.ok for r in rows} == values
