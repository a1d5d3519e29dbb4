"""Job-level properties on the odd data set (nulls, repeated rows, repeated keys)."""

import pandas as pd
from pyspark.sql import functions as F

from docferry.functions.cid import canonical_cid
from docferry.operators.integrity import repeated_values
from docferry.plans import identifiers, jobs, reports, retrofit, tables
from docferry.streaming.counters import update_metrics_stream
from docferry.streaming.sync_requests import sync_requests_stream
from tests.compare import data_dir


def test_incremental_report_is_consistent_with_merges(spark):
    src = data_dir("odd")
    report = {r.table_name: r for r in jobs.migrate_incremental(spark, src).collect()}
    for table in ("user", "upload", "backup"):
        delta = tables.merged_window(spark, src, table)[table].delta
        assert report[table].delta_rows == delta.count()
    assert report["upload"].final_rows == tables.merge_uploads(spark, src).count()
    assert report["backup"].final_rows == tables.merge_backups(spark, src).count()
    assert report["user"].kept == 0 and report["backup"].applied == 0


def test_merged_uploads_are_unique_on_natural_key_and_id(spark):
    merged = tables.merge_uploads(spark, data_dir("odd"))
    assert repeated_values(merged, ["user_id", "source_cid"]).count() == 0
    assert repeated_values(merged, ["id"]).count() == 0


def test_retrofit_leaves_no_violations(spark):
    src = data_dir("odd")
    rebuilt = retrofit.retrofit_constraints(spark, src)
    assert repeated_values(rebuilt, ["user_id", "source_cid"]).count() == 0
    backups = retrofit.retrofit_backups(spark, src)
    assert repeated_values(backups, ["url"]).count() == 0
    assert backups.join(rebuilt.select(F.col("id").alias("upload_id")), "upload_id", "left_anti").count() == 0


def test_canonical_map_matches_python(spark):
    rows = identifiers.canonicalize_cids(spark, data_dir("odd")).collect()
    assert rows and all(r.cid == canonical_cid(r.source_cid) for r in rows)
    assert len({r.source_cid for r in rows}) == len(rows)


def test_approx_distinct_within_two_percent(spark):
    src = data_dir("sf0.01")
    exact = identifiers.canonicalize_cids(spark, src).select("cid").distinct().count()
    estimate = identifiers.approx_distinct_content(spark, src).first().distinct_cids
    assert abs(estimate - exact) <= 0.02 * exact


def test_sync_request_stream_restarts_without_duplicates(spark, tmp_path):
    src = data_dir("odd")
    first = sync_requests_stream(spark, src, work_dir=str(tmp_path))
    rows = sorted(map(tuple, first.collect()))
    again = sorted(map(tuple, sync_requests_stream(spark, src, work_dir=str(tmp_path)).collect()))
    assert rows == again and len({r[0] for r in rows}) == len(rows)


def test_counter_stream_matches_brute_force(spark, tmp_path):
    src = data_dir("odd")
    got = {r.key: r.value for r in update_metrics_stream(spark, src, work_dir=str(tmp_path)).collect()}
    stored = {r.key: (r.value, pd.Timestamp(r.updated)) for r in reports.read_metrics(spark, src).collect()}
    names = {"users_total_v2": "user_docs", "uploads_total_v2": "upload_docs", "content_total": "content_docs", "pins_total_v2": "pin_docs"}
    for key, table in names.items():
        docs = pd.read_parquet(f"{src}/{table}.parquet", columns=["ref_id", "data_created"])
        created = pd.to_datetime(docs["data_created"], utc=True, errors="coerce", format="ISO8601").dt.tz_localize(None)
        earliest = created.groupby(docs["ref_id"]).min().dropna()
        value, mark = stored[key]
        assert got[key] == value + int((earliest >= mark).sum()), key
