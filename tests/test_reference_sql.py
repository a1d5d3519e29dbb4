"""Each job with reference SQL returns exactly the rows the SQL computes, on clean and on odd data."""

import importlib

import pytest

from docferry.plans.sql import available, reference_sql
from tests.compare import data_dir, multiset, run_sql, spark_rows

JOBS = {
    "scan_snapshot": "docferry.plans.tables:scan_snapshot_job",
    "scan_changes": "docferry.plans.tables:scan_changes_job",
    "scan_full_refresh": "docferry.plans.tables:scan_full_refresh_job",
    "flatten_users": "docferry.plans.tables:flatten_users",
    "flatten_pin_locations": "docferry.plans.tables:flatten_pin_locations",
    "flatten_auth_keys": "docferry.plans.tables:flatten_auth_keys",
    "flatten_pin_sync_requests": "docferry.plans.tables:flatten_pin_sync_requests",
    "flatten_backups": "docferry.plans.tables:flatten_backups",
    "find_legacy_keys": "docferry.plans.identifiers:find_legacy_keys",
    "latest_checkpoint": "docferry.plans.reports:latest_checkpoint",
    "ledger_coverage": "docferry.plans.reports:ledger_coverage",
    "read_metrics": "docferry.plans.reports:read_metrics",
    "count_in_range": "docferry.plans.reports:count_in_range",
    "update_metrics": "docferry.plans.reports:update_metrics",
    "audit_timestamps": "docferry.plans.reports:audit_timestamps",
    "fill_defaults": "docferry.plans.reports:fill_defaults",
    "refs_to_keys": "docferry.plans.reports:refs_to_keys",
    "resolve_reference": "docferry.plans.reports:resolve_reference",
    "dangling_references": "docferry.plans.checks:dangling_references",
    "late_arrivals": "docferry.plans.reports:late_arrivals",
    "changes_per_run": "docferry.plans.reports:changes_per_run",
    "cascade_delete": "docferry.plans.checks:cascade_delete",
}


def job(name):
    module, fn = JOBS[name].split(":")
    return getattr(importlib.import_module(module), fn)


def test_every_sql_file_has_a_job():
    assert set(available()) == set(JOBS)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, dataset):
    source = data_dir(dataset)
    expected = multiset(run_sql(source, reference_sql(name)))
    got = multiset(spark_rows(job(name)(spark, source)))
    assert got == expected, (sum((got - expected).values()), sum((expected - got).values()), list((got - expected).items())[:3], list((expected - got).items())[:3])
