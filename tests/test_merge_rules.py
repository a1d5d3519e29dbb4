"""Merge policies, rule order and id-clash checks on small hand-built tables."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from docferry.operators.integrity import classify
from docferry.operators.merge import distinct_on, fail_on_id_clash, merge, merge_with_actions
from docferry.spec import BACKUP, PIN, UPLOAD, USER


def t(day, hour=0):
    return datetime(2021, 10, day, hour, tzinfo=timezone.utc)


def users(spark, rows):
    return spark.createDataFrame(rows, USER.schema)


def test_upsert_overwrites_only_listed_columns_even_with_older_or_null_values(spark):
    target = users(spark, [(1, "old", "p", "a@x", "iss-1", "gh", "0xa", t(1), t(5)), (2, "keep", None, "b@x", "iss", None, "0xb", t(1), t(1))])
    delta = users(spark, [(1, "new", None, "A@X ", "iss-CHANGED", None, "0xCHANGED", t(9), t(3)), (3, "ins", None, "c@x", "i", None, "0xc", t(2), t(2))])
    out = {r.id: r for r in merge(target, delta, USER.merge, USER.column_names).collect()}
    assert out[1].name == "new" and out[1].picture is None and out[1].email == "A@X " and out[1].github is None
    assert out[1].issuer == "iss-1" and out[1].public_address == "0xa" and out[1].inserted_at == datetime(2021, 10, 1)
    assert out[1].updated_at == datetime(2021, 10, 3)  # older value still overwrites
    assert out[2].name == "keep" and out[3].name == "ins" and len(out) == 3


def uploads(spark, rows):
    return spark.createDataFrame(rows, UPLOAD.schema)


def test_upload_guard_applies_only_strictly_newer_and_keeps_id(spark):
    target = uploads(spark, [
        (10, 1, None, "c", "s1", "Car", "n1", t(1), t(5), t(5)),
        (11, 1, None, "c", "s2", "Car", "n2", t(1), t(5), None),
        (12, 1, None, "c", "s3", "Car", "n3", t(1), t(5), None),
    ])
    delta = uploads(spark, [
        (20, 1, 7, "x", "s1", "Blob", "new1", t(2), t(6), None),   # newer: applied, deletion cleared
        (21, 1, 7, "x", "s2", "Blob", "new2", t(2), t(5), None),   # equal: kept
        (22, 1, 7, "x", "s3", "Blob", "new3", t(2), t(4), None),   # older: kept
        (23, 2, None, "x", "s1", "Car", "ins", t(2), t(4), None),  # new key: inserted
    ])
    rows = merge_with_actions(target, delta, UPLOAD.merge, UPLOAD.column_names).collect()
    by_key = {(r.user_id, r.source_cid): r for r in rows}
    applied = by_key[(1, "s1")]
    assert applied.id == 10 and applied.name == "new1" and applied.deleted_at is None and applied.type == "Car"
    assert applied.auth_key_id is None and applied.content_cid == "c" and applied.merge_action == "applied"
    assert by_key[(1, "s2")].name == "n2" and by_key[(1, "s2")].merge_action == "kept"
    assert by_key[(1, "s3")].name == "n3" and by_key[(1, "s3")].merge_action == "kept"
    assert by_key[(2, "s1")].id == 23 and by_key[(2, "s1")].merge_action == "inserted"


def test_insert_if_absent_by_url_keeps_lowest_id_and_never_changes_rows(spark):
    target = spark.createDataFrame([(1, 100, "u1", t(1))], BACKUP.schema)
    delta = spark.createDataFrame([(5, 100, "u2", t(2)), (4, 101, "u2", t(3)), (6, 100, "u1", t(4))], BACKUP.schema)
    deduped = distinct_on(delta, ["url"], [F.col("id").asc()])
    out = {r.url: r for r in merge(target, deduped, BACKUP.merge, BACKUP.column_names).collect()}
    assert out["u1"].id == 1 and out["u2"].id == 4 and len(out) == 2


def test_id_clash_fails(spark):
    target = spark.createDataFrame([(1, 100, "u1", t(1))], BACKUP.schema)
    added = spark.createDataFrame([(1, 100, "other", t(1))], BACKUP.schema)
    with pytest.raises(Exception, match="repeats an existing id"):
        fail_on_id_clash(added, target, "id", "added backup repeats an existing id").collect()
    fine = spark.createDataFrame([(2, 100, "other", t(1))], BACKUP.schema)
    assert fail_on_id_clash(fine, target, "id", "x").count() == 1


def test_rule_order_and_all_sharers_rejected(spark):
    pins = spark.createDataFrame([
        (1, "Pinned", "c", 9, t(1), t(1)),
        (1, "Pinned", "c", 9, t(1), t(1)),          # shares id 1 with the row above: both rejected
        (2, None, "c", 9, t(1), t(1)),              # not null first
        (3, "pinned", "c", 9, t(1), t(1)),          # label is case-sensitive
        (2, "Pinned", "c", 9, t(1), t(1)),          # id 2 shared only with a not-null reject: valid
        (4, "Unknown", None, 9, t(1), t(1)),        # not null wins over domain
    ], PIN.schema)
    rules = sorted(((r.id, r._rule or "") for r in classify(pins, PIN).collect()))
    assert rules == [(1, "repeated_key"), (1, "repeated_key"), (2, ""), (2, "not_null"), (3, "domain"), (4, "not_null")]
