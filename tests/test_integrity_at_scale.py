"""How rule checks and merges spread their work: null references over all tasks, and wide rows left where they are."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from docferry.operators.integrity import flag_missing_parent, with_rule
from docferry.operators.merge import merge_with_actions
from docferry.plans.migrate import Export, checkpointed
from docferry.plans.missing import compare_merged, with_outcome
from docferry.sources.documents import scan_snapshot
from docferry.spec import AUTH_KEY, PIN_LOCATION, UPLOAD, USER, MergePolicy
from docferry.streaming.catch_up import BucketedTables


@pytest.fixture
def shuffled_joins(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_without_a_reference_are_spread_over_tasks(spark, shuffled_joins):
    children = spark.range(1000).select("id", F.when(F.col("id") < 10, F.col("id")).alias("owner"))
    flagged = flag_missing_parent(children, "owner", spark.range(5), "id", "orphan").withColumn("task", F.spark_partition_id())
    rows = flagged.collect()
    assert sorted(r.id for r in rows if r.orphan) == [5, 6, 7, 8, 9] and len(rows) == 1000
    tasks = [r.task for r in rows if r.owner is None]
    assert max(tasks.count(task) for task in set(tasks)) < 500


def test_rows_are_checked_without_a_shuffle_of_their_own(spark):
    at = datetime(2021, 9, 1)
    users = spark.createDataFrame([(1, "n", None, "e", "i", None, "a", at, at)], USER.schema)
    keys = spark.createDataFrame([(7, "n", "made up for the test", 1, at, at, None)], AUTH_KEY.schema)
    contents = spark.createDataFrame([("c",), ("d",)], "cid string")
    uploads = spark.createDataFrame([
        (1, 1, 7, "c", "c", "Car", None, at, at, None),
        (2, 1, None, "c", "d", "Car", None, at, at, None),
        (3, 1, None, "d", "d", "Car", None, at, at, None),      # shares user and spelling with the row above
        (4, 2, None, "c", "e", "Car", None, at, at, None),      # no such user
        (5, 1, 8, "c", "f", "Car", None, at, at, None),         # no such key
        (6, None, None, "c", "g", "Car", None, at, at, None),
        (7, None, None, "c", "g", "Car", None, at, at, None),   # null keys are not repeated
        (8, 1, None, "x", "h", "car", None, at, at, None),      # the label comes before the missing content
    ], UPLOAD.schema)
    parents = {"user": users, "auth_key": keys, "content": contents}
    ruled = with_rule(checkpointed(uploads), UPLOAD, parents=parents, keep=checkpointed)
    assert {r.id: r.rule for r in ruled.collect()} == {
        1: None, 2: "repeated_key", 3: "repeated_key", 4: "missing_parent", 5: "missing_parent", 6: "not_null", 7: "not_null", 8: "domain",
    }
    assert "hashpartitioning" not in ruled._jdf.queryExecution().executedPlan().toString()


def test_versions_are_ranked_with_times_and_ids_read(spark):
    """Text of times and ids takes more than twice the room of the values when versions are shuffled."""
    versions = spark.createDataFrame([
        ("7", "AuthToken", datetime(2021, 9, day), "n", "made up for the test", "User", user, created, None, None)
        for day, user, created in ((1, "1", "2021-09-01T00:00:00Z"), (2, "x", "2021-09-01T02:00:00+02:00"))
    ], "ref_id string, ref_collection string, ts timestamp, data_name string, data_secret string, data_user_collection string, "
       "data_user_id string, data_created string, data_updated string, data_deleted string")
    rows = Export(spark, "", {"auth_key": versions}).flatten_at(AUTH_KEY, datetime(2021, 10, 1))
    row = rows.withColumn("seconds", F.unix_timestamp("inserted_at")).first()
    assert (row.id, row.user_id, row.seconds) == (7, None, 1630454400)
    ranked = rows._jdf.queryExecution().optimizedPlan().toString().split("WindowGroupLimit")[-1]
    assert "as timestamp" in ranked and "as bigint" in ranked


def test_rows_that_a_merge_leaves_alone_are_not_shuffled(spark, shuffled_joins):
    target = spark.range(0, 1000, 1, 4).select("id", F.lit("old").alias("name"))
    delta = spark.createDataFrame([(7, "new"), (1000, "new"), (None, "new")], "id long, name string")
    merged = merge_with_actions(target, delta, MergePolicy("upsert", ("id",), ("name",)), ["id", "name"])
    rows = merged.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.id or 0, r.name, r.merge_action) for r in rows if r.merge_action != "untouched") == [
        (0, "new", "inserted"), (7, "new", "applied"), (1000, "new", "inserted"),
    ]
    untouched = [r for r in rows if r.merge_action == "untouched"]
    assert sorted(r.id for r in untouched) == [i for i in range(1000) if i != 7]
    in_place = [r for r in untouched if r.task == r.id // 250]
    assert len(in_place) > 900


def test_documents_with_one_version_are_not_shuffled(spark, shuffled_joins):
    last = F.timestamp_seconds(F.col("id"))
    versions = spark.range(0, 1000, 1, 4).select("id", F.when(F.col("id") < 3, "0").otherwise(F.col("id").cast("string")).alias("ref_id"), last.alias("ts"))
    rows = scan_snapshot(versions, 900_000).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in rows) == list(range(2, 900))
    assert len([r for r in rows if r.task == r.id // 250]) > 800


def test_rows_that_a_merge_inserts_are_not_shuffled(spark, shuffled_joins):
    target = spark.range(0, 1001, 1, 4).select("id", F.lit("old").alias("name"))
    delta = spark.range(1000, 2000, 1, 4).select("id", F.lit("new").alias("name"))
    merged = merge_with_actions(target, delta, MergePolicy("upsert", ("id",), ("name",)), ["id", "name"])
    rows = merged.where("merge_action = 'inserted'").withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in rows) == list(range(1001, 2000))
    parts = {task: {r.id // 250 for r in rows if r.task == task} for task in {r.task for r in rows}}
    assert len([r for r in rows if len(parts[r.task]) == 1]) > 900


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")
    try:
        peers = spark.range(0, 20000, 1, 8).select(
            "id", F.sha2(F.col("id").cast("string"), 256).alias("peer_id"), F.lit("").alias("peer_name"),
            F.lit(None).cast("string").alias("region"), F.col("id").alias("document"),
        )
        store = BucketedTables(spark, str(tmp_path), buckets=1)
        store.publish(store.write(PIN_LOCATION, 0, peers, [0]))
    finally:
        spark.conf.set(name, before)
    assert store.current(PIN_LOCATION).count() == 20000
    assert len(store.current(PIN_LOCATION).inputFiles()) > 1


def test_repairs_look_up_only_the_stored_keys_of_candidates(spark, shuffled_joins):
    columns = "id long, peer_id string, peer_name string, region string, document long"
    target = spark.range(0, 1000, 1, 4).select("id", *[F.lit("").alias(c) for c in ("peer_id", "peer_name", "region")], F.col("id").alias("document"))
    candidates = spark.createDataFrame([(5, "", "", "", 5, None), (1005, "", "", "", 1005, None)], f"{columns}, rule string")

    outcome = with_outcome(candidates, PIN_LOCATION, target)
    assert {r.id: r.outcome for r in outcome.collect()} == {5: "duplicate", 1005: "added"}
    assert "getbit" in outcome._jdf.queryExecution().optimizedPlan().toString().lower()


def test_a_rollback_compares_only_rows_that_the_merge_overwrote(spark, shuffled_joins):
    names = [F.lit(None).cast("string").alias(c) for c in ("peer_name", "region")]
    before = spark.range(0, 1000, 1, 4).select("id", F.lit("old").alias("peer_id"), *names)
    action = F.when(F.col("id") >= 1000, "inserted").when(F.col("id") < 3, "applied").otherwise("untouched")
    peer = F.when(F.col("id") < 2, "new").otherwise("old")
    merged = spark.range(0, 1010, 1, 4).select("id", peer.alias("peer_id"), *names, action.alias("merge_action"))

    changes = compare_merged(before, merged, PIN_LOCATION)
    assert changes.collect() == [(10, 2, 1000)]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert "getbit" in plan.lower() and "FullOuter" not in plan
