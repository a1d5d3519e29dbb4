"""What exports and migrated tables say about storage: how much users take up, what no storage peer holds yet, and how long
pinning takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry import settings
from docferry.plans.migrate import Export, checkpointed, full_load_targets, merge_tables
from docferry.sources.documents import latest_per_key, read_export
from docferry.spec import AUTH_KEY, CONTENT, MAIN_TABLES, PIN, PIN_LOCATION, PIN_REQUEST, UPLOAD, USER

S = settings.FULL_LOAD_CUTOFF
F_END = settings.WINDOW_END


def migrated_tables(spark: SparkSession, source_dir: str, specs, start, end) -> dict[str, DataFrame]:
    """Tables as a full load at ``start`` and a merge of the window leave them."""
    export = Export(spark, source_dir, materialize=checkpointed)
    merged = merge_tables(export, full_load_targets(export, specs, start), specs, start, end)
    return {name: table.result for name, table in merged.items()}


def storage_by_user(spark: SparkSession, source_dir: str, *, start=S, end=F_END) -> DataFrame:
    """Each user's live uploads, the different contents among them and their total size, each content counted once.

    ``unsized`` counts contents of unknown size, which add nothing to the total.
    """
    tables = migrated_tables(spark, source_dir, (USER, CONTENT, AUTH_KEY, UPLOAD), start, end)
    live = tables["upload"].where("deleted_at is null").groupBy("user_id", "content_cid").agg(F.count("*").alias("uploads"))
    sizes = tables["content"].select(F.col("cid").alias("content_cid"), F.coalesce("dag_size", F.lit(0)).alias("size"))
    usage = live.join(sizes, "content_cid").groupBy("user_id").agg(
        F.sum("uploads").alias("uploads"), F.count("*").alias("contents"),
        F.sum(F.col("size").cast("decimal(38,0)")).alias("total_size"), F.count_if(F.col("size") == 0).alias("unsized"),
    )
    users = tables["user"].select(F.col("id").alias("user_id"))
    number = {name: F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("uploads", "contents", "unsized")}
    total = F.coalesce("total_size", F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_size")
    return users.join(usage, "user_id", "left").select("user_id", number["uploads"], number["contents"], total, number["unsized"])


def unpinned_content(spark: SparkSession, source_dir: str, *, start=S, end=F_END) -> DataFrame:
    """Content that live uploads hold and no storage peer has pinned, with its uploads and users.

    ``waiting`` counts the peers that were asked to pin it; ``requested`` and ``backed_up`` tell whether a pin request or a
    backup exists.
    """
    tables = migrated_tables(spark, source_dir, (*MAIN_TABLES, PIN_REQUEST), start, end)
    uploads = tables["upload"].groupBy("content_cid", "user_id").agg(F.count_if(F.col("deleted_at").isNull()).alias("live"))
    held = uploads.groupBy("content_cid").agg(F.sum("live").alias("uploads"), F.count_if(F.col("live") > 0).alias("users")).where("uploads > 0")
    asked = F.when(F.col("status").isin("PinQueued", "Pinning"), F.col("pin_location_id"))
    pins = tables["pin"].groupBy("content_cid").agg(
        F.bool_or(F.col("status") == "Pinned").alias("pinned"), F.countDistinct(asked).alias("waiting")
    )
    requested = tables["pin_request"].select("content_cid", F.lit(True).alias("requested")).distinct()
    backed_up = tables["upload"].select(F.col("id").alias("upload_id"), "content_cid").join(
        tables["backup"].select("upload_id").distinct(), "upload_id", "left_semi"
    ).select("content_cid", F.lit(True).alias("backed_up")).distinct()
    found = held.join(pins, "content_cid", "left").where("pinned is null or not pinned")
    for more in (requested, backed_up):
        found = found.join(more, "content_cid", "left")
    return tables["content"].select("cid", "dag_size").join(found.withColumnRenamed("content_cid", "cid"), "cid").select(
        "cid", "dag_size", "uploads", "users", F.coalesce("waiting", F.lit(0)).cast("long").alias("waiting"),
        F.coalesce("requested", F.lit(False)).alias("requested"), F.coalesce("backed_up", F.lit(False)).alias("backed_up"),
    )


def medians(values: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """The exact median of whole numbers per group, null groups included: ``group, median``.

    Values are counted in ranges of ``width`` first, and only the ranges in the middle are sorted, so a group that holds
    most of the rows isn't gathered in one task.
    """
    ranged = values.select(F.col(group), F.col(value).alias("value"), F.floor(F.col(value) / width).alias("range"))
    counts = ranged.groupBy(group, "range").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    placed = counts.withColumn("total", F.sum("n").over(whole)).withColumn(
        "before", F.sum("n").over(whole.orderBy("range")) - F.col("n")
    )
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = placed.where((F.col("before") < upper) & (F.col("before") + F.col("n") >= lower)).select(
        F.col(group).alias("its group"), F.col("range").alias("its range"), "before", lower.alias("lower"), upper.alias("upper")
    )
    same = F.col(group).eqNullSafe(F.col("its group")) & (F.col("range") == F.col("its range"))
    place = F.row_number().over(Window.partitionBy(group, "range").orderBy("value")) + F.col("before")
    ranked = ranged.join(middle, same).withColumn("place", place)
    return ranked.where(F.col("place").between(F.col("lower"), F.col("upper"))).groupBy(group).agg(F.avg("value").alias("median"))


def pinning_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per storage peer, its pins and the seconds they took from their first version until they were first pinned.

    ``failed`` and ``waiting`` count pins by their latest status. Pins without a peer have a row with a null ``location_id``.
    """
    pinned_at = F.min(F.when(F.col("data_status") == "Pinned", F.col("ts")))
    pins = read_export(spark, source_dir, PIN).groupBy("ref_id").agg(
        F.max_by(F.struct(F.col("data_location_id").try_cast("long").alias("location_id"), F.col("data_status").alias("status")), "ts").alias("last"),
        (F.unix_micros(pinned_at) - F.unix_micros(F.min("ts"))).alias("delay"),
    ).select("last.*", "delay")
    totals = pins.groupBy("location_id").agg(
        F.count("*").alias("pins"), F.count("delay").alias("pinned"), F.count_if(F.col("status") == "PinError").alias("failed"),
        F.count_if(F.col("status").isin("PinQueued", "Pinning")).alias("waiting"), (F.max("delay") / 1e6).alias("longest_delay"),
    )
    hour = 3_600_000_000
    middle = medians(pins.where("delay is not null"), "location_id", "delay", hour).withColumnRenamed("location_id", "of")
    peers = latest_per_key(read_export(spark, source_dir, PIN_LOCATION)).select(
        F.col("ref_id").try_cast("long").alias("location_id"), F.col("data_peerName").alias("peer_name")
    )
    return totals.join(middle, F.col("location_id").eqNullSafe(F.col("of")), "left").join(peers, "location_id", "left").select(
        "location_id", "peer_name", "pins", "pinned", "failed", "waiting", (F.col("median") / 1e6).alias("median_delay"), "longest_delay"
    )
