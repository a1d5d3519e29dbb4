"""Keyed merges of a change window (the delta) into a table (the target).

Parquet has no row-level update, so a merge returns a new DataFrame:

* target rows whose key cannot be in the delta pass through where they are;
* the other target rows are left-joined to the delta on the conflict key;
* delta rows whose key the target lacks are appended: those whose key cannot
  be in the target where they are, the others after a left anti join against
  the key column of these target rows.

Every row carries ``merge_action`` (``untouched``, ``applied``, ``kept`` or
``inserted``) so that one write of the result also yields the merge counts.
Matches are detected with a marker column, never by testing delta values, so
an incoming null overwrites (a null ``deleted_at`` restores a row). Keys
compare with plain equality: a null key part never conflicts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.operators.matching import split_by_partner
from docferry.spec import MergePolicy

UNTOUCHED = "untouched"
APPLIED = "applied"
KEPT = "kept"
INSERTED = "inserted"


def distinct_on(df: DataFrame, key: list[str] | tuple[str, ...], order: list[Column]) -> DataFrame:
    """Keep one whole row per key: the first in ``order`` (a total order makes the survivor deterministic)."""
    window = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(window)).where("_pick = 1").drop("_pick")


def merge_with_actions(target: DataFrame, delta: DataFrame, policy: MergePolicy, columns: list[str],
                       incoming: DataFrame | None = None) -> DataFrame:
    """Merge ``delta`` into ``target`` under ``policy``; adds a ``merge_action`` column.

    The delta must hold at most one row per conflict key (dedupe it first). ``incoming`` may name rows with all its keys
    that are cheaper to read, such as those it was made from.
    """
    key = list(policy.key)
    target, others = split_by_partner(target, key, delta if incoming is None else incoming)
    delta, new = split_by_partner(delta, key, target)
    d = delta.select(*[F.col(c).alias(f"_d_{c}") for c in columns]).withColumn("_in_delta", F.lit(True))
    cond = [target[k] == d[f"_d_{k}"] for k in key]
    joined = target.join(d, cond, "left")
    matched = F.col("_in_delta").isNotNull()
    if policy.kind == "upsert":
        take = matched
    elif policy.kind == "upsert_if_newer":
        take = matched & (F.col(f"_d_{policy.guard}") > F.col(policy.guard))
        take = F.coalesce(take, F.lit(False))
    elif policy.kind == "insert_if_absent":
        take = F.lit(False)
    else:
        raise ValueError(f"unknown merge kind {policy.kind!r}")
    overwrite = set(policy.overwrite)
    merged = joined.select(
        *[
            (F.when(take, F.col(f"_d_{c}")).otherwise(target[c]) if c in overwrite else target[c]).alias(c)
            for c in columns
        ],
        F.when(take, F.lit(APPLIED)).when(matched, F.lit(KEPT)).otherwise(F.lit(UNTOUCHED)).alias("merge_action"),
    )
    missing = delta.join(target.select(*key), key, "left_anti").select(*delta.columns)
    inserted = new.unionByName(missing).select(*columns, F.lit(INSERTED).alias("merge_action"))
    untouched = others.select(*columns, F.lit(UNTOUCHED).alias("merge_action"))
    return untouched.unionByName(merged).unionByName(inserted)


def merge(target: DataFrame, delta: DataFrame, policy: MergePolicy, columns: list[str]) -> DataFrame:
    """Merge result with the table's columns only."""
    return merge_with_actions(target, delta, policy, columns).select(*columns)


def merge_counts(with_actions: DataFrame, delta_rows: DataFrame | None = None) -> DataFrame:
    """``inserted, applied, kept, final_rows`` from a frame carrying ``merge_action``."""
    return with_actions.agg(
        F.count_if(F.col("merge_action") == INSERTED).alias("inserted"),
        F.count_if(F.col("merge_action") == APPLIED).alias("applied"),
        F.count_if(F.col("merge_action") == KEPT).alias("kept"),
        F.count(F.lit(1)).alias("final_rows"),
    )


def moved_ids(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Ids of ``incoming`` rows that ``stored`` has under another ``key``. An inserted row must have none of them."""
    held = split_by_partner(stored.select("id", *key), ["id"], incoming)[0]
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_held_{k}") for k in key])
    held = held.select("id", *[F.col(k).alias(f"_held_{k}") for k in key])
    known = split_by_partner(incoming.select("id", *key), ["id"], held)[0]
    return known.join(held, "id").where(~F.coalesce(same, F.lit(False))).select("id").distinct()


def fail_on_id_clash(added: DataFrame, target: DataFrame, id_column: str, message: str) -> DataFrame:
    """Pass ``added`` through, raising at run time if any of its ids already exists in ``target``.

    The check is part of the same plan (``raise_error`` in a projection), so it
    costs no separate job.
    """
    existing = target.select(F.col(id_column).alias("_clash_id")).where(F.col("_clash_id").isNotNull()).distinct()
    joined = added.join(existing, added[id_column] == existing["_clash_id"], "left")
    # A filter, not a projected column: an unused column would be pruned away with its check.
    guard = F.when(
        F.col("_clash_id").isNotNull(), F.raise_error(F.concat(F.lit(message + ": "), F.col("_clash_id").cast("string")))
    ).otherwise(F.lit(True))
    return joined.where(guard).drop("_clash_id")
