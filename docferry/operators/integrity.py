"""Integrity rules that a relational target would enforce, as Spark jobs.

Parquet enforces no NOT NULL, enum, key or foreign-key rule, so each rule is a
job that returns the rows breaking it. Repeated keys are found by a grouped
count (partially aggregated on the map side, so one hot key value costs one
partial row per task) joined back to the rows, never by a window over the key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.operators.matching import split_by_repeat
from docferry.spec import TableSpec

NOT_NULL = "not_null"
DOMAIN = "domain"
REPEATED_KEY = "repeated_key"
MISSING_PARENT = "missing_parent"
# Up to so many broken values, rows are compared with them wherever they are read.
FEW_BROKEN = 200_000


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def null_violation(spec: TableSpec) -> Column:
    return _any([F.col(c).isNull() for c in spec.required])


def domain_violation(spec: TableSpec) -> Column:
    return _any([F.col(c).isNotNull() & ~F.col(c).isin(list(labels)) for c, labels in spec.labels])


def key_text(columns: tuple[str, ...] | list[str]) -> Column:
    """Key parts as text joined by ``|`` (null when any part is null)."""
    parts = [F.col(c).cast("string") for c in columns]
    return parts[0] if len(parts) == 1 else F.concat(*_interleave(parts))


def _interleave(parts: list[Column]) -> list[Column]:
    out: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            out.append(F.lit("|"))
        out.append(part)
    return out


def repeated_values(df: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """Key values held by two or more rows; rows with a null key part are ignored."""
    key = list(key)
    non_null = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    return non_null.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def flag_among(rows: DataFrame, key: tuple[str, ...] | list[str], values: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's key is one of ``values``, which holds none twice.

    A key with a null part is in no value. Such rows are joined by a hash of the row instead, because equal nulls would all
    be shuffled to one task.
    """
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    first, marker = key[0], f"{flag}_hit"
    spread = F.xxhash64(*rows.columns).cast(rows.schema[first].dataType)
    found = values.select(*[F.col(c).alias(f"{flag}_{c}") for c in key], F.lit(True).alias(marker))
    same = (F.when(whole, F.col(first)).otherwise(spread) == F.col(f"{flag}_{first}"))
    for c in key[1:]:
        same = same & (F.col(c) == F.col(f"{flag}_{c}"))
    return rows.join(found, same, "left").select(*rows.columns, (whole & F.col(marker).isNotNull()).alias(flag))


def flag_repeated(df: DataFrame, key: tuple[str, ...] | list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's key value is held by another row too."""
    return flag_among(df, key, repeated_values(df, key), flag)


def classify(df: DataFrame, spec: TableSpec, keys: list[tuple[str, ...]] | None = None) -> DataFrame:
    """Add ``_rule``: the first rule a row breaks without regard to other tables, or null (see :func:`with_rule`)."""
    return with_rule(df, spec, keys).withColumnRenamed("rule", "_rule")


def check_not_null(table_name: str, df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per required column: how many rows hold a null there (zero included). One pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
    stack = ", ".join(f"'{c}', `{c}`" for c in spec.required)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(spec.required)}, {stack}) as (column_name, nulls)"),
    )


def check_unique(table_name: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values held by two or more rows: ``table_name, key_name, key_value, rows``."""
    return repeated_values(df, key).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key)).alias("key_name"),
        key_text(key).alias("key_value"),
        F.col("rows"),
    )


def check_foreign_key(table_name: str, child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                      id_column: str = "id") -> DataFrame:
    """Child rows whose non-null ``column`` no parent row holds: ``table_name, row_id, column_name, value``."""
    parent_keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    orphans = child.where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")
    return orphans.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_column).cast("long").alias("row_id"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
    )


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null values of ``column`` that no parent row holds, each once."""
    values = child.select(column).where(F.col(column).isNotNull()).distinct()
    return values.join(parent.select(F.col(parent_column).alias(column)), column, "left_anti")


def flag_missing_parent(child: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` is non-null and no parent row holds it."""
    return flag_among(child, [column], missing_parents(child, column, parent, parent_column), flag)


def with_rule(rows: DataFrame, spec: TableSpec, keys: list[tuple[str, ...]] | None = None,
              parents: dict[str, DataFrame] | None = None, keep: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Add ``rule``: the first rule a row breaks, or null.

    Rules in order: ``not_null``, ``domain``, then ``repeated_key`` — a key value shared with another row that passed the
    first two rules (all rows sharing it are rejected) — and ``missing_parent``: an enforced reference to a table in
    ``parents`` that no row there holds. ``keys`` defaults to every key of the table.

    Only key columns are shuffled to find the values that break a rule. ``keep(values, name)`` stores these. They are
    usually few, and once their size is known the rows are compared with them where they are, each time they are read. If
    there are many, the result is kept too.
    """
    own = F.when(null_violation(spec), F.lit(NOT_NULL)).when(domain_violation(spec), F.lit(DOMAIN))
    passing = rows.where(own.isNull())

    def repeated(key: tuple[str, ...]) -> DataFrame:
        # Hashes are shorter than text, and few rows share one. Without ``keep``, rows may be costly to read twice.
        is_text = any(kind == "string" for name, kind in spec.columns if name in key)
        return repeated_values(split_by_repeat(passing, list(key))[0] if keep and is_text else passing, key)

    checks = [(key, REPEATED_KEY, repeated(key)) for key in (spec.keys if keys is None else keys)]
    for ref in spec.references:
        if ref.enforced and ref.parent in (parents or {}):
            missing = missing_parents(rows, ref.column, parents[ref.parent], ref.parent_column)
            checks.append(((ref.column,), MISSING_PARENT, missing))
    if not checks:
        return rows.select("*", own.alias("rule"))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        values.select(F.lit(i).alias("check"), *key) for i, (key, _, values) in enumerate(checks)
    ])
    if keep:
        found = keep(found, f"broken/{spec.name}")
    ruled, rule = rows, own
    for i, (key, name, _) in enumerate(checks):
        ruled = flag_among(ruled, key, found.where(F.col("check") == i), f"_broken{i}")
        rule = F.coalesce(rule, F.when(F.col(f"_broken{i}"), F.lit(name)))
    ruled = ruled.select(*rows.columns, rule.alias("rule"))
    return keep(ruled, f"ruled/{spec.name}") if keep and found.count() > FEW_BROKEN else ruled


def check_domains(table_name: str, df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose enum column holds a value outside its labels (nulls pass)."""
    parts = [
        df.where(F.col(c).isNotNull() & ~F.col(c).isin(list(labels))).select(
            F.lit(table_name).alias("table_name"), F.col("id").cast("long").alias("id"),
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
        )
        for c, labels in spec.labels
    ]
    return reduce(DataFrame.unionByName, parts)


def cascade_delete(child: DataFrame, column: str, removed_parents: DataFrame, parent_column: str = "id") -> DataFrame:
    """Child rows that survive the removal of ``removed_parents`` (null references survive)."""
    removed = removed_parents.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.join(removed, column, "left_anti").select(*child.columns)
