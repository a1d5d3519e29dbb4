"""Run archives: a run's extract kept under ``migration-<end ms>`` with a manifest.

The manifest has one row per table: its path, row count and an order-free
digest: each row's SHA-256 as four 64-bit numbers, each summed over all rows.
Equal row multisets give equal digests whatever the order, the partitioning
or the session's time zone, and the sums come from per-task partial sums.
Columns marked sensitive are left out of the archive.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.times import epoch_millis
from docferry.sources.csv_extract import write_csv_extract
from docferry.spec import TableSpec


def archive_name(end) -> str:
    return f"migration-{epoch_millis(end)}"


def archived_columns(spec: TableSpec) -> list[str]:
    """The table's columns in order, without the sensitive ones."""
    return [c for c in spec.column_names if c not in spec.sensitive]


def row_digest(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and the order-free ``digest`` of ``df``. Times count to the microsecond."""
    typed = [
        (F.unix_micros(name) if kind == "timestamp" else F.col(name)).alias(name) for name, kind in df.dtypes
    ]
    row_hash = F.sha2(F.to_json(F.struct(*typed), {"ignoreNullFields": "false"}), 256)
    hashed = df.select(row_hash.alias("hash"))
    sums = [
        F.sum(F.conv(F.substring("hash", 16 * i + 1, 16), 16, 10).cast("decimal(20,0)").cast("decimal(38,0)"))
        for i in range(4)
    ]
    text = F.concat_ws("-", *[F.coalesce(total.cast("string"), F.lit("0")) for total in sums])
    return hashed.agg(F.count(F.lit(1)).alias("rows"), F.concat(F.lit("sha256-sums:"), text).alias("digest"))


def archive_extract(tables: dict[str, DataFrame], specs, root: str, end) -> DataFrame:
    """Write each table (sensitive columns left out) under ``root/migration-<end ms>/<table>``; return the manifest.

    Each table is read twice, for the files and for the digest, and so should be a stored one.
    """
    name = archive_name(end)
    parts = []
    for spec in specs:
        df = tables[spec.name].select(*archived_columns(spec))
        write_csv_extract(df, f"{root.rstrip('/')}/{name}/{spec.name}")
        parts.append(row_digest(df).select(
            F.lit(spec.name).alias("table_name"), F.lit(f"{name}/{spec.name}").alias("path"), "rows", "digest"
        ))
    manifest = parts[0]
    for part in parts[1:]:
        manifest = manifest.unionByName(part)
    return manifest


def manifest_id(manifest_rows) -> str:
    """A content-derived id for an archive, from its (bounded, one row per table) manifest."""
    text = "\n".join(f"{r['table_name']}:{r['rows']}:{r['digest']}" for r in sorted(manifest_rows, key=lambda r: r["table_name"]))
    return "sha256-" + hashlib.sha256(text.encode()).hexdigest()
