"""CSV extracts: one folder of CSV part files per table, with a header line.

Values survive a round trip exactly: null and ``''`` stay distinct (null is
written unquoted and empty, ``''`` as ``""``), and commas, quotes, newlines,
surrounding blanks, backslashes and any Unicode are kept. Quotes escape by
doubling. Timestamps are written with microseconds and an explicit offset.
Columns bind by position on read, and a value that does not parse fails the
read. Values may span lines, so a file is read whole by one task: write many
parts, and prefer Parquet between steps of one pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.spec import TableSpec

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Read-side marker for unquoted empty fields; it never needs to occur in data,
# because the writer emits nulls as unquoted empty fields and '' as "".
_NULL_MARKER = "\u0000\u0001null"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv_extract(df: DataFrame, path: str, spec: TableSpec | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` (in the table's column order when a spec is given) as a CSV extract at ``path``."""
    if spec is not None:
        df = df.select(*spec.column_names)
    df.write.mode(mode).options(**_COMMON).csv(path)
    return path


def read_csv_extract(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table's extract with its declared types, binding columns by position.

    Fails when the path is missing, and (lazily, on evaluation) when a value
    does not parse as its column type.
    """
    return (
        spark.read.schema(spec.schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .option("nullValue", _NULL_MARKER)
        .csv(path)
    )


def header_line(spec: TableSpec) -> str:
    return ",".join(spec.column_names)
