"""CSV extracts round-trip exactly; archive digests ignore row order."""

import tempfile
from datetime import datetime

import pytest

from docferry.sources.archive import row_digest
from docferry.sources.csv_extract import read_csv_extract, write_csv_extract
from docferry.spec import USER

# Made-up user rows that stress CSV quoting: nulls, '', commas, quotes, newlines, blanks, backslashes, Unicode.
ROWS = [
    (1, None, None, "", "iss", None, "0x1", datetime(2021, 4, 6, 15, 42, 18, 257123), datetime(2021, 4, 7)),
    (2, "", "", " a, \"b\"\n c \\ ", "\\N", "gh", "", None, datetime(2021, 4, 7, 1, 2, 3, 4)),
    (301000000000016050, "Zoë 日本 😀 é", "\"", ",", "\r\n", "  ", "x", datetime(2021, 1, 1), datetime(2021, 1, 1)),
]


def test_round_trip(spark):
    df = spark.createDataFrame(ROWS, USER.schema)
    path = tempfile.mkdtemp(prefix="extract-") + "/user"
    write_csv_extract(df.repartition(2), path, USER)
    back = read_csv_extract(spark, path, USER)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(ROWS, key=lambda r: r[0])


def test_missing_extract_fails(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_extract(spark, tempfile.mkdtemp() + "/nothing", USER)


def test_digest_ignores_order_and_partitioning(spark):
    df = spark.createDataFrame(ROWS, USER.schema)
    a = row_digest(df).first()
    b = row_digest(df.orderBy("id", ascending=False).repartition(3)).first()
    c = row_digest(df.limit(2)).first()
    assert a == b and a != c and a["rows"] == 3
