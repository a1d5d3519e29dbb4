"""Leaves rows that cannot have a partner out of joins and rankings, so that they are not shuffled.

Keys are marked in a bitmap by their hash, which every task gets: those of the other side of a join, or those that several
rows share. Rows whose bit is not set have no partner for certain; only the others need the join or the ranking. The bitmap
has a fixed size: with very many keys it lets more rows through, but never drops a partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
WORD = 64
# Words in a row of the bitmap. Rows of one word would take several times the room of their bits.
WORDS = 8


def place(key_hash: Column) -> tuple[Column, Column, Column]:
    """Where the bit of a key is: the row of the bitmap, the word in it and the bit in that."""
    at = F.pmod(key_hash, F.lit(BITS))
    return F.floor(at / (WORD * WORDS)), F.floor(at / WORD) % WORDS, (at % WORD).cast("int")


def split_by_hash(rows: DataFrame, key: list[str], others: DataFrame, other_hash: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may have one of the hashes of ``others``, and those whose key has none of them."""
    row, word, bit = place(other_hash)
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = others.select(row.alias("_row"), word.alias("_word"), mark.alias("_mark")).groupBy("_row").agg(
        *[F.bit_or(F.when(F.col("_word") == i, F.col("_mark"))).alias(f"_bits{i}") for i in range(WORDS)]
    )
    row, word, bit = place(F.xxhash64(*key))
    # At most BITS / WORD / WORDS rows.
    marked = rows.join(F.broadcast(marks), row == F.col("_row"), "left")
    bits = F.coalesce(*[F.when(word == i, F.col(f"_bits{i}")) for i in range(WORDS)])
    may = F.coalesce(F.getbit(bits, bit) == 1, F.lit(False))
    return marked.where(may).select(*rows.columns), marked.where(~may).select(*rows.columns)


def split_by_partner(rows: DataFrame, key: list[str], others: DataFrame, other_key: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be one of ``others``, and those whose key is none of them. Key types must be equal."""
    return split_by_hash(rows, key, others, F.xxhash64(*(other_key or key)))


def split_by_repeat(rows: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may share their ``key`` with another row, and those that are alone with it.

    Only hashes are shuffled, but ``rows`` are read again for each result: they should be cheap to read, such as files.
    """
    hashes = rows.select(F.xxhash64(*key).alias("_hash")).groupBy("_hash").agg(F.count("*").alias("_rows")).where("_rows > 1")
    return split_by_hash(rows, key, hashes, F.col("_hash"))


def with_partner(rows: DataFrame, key: str, others: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is in ``others``."""
    return split_by_partner(rows, [key], others)[0].join(others, key, "left_semi")
