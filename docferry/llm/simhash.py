"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint takes, for each of its 64 bits, the majority over the hashes of a text's word shingles. Fingerprints
link when they differ in at most ``radius`` bits, and documents belong together when a chain of links joins them.

Links are found in three steps, none of which looks at all pairs of a group:

1. Documents with equal fingerprints become one row.
2. Covering tables: each bit gets a number from 0 to ``2 ** (radius + 1) - 1``, and table ``v`` keeps the bits whose
   number has an even count of ones in common with ``v``. Any ``radius`` differing bits are all left out by some
   table, so every linked pair shares its kept bits there. Fingerprints alone in all their tables have no link.
3. Two fingerprints are at most ``radius`` bits apart exactly if a value exists that is half as far from each. Every
   remaining fingerprint is listed under all such values, and those under one value link to the least of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.common import growing, map_texts, staged

BITS = 64
SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text: A-Z in lower case, shingles counted as often as they occur; zero without words."""
    words = text.encode("utf-8").lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the fingerprint (``fp``, a bigint holding its 64 bits) of every row. A null text has no words."""

    def start():
        def run(keys: pa.Array, texts: list[str]) -> list[pa.Array]:
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            return [keys, pa.array(values.view(np.int64))]

        return run

    return map_texts(docs, key, text, "fp bigint", start)


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Bits kept by each table. Any ``radius`` bits are missing together from at least one of the masks."""
    size = 1 << (radius + 1)
    numbers = [i % (size - 1) + 1 for i in range(bits)]
    return [
        sum(1 << i for i, number in enumerate(numbers) if (number & table).bit_count() % 2) for table in range(1, size)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(values: DataFrame, radius: int) -> DataFrame:
    """Links between different fingerprints (column ``fp``, no repeats): rows (``a``, ``b``) with ``b`` < ``a``.

    They join exactly the fingerprints that chains of at most ``radius`` differing bits join. ``radius`` is even.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    keys = F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("kept"))
        for i, mask in enumerate(covering_masks(radius))
    ])
    tables = values.select("fp", F.explode(keys).alias("key"))
    shared = tables.groupBy("key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo < hi")
    near = tables.join(shared.select("key"), "key", "left_semi").select("fp").distinct()
    flips = [0, *(sum(1 << i for i in c) for k in range(1, radius // 2 + 1) for c in combinations(range(BITS), k))]
    centres = F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), lambda f: F.col("fp").bitwiseXOR(f))
    around = near.select("fp", F.explode(centres).alias("centre"))
    least = around.groupBy("centre").agg(F.min("fp").alias("b"), F.max("fp").alias("top")).where("b < top")
    return around.join(least, "centre").where("fp > b").select(F.col("fp").alias("a"), "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links (``a``, ``b``): each linked value (``fp``) with the least of its component.

    Alternates two steps until nothing changes: hang each value's greater neighbours on its least neighbour, then its
    smaller ones. Chains shrink to stars in a number of passes that grows with the logarithm of their length.
    """

    def digest(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())

    def hang(pairs: DataFrame) -> DataFrame:
        """For pairs (``u``, ``v``): each ``v`` hung on the least of ``u`` and all its partners."""
        least = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("b"))
        return pairs.join(least, "u").select(F.col("v").alias("a"), "b", "u")

    edges, before = staged(edges.select("a", "b"), "links"), None
    while (now := digest(edges)) != before:
        before = now
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = hang(both).where("a > u").select("a", "b").distinct()
        small = hang(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        small = small.select("a", "b").union(small.select(F.col("u").alias("a"), "b")).where("a > b").distinct()
        edges = staged(small, "links")
    return edges.select(F.col("a").alias("fp"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row's key, ``fingerprint`` (hexadecimal) and ``component_id``: the least key among its near-duplicates.

    A document without near-duplicates has its own key. Texts without words have fingerprint zero and link like any
    other. Repeated rows are near-duplicates of each other. A null key gets the least other key of its component, or
    null. An empty table gives an empty result.
    """
    own = staged(fingerprints(docs, shingle_words, key, text), "fingerprints")
    values = staged(own.groupBy("fp").agg(F.min(key).alias("first")), "values")
    linked = components(links(values.select("fp"), radius))
    grouped = values.join(linked, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    of_value = grouped.join(ids, "root").select("fp", "component_id")
    return own.join(of_value, "fp").select(
        key, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the document with the least key stays.

    Rows with equal keys stay or go together, and rows with a null key stay.
    """
    found = near_duplicates(docs, shingle_words, radius, key, text)
    gone = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("gone key")).distinct()
    return docs.join(growing(gone), F.col(key) == F.col("gone key"), "left_anti")
