"""Quality rules for documents, with the lines that a host repeats across its documents.

Everything runs in Spark's own expressions. One pass over the texts writes each document's counts and, per line, a
hash and its length; all later steps read that small table.

A line is common on a host if many of its different documents have it. Documents with new text, however short, are different;
those that only repeat or edit shared lines are copies, which do not make their lines common. Finding copies is another
operator's task. Common lines are removed, and a document that hardly has others is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.common import count_documents, growing, staged, words_of

WINDOW = 8
# Characters at both ends of a line by which its edited forms are known.
EDGE = 16
HAS_WORD = r"[^\x20\x09-\x0D]"
NO_SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Limits:
    """Limits of the rules. A line is common in more than ``line_documents`` documents of a host of any size."""

    min_words: int = 20
    max_repeated_percent: int = 30
    line_documents: int = 20
    min_left: float = 0.3  # share of a document's line characters that must lie outside common lines


def normal(line: Column) -> Column:
    """A line in small letters, without digits, punctuation and extra blanks."""
    return F.lower(F.trim(F.regexp_replace(line, r"[\s\p{Punct}\d]+", " ")))


def total(numbers: Column) -> Column:
    return F.aggregate(F.coalesce(numbers, F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda a, x: a + x)


def profile(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Each row's counts, and ``lines``: hash, length and hashes of both ends of every line that has a word."""
    words = docs.select(
        F.col(key).alias("key"), F.col(host).alias("host"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("words", words_of(F.col("text")))
    hashed = words.select(
        "key", "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", NO_SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(HAS_WORD)).alias("full_lines"),
    )
    last = F.size("hashes") - WINDOW + 1
    windows = hashed.withColumn("windows", F.when(
        last > 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))
    )).withColumn("normal", F.transform("full_lines", normal))
    # Only texts that have a window twice need its places: windows sorted by hash stand next to their repeats.
    placed = windows.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    repeats = F.filter("placed", lambda x, i: (
        F.get("placed", i - 1)["h"].eqNullSafe(x["h"]) | F.get("placed", i + 1)["h"].eqNullSafe(x["h"])
    ))
    again = placed.withColumn("again", F.sort_array(F.transform(repeats, lambda x: x["i"])))
    covered = F.transform("again", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("again", i + 1) - at, F.lit(WINDOW))
    ).cast("bigint"))
    return again.select(
        "key", "host", "n_words", "word_chars", "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("bigint").alias("n_dup_lines"),
        total(covered).alias("n_repeat_words"),
        F.transform("normal", lambda line, i: F.struct(
            F.xxhash64(line).alias("line"),
            F.length(F.get("full_lines", i)).cast("bigint").alias("size"),
            F.xxhash64(F.left(line, F.lit(EDGE))).alias("head"),
            F.xxhash64(F.right(line, F.lit(EDGE))).alias("tail"),
        )).alias("lines"),
    )


def common_lines(profiles: DataFrame, limits: Limits) -> DataFrame:
    """Lines (``host``, ``line``) that too many of their host's documents have."""
    rows = profiles.select(
        F.xxhash64("key", "host", "lines").alias("row"), "host", "lines",
        total(F.col("lines.size")).alias("size"),
        F.aggregate("lines", F.lit(0).cast("bigint"), lambda h, x: h.bitwiseXOR(x["line"])).alias("whole"),
    )
    lines = rows.select("row", "host", F.posexplode("lines").alias("at", "x")).select(
        "row", "host", "at", F.col("x.line").alias("own"), F.col("x.size").alias("n"), "x.head", "x.tail",
        F.xxhash64("host", "x.line").alias("shared"),
    )
    often = lines.select("shared", "row").distinct().groupBy("shared").agg(F.count("*").alias("rows")).where(
        F.col("rows") > limits.line_documents
    )
    parts = staged(lines.join(growing(often), "shared", "left_semi").distinct(), "shared-lines")
    counts = count_documents(parts, lines, rows.select("row", "size", "whole"), "host", "own")
    return counts.where(F.col("all") > limits.line_documents).select("host", F.col("own").alias("line"))


def judge(
    docs: DataFrame, limits: Limits = Limits(), key: str = "doc_id", text: str = "text", host: str = "source"
) -> DataFrame:
    """Apply the rules to whole documents.

    Returns the key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``
    (too few words, or too many in repeated windows), ``common`` (hashes of the common lines it has), ``left`` (share
    of its line characters outside them) and ``kept``.

    Each row is judged by itself, repeated ones too. A null text has no words and fails. Documents without a host
    count as one host. Rows with a null key have no common lines. An empty table gives an empty result.
    """
    profiles = staged(profile(docs, key, text, host), "quality-profiles")
    has = profiles.select("key", "host", F.explode(F.array_distinct("lines.line")).alias("line")).alias("p")
    common = common_lines(profiles, limits).alias("c")
    same = (F.col("p.line") == F.col("c.line")) & F.col("p.host").eqNullSafe(F.col("c.host"))
    hits = has.join(common, same, "left_semi").groupBy("key").agg(F.collect_set("line").alias("common"))
    found = F.coalesce("common", F.array().cast("array<bigint>"))
    left = F.filter("lines", lambda x: ~F.array_contains("common", x["line"]))
    sizes = total(F.col("lines.size"))
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words")
    )
    return (
        profiles.join(hits, "key", "left")
        .withColumn("common", found)
        .withColumn("left", F.when(F.size("common") == 0, 1.0).otherwise(total(left["size"]) / sizes))
        .withColumn("base_failed", failed)
        .select(
            F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "common", "left", (~failed & (F.col("left") >= limits.min_left)).alias("kept"),
        )
    )


def clean(
    docs: DataFrame, limits: Limits = Limits(), key: str = "doc_id", text: str = "text", host: str = "source"
) -> DataFrame:
    """The documents that the rules keep, with the columns of ``docs`` and without their common lines.

    Of rows with equal keys, all go if one is rejected. Rows with a null key cannot be told apart and stay.
    """
    verdicts = staged(judge(docs, limits, key, text, host), "quality-verdicts")
    changes = verdicts.where(~F.col("kept") | (F.size("common") > 0)).groupBy(F.col(key).alias("judged key")).agg(
        F.min("kept").alias("kept or not"), F.flatten(F.collect_set("common")).alias("common lines")
    )
    rest = F.filter(F.split(text, "\n"), lambda line: (
        ~line.rlike(HAS_WORD) | ~F.array_contains("common lines", F.xxhash64(normal(line)))
    ))
    cleaned = F.when(F.size("common lines") > 0, F.array_join(rest, "\n")).otherwise(F.col(text))
    joined = docs.join(growing(changes), F.col(key) == F.col("judged key"), "left")
    return joined.where(F.coalesce("kept or not", F.lit(True))).withColumn(text, cleaned).select(docs.columns)
