"""From raw documents to packed training sequences, in stages that each read what the one before it kept.

``run`` applies the stages of ``STAGES`` in turn. The result of each is written to the shared work folder and read
again, so a stage that stops can be repeated from the last table. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm import line_templates, packing, quality_rules, queries, simhash, toxicity
from docferry.llm.common import read_table, staged, tokenizer_file


def with_lengths(docs: DataFrame) -> DataFrame:
    """Bring the stored number of characters in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    chain = queries.toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop(docs, chain, "toxic", queries.TOXIC_FROM)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    return with_lengths(quality_rules.clean(docs))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines of templates that recur across them."""
    return with_lengths(line_templates.drop_recurring_lines(docs).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file(queries.VOCABULARY), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
