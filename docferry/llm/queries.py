"""The corpus operators applied to the tables of one folder.

Each function takes the session and the folder and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm import (
    ans,
    bpe,
    lexical_search,
    line_templates,
    packing,
    quality_neighbours,
    quality_rules,
    simhash,
    toxicity,
    url_templates,
    vector_codes,
    warc,
    weighted_sampling,
)
from docferry.llm.common import read_table, tokenizer_file
from docferry.llm.url_templates import Rule

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
HOST_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]
# Categories of the toxicity chain, in its order, and the probability from which a text counts as toxic.
CATEGORIES = ["unreadable", "toxic"]
TOXIC_FROM = 0.5
# Documents are held out from learning if the checksum of their id leaves this remainder.
HELD_OUT_OF, HELD_OUT = 5, 0
GOOD_FROM = 0.3


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's URL by host rules and by path templates learned from the pages that they decide."""
    return url_templates.judge_urls(read_table(spark, sf_dir, "pages"), HOST_RULES)


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with that copy and with the next document."""
    return weighted_sampling.compare_edits(read_table(spark, sf_dir, "documents"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token files and return each document's place and checksum from them."""
    path = ans.store_corpus(read_table(spark, sf_dir, "documents"), tokenizer_file(VOCABULARY))
    return ans.read_digests(spark, path)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file(VOCABULARY), SEQUENCE_TOKENS)


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The chain for the labels that a corpus has: unreadable texts first, then toxic ones."""
    truth = labels.select("doc_id", (1 - F.col("quality")).alias("unreadable"), "toxic")
    return toxicity.train(docs, truth, CATEGORIES)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probabilities of being unreadable and toxic, and whether it counts as toxic."""
    docs = read_table(spark, sf_dir, "documents")
    scores = toxicity.score(docs, toxicity_chain(docs, read_table(spark, sf_dir, "labels")))
    return scores.select(
        "doc_id", F.col("unreadable").alias("p_unreadable"), F.col("toxic").alias("p_toxic"),
        (F.col("toxic") >= TOXIC_FROM).alias("toxic"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality by its nearest labelled documents outside the held-out fifth."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_OF == HELD_OUT
    scores = quality_neighbours.score(docs, quality_neighbours.train(docs, labels.where(~held_out), "quality"))
    predicted = (F.col("score") >= GOOD_FROM).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's counts for the quality rules and whether they keep it."""
    return quality_rules.judge(read_table(spark, sf_dir, "documents")).drop("common")


def encoding_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document and return digests of both."""
    return bpe.digest_round_trip(read_table(spark, sf_dir, "documents"), tokenizer_file(VOCABULARY))


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across the corpus."""
    return line_templates.drop_recurring_lines(read_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the least id among its near-duplicates."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    index = lexical_search.build_index(read_table(spark, sf_dir, "documents"))
    return lexical_search.search(index, read_table(spark, sf_dir, "benchmark"), 10)


def vector_codes_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The short code of every embedding and what it loses."""
    return vector_codes.encode(read_table(spark, sf_dir, "embeddings"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a web archive and return each page's record as the files hold it."""
    path = warc.write_archive(read_table(spark, sf_dir, "pages"))
    records = warc.read_archive(spark, path, payloads=False)
    return records.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
