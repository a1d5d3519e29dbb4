"""Ranked lexical search over a length-stratified index.

The index is a table of postings: how often (``tf``) a document has a term. Long documents weigh a term less, by a
normaliser ``m`` that follows from their length ``n``, so documents with equal ``m`` form a stratum: within it a term's
impact depends on ``tf`` alone and is worked out once for each. The greatest impacts of a stratum bound the score of all
its documents. A search visits strata by falling bound and leaves out those that can't reach the results found so far.

Documents are indexed in parts of bounded size, each with its own postings, so the index is built without moving any text.
A search moves a part's postings of the query terms to one task, whatever the terms' frequencies, and only the best of each
part are merged.

A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for ``df`` of ``N`` documents; its impact is
``10^9 tf / (1000 tf + 8 m)``, where ``m`` is 100 for a document of average length. All but the logarithm is integer
arithmetic, so scores are exact and ties are real.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from docferry.llm.common import TEXTS_AT_ONCE, share_code
from docferry.session import new_work_dir

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
# Part of the normaliser that does not depend on length, of 100.
FIXED_SHARE = 25
# Postings of a part, unless a single document has more.
POSTINGS_PER_PART = 2_000_000
QUERIES_AT_ONCE = 1_000
# Cells of a block of impacts (terms by documents) that a search holds at a time.
CELLS_AT_ONCE = 4_000_000
# Floats hold whole numbers below this exactly.
EXACT_BELOW = 2**53


def terms_of(text: bytes) -> Counter:
    """How often a UTF-8 text has each of its terms."""
    return Counter(text.translate(FOLDED).split())


def build_index(docs: DataFrame, path: str | None = None, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index the whole texts of ``docs`` and return the index, written to ``path`` (by default a new work folder).

    The index has one row per part and term: the numbers ``docs`` of the documents that have it, by rising length, and how
    often (``tf``). A further row per part, without a term, holds the documents' ``ids`` and ``lengths`` by number. Null and
    empty texts have no terms and can't be found. Rows that repeat an id, and rows without one, are documents of their own.
    """
    spark = docs.sparkSession
    share_code(spark)
    numbered = docs.select(
        F.monotonically_increasing_id().alias("part"), F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text")
    )
    ids = StructField("ids", ArrayType(numbered.schema["id"].dataType))
    schema = StructType([*StructType.fromDDL("part long, term string, docs array<int>, tf array<int>, lengths array<long>"), ids])
    path = path or new_work_dir(spark, "lexical-index")
    numbered.mapInArrow(index_texts, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of texts, a part at a time. A part is named by its first row."""
    part, postings = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            some = batch.slice(at, TEXTS_AT_ONCE)
            found = [terms_of(t or b"") for t in some.column("text").to_pylist()]
            part.append((
                some.column("part")[0].as_py(), some.column("id"),
                np.array([f.total() for f in found], dtype=np.int64), np.array([len(f) for f in found]),
                pa.array([t for f in found for t in f], pa.binary()),
                np.array([c for f in found for c in f.values()], dtype=np.int32),
            ))
            postings += len(part[-1][4])
            if postings >= POSTINGS_PER_PART:
                yield index_part(part)
                part, postings = [], 0
    if part:
        yield index_part(part)


def index_part(texts: list[tuple]) -> pa.RecordBatch:
    """The rows of one part: postings grouped by term, then by the length of their documents and by ``tf``."""
    names, ids, lengths, sizes, terms, tf = zip(*texts)
    lengths, tf = np.concatenate(lengths), np.concatenate(tf)
    docs = np.repeat(np.arange(len(lengths), dtype=np.int32), np.concatenate(sizes))
    coded = pa.concat_arrays(terms).dictionary_encode()
    term = coded.indices.to_numpy()
    order = np.lexsort((tf, lengths[docs], term))
    starts = np.searchsorted(term[order], np.arange(len(coded.dictionary) + 1)).astype(np.int32)
    total = len(coded.dictionary) + 1

    def lists(values: np.ndarray) -> pa.Array:
        """A list for each term and a null for the row of the documents."""
        offsets = pa.array([*starts.tolist(), int(starts[-1])], pa.int32(), mask=np.arange(total + 1) == total - 1)
        return pa.ListArray.from_arrays(offsets, pa.array(values[order]))

    def last(values: pa.Array) -> pa.Array:
        offsets = pa.array([0] * total + [len(values)], pa.int32(), mask=np.arange(total + 1) < total - 1)
        return pa.ListArray.from_arrays(offsets, values)

    return pa.RecordBatch.from_arrays([
        pa.array(np.full(total, names[0])), pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.nulls(1, pa.string())]),
        lists(docs), lists(tf), last(pa.array(lengths)), last(pa.concat_arrays(ids)),
    ], ["part", "term", "docs", "tf", "lengths", "ids"])


def search(index: DataFrame, queries: DataFrame, k: int = 10, *, id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: its ``id``, ``rank``, ``doc_id`` and ``score``.

    Equal scores rank by ascending document id, null ids last. A query's terms count as often as it has them. Queries
    without terms, or whose terms no document has, get no rows; rows that repeat a query are queries of their own.
    Queries are taken in blocks of ``QUERIES_AT_ONCE``, each against the whole index.
    """
    spark = index.sparkSession
    lengths = index.where("term is null").select(F.explode("lengths").alias("n")).where("n > 0")
    known = lengths.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    asked = queries.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))
    results, block = [], []
    for query in asked.toLocalIterator(prefetchPartitions=True):
        block.append(query)
        if len(block) == QUERIES_AT_ONCE:
            results.append(search_block(spark, index, known, asked.schema["id"], block, k))
            block = []
    if block or not results:
        results.append(search_block(spark, index, known, asked.schema["id"], block, k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.withColumnRenamed("query_id", id)


def search_block(spark: SparkSession, index: DataFrame, known, id_field: StructField, block: list, k: int) -> DataFrame:
    """Results of one bounded block of queries."""
    counts = [terms_of(bytes(query["text"] or b"")) for query in block]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*counts)))}
    numbers = spark.createDataFrame([(t.decode(), i) for t, i in vocabulary.items()], "term string, number int")
    hits = index.join(F.broadcast(numbers), "term")  # bounded by the terms of one block
    weights = np.zeros((len(block), len(vocabulary)), dtype=np.int64)
    for number, df in hits.groupBy("number").agg(F.sum(F.size("docs"))).collect():
        weights[:, number] = math.floor(1000 * math.log((2 * known["documents"] + 2) / (2 * df + 1)))
    times = np.zeros_like(weights)
    for row, count in enumerate(counts):
        for term, often in count.items():
            times[row, vocabulary[term]] = often
    weights *= times
    columns = ["part", "number", "docs", "tf", "lengths", "ids"]
    documents = index.where("term is null").withColumn("number", F.lit(None).cast("int"))
    entries = hits.select(*columns).unionByName(documents.select(*columns))
    ids = index.schema["ids"].dataType.elementType
    schema = StructType([*StructType.fromDDL("query int, score long"), StructField("doc_id", ids)])
    best = entries.groupBy("part").applyInArrow(searcher(weights, known["documents"], known["terms"] or 1, k), schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    asked = spark.createDataFrame(
        [(i, query["id"]) for i, query in enumerate(block)],
        StructType([StructField("query", LongType()), StructField("query_id", id_field.dataType)]),
    )
    return ranked.join(F.broadcast(asked), "query").select("query_id", "rank", "doc_id", "score")


def searcher(weights: np.ndarray, documents: int, length: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds the ``k`` best documents of a part for each row of ``weights`` (queries by terms).

    ``documents`` have ``length`` terms in all, repeats included.
    """
    exact = weights.sum(axis=1).max(initial=0) * 10**6 < EXACT_BELOW
    weights = weights.astype(np.float64 if exact else np.int64)

    def search_part(entries: pa.Table) -> pa.Table:
        of_documents = pc.is_null(entries["number"])
        found = entries.filter(of_documents)
        hits = entries.filter(pc.invert(of_documents)).combine_chunks()
        ids, n = pc.list_flatten(found["ids"]).combine_chunks(), pc.list_flatten(found["lengths"]).to_numpy()
        m = FIXED_SHARE + (100 - FIXED_SHARE) * n * documents // length
        by_m = np.argsort(m, kind="stable")
        place_of = np.empty_like(by_m)
        place_of[by_m] = np.arange(len(by_m))
        m, ids = m[by_m], ids.take(pa.array(by_m))
        by_id = np.empty_like(by_m)
        by_id[pc.sort_indices(ids).to_numpy()] = np.arange(len(by_m))
        number = hits["number"].to_numpy()[pc.list_parent_indices(hits["docs"]).to_numpy()]
        place, tf = place_of[pc.list_flatten(hits["docs"]).to_numpy()], pc.list_flatten(hits["tf"]).to_numpy().astype(np.int64)
        order = np.argsort(place, kind="stable")
        place, number, tf = place[order], number[order], tf[order]

        first = np.flatnonzero(np.diff(m, prepend=-1))
        borders = np.searchsorted(place, [*first, len(m)])
        strata = [stratum(m[at], number[a:b], tf[a:b], weights) for at, a, b in zip(first, borders, borders[1:])]
        bounds = np.array([bound for *_, bound in strata]).reshape(len(first), len(weights))
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))] * len(weights)
        least = np.ones(len(weights), dtype=np.int64)  # score that a further result needs
        for s in np.argsort(-bounds.max(axis=1, initial=0), kind="stable"):
            open_queries = np.flatnonzero(bounds[s] >= least)
            terms, column, impact, _ = strata[s]
            if not len(open_queries):
                continue
            end = first[s + 1] if s + 1 < len(first) else len(m)
            width = max(1, CELLS_AT_ONCE // len(terms))
            here = place[borders[s]:borders[s + 1]]
            for start in range(first[s], end, width):
                stop = min(start + width, end)
                a, b = np.searchsorted(here, [start, stop])
                impacts = np.zeros((len(terms), stop - start), dtype=weights.dtype)
                impacts[column[a:b], here[a:b] - start] = impact[a:b]
                scores = weights[np.ix_(open_queries, terms)] @ impacts
                good = scores >= least[open_queries, None]
                for q in np.flatnonzero(good.any(axis=1)):
                    query, new = open_queries[q], np.flatnonzero(good[q])
                    score = np.concatenate([found[query][0], scores[q, new].astype(np.int64)])
                    at = np.concatenate([found[query][1], new + start])
                    top = np.lexsort((by_id[at], -score))[:k]
                    found[query] = score[top], at[top]
                    if len(top) == k:
                        least[query] = score[top[-1]]
        queries = np.repeat(np.arange(len(weights), dtype=np.int32), [len(score) for score, _ in found])
        places = np.concatenate([at for _, at in found]) if found else np.empty(0, dtype=np.int64)
        scores = np.concatenate([score for score, _ in found]) if found else places
        return pa.table({"query": queries, "score": scores, "doc_id": ids.take(pa.array(places))})

    return search_part


def stratum(m: int, number: np.ndarray, tf: np.ndarray, weights: np.ndarray) -> tuple:
    """Terms of a stratum, each posting's term and impact, and a bound on every query's score."""
    counts, which = np.unique(tf, return_inverse=True)
    impact = (10**9 * counts // (1000 * counts + 8 * m))[which]
    terms, column = np.unique(number, return_inverse=True)
    greatest = np.zeros(len(terms), dtype=weights.dtype)
    np.maximum.at(greatest, column, impact.astype(weights.dtype))
    return terms, column, impact, weights[:, terms] @ greatest
