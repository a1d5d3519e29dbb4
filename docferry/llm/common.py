"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.session import new_work_dir

# Separators of the word pattern [^\x20\x09-\x0D]+, as a Java regular expression.
WORD_BREAK = r"[\x20\x09-\x0D]+"


_shared_with: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers. Spark sends it to each executor once."""
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(), os.path.basename(package))
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shared_with.add(context.applicationId)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read to the shared work folder, once, and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def growing(df: DataFrame) -> DataFrame:
    """Mark a side of a join that grows with the corpus, so that it is never broadcast and one plan serves every size."""
    return df.hint("merge")


# Share of a document that must be new text for it to be a document of its own, and not a copy of others.
OWN_SHARE = 0.1
# Documents that share less than this are never copies.
SHARED_BY_COPIES = 0.25


def new_text(parts: DataFrame, units: DataFrame, rows: DataFrame) -> DataFrame:
    """How much of each of the ``rows`` is neither shared nor an edited form of something shared: ``row``, ``new``.

    An edited unit still begins or ends like the original, so units with a ``head`` or ``tail`` of a shared part are old.
    """
    edges = parts.select(F.explode(F.array("head", "tail")).alias("edge")).distinct().withColumn("known", F.lit(True))
    compared = units.join(rows, "row", "left_semi").select("row", "own", "n", F.explode(F.array("head", "tail")).alias("edge"))
    old = compared.join(growing(edges), "edge", "left").groupBy("row", "own", "n").agg(F.count("known").alias("known"))
    return old.where("known = 0").groupBy("row").agg(F.sum("n").alias("new"))


def count_documents(parts: DataFrame, units: DataFrame, rows: DataFrame, *shared: str) -> DataFrame:
    """How many different documents have each shared part, named by the columns ``shared``.

    ``units`` has every unit of each ``row``: size ``n``, hash ``own``, and hashes of its first and last words, ``head`` and
    ``tail``. ``parts`` has those that are shared. ``rows`` has the ``size`` of each row and ``whole``, the hashes of all its
    units combined by exclusive or. Documents with new text differ by what is outside their shared parts, however short that
    is. Those without are copies of each other, known by a part that they share; few of them lack it, so they count as few.
    Returns ``all``, and ``alone``, the documents that are no such copies.
    """
    left = staged(parts.groupBy("row").agg(
        F.sum("n").alias("n"), F.bit_xor("own").alias("part"), F.min("own").alias("first")
    ).join(growing(rows.distinct()), "row"), "sharing-documents")
    like_copies = F.col("n") >= SHARED_BY_COPIES * F.col("size")
    # Written first, so that Spark knows the size of this list of rows and moves the units only if it is long.
    doubtful = staged(left.where(like_copies).select("row"), "possible-copies")
    left = left.join(growing(new_text(parts, units, doubtful)), "row", "left")
    alone = ~like_copies | F.coalesce(F.col("new") >= OWN_SHARE * F.col("size"), F.lit(False))
    document = F.when(alone, F.col("whole").bitwiseXOR(F.col("part"))).otherwise(F.col("first"))
    documents = left.select("row", alone.alias("alone"), document.alias("document"))
    having = parts.select("row", *shared).join(growing(documents), "row").select(*shared, "alone", "document").distinct()
    return having.groupBy(*shared).agg(F.count("*").alias("all"), F.count_if("alone").alias("alone"))


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than blank, tab and line breaks. Null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


# Texts handled at a time inside a task, so that long texts do not add up.
TEXTS_AT_ONCE = 256


def map_texts(
    docs: DataFrame,
    key: str,
    text: str,
    columns: str,
    start: Callable[[], Callable[[pa.Array, list[str]], list[pa.Array]]],
) -> DataFrame:
    """Run a function over small batches of keys and whole texts, in Python and without a shuffle.

    ``start`` runs once per task and returns the function; that returns its columns, the key first. ``columns``
    types those after the key. Null texts arrive empty. Other columns of ``docs`` are left out.
    """
    share_code(docs.sparkSession)
    picked = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))
    schema = StructType([picked.schema[0], *StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = start()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                out = describe(part.column(0), [t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(out, schema.names)

    return picked.mapInArrow(run, schema)
