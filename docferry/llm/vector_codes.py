"""Short codes for vectors: each vector is cut into parts, and each part is named by the nearest entry of a codebook.

Codebooks are learned by rounds of assigning all parts and averaging them, in whole numbers, so that results don't
depend on how rows are dealt to tasks. Each round is one pass in which a task adds up its own rows; only sums of the size
of the codebooks go to the driver.

The nearest entry is found with a tree of split points (GNAT). Each split point knows, for every subtree, the range of
its distances to the entries there. By the triangle inequality, a vector's distances to the split points rule out whole
subtrees. Distances are rounded so that a subtree goes only if all of it is farther than the best entry found, and the
entries left are compared by whole squared distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.llm.common import growing, share_code, staged

SCALE = 4096
# Scaled components beyond this are set to it, so that squared distances fit 64 bits.
GREATEST = 2**27
# Split points of a node, and entries up to which a node is not split.
DEGREE = 4
LEAF = 4
# Relative error that distances are allowed for, many times that of a square root.
ROUNDING = 1e-14
# Labels up to which their totals are sent to every task.
LABELS_SENT = 100_000


@dataclass
class Node:
    """Split points of a set of entries, and the subtrees of the entries nearest to each.

    ``low[i, j]`` and ``high[i, j]`` bound the distances of split point ``i`` to the entries of subtree ``j``.
    """

    splits: np.ndarray
    subtrees: list[Node]
    low: np.ndarray
    high: np.ndarray


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Whole squared distances of every point to every entry."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def build_tree(entries: np.ndarray, members: np.ndarray) -> Node:
    """The tree over ``members``, numbers of ``entries``. Each further split point is the farthest from those before."""
    none = np.empty((0, 0))
    if len(members) <= LEAF:
        return Node(members, [], none, none)
    to_all = squares(entries[members], entries[members])
    chosen = [0]
    while len(chosen) < DEGREE:
        chosen.append(int(to_all[chosen].min(axis=0).argmax()))
    chosen = list(dict.fromkeys(chosen))  # equal entries add no split point
    rest = np.setdiff1d(np.arange(len(members)), chosen)
    nearest = to_all[np.ix_(chosen, rest)].argmin(axis=0)
    groups = [rest[nearest == j] for j in range(len(chosen))]
    groups = [group for group in groups if len(group)]
    ranges = [np.sqrt(to_all[np.ix_(chosen, group)]) for group in groups]
    return Node(
        members[chosen],
        [build_tree(entries, members[group]) for group in groups],
        np.stack([r.min(axis=1) for r in ranges], axis=1) * (1 - ROUNDING),
        np.stack([r.max(axis=1) for r in ranges], axis=1) * (1 + ROUNDING),
    )


def nearest_entries(tree: Node, entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point; of equally near ones, the lowest number."""
    number = np.full(len(points), len(entries))
    square = np.full(len(points), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        to_splits = squares(points[rows], entries[node.splits])
        for column, split in enumerate(node.splits):
            found = to_splits[:, column]
            nearer = (found < square[rows]) | (found == square[rows]) & (split < number[rows])
            number[rows[nearer]], square[rows[nearer]] = split, found[nearer]
        distance = np.sqrt(to_splits)
        for j, subtree in enumerate(node.subtrees):
            least = np.maximum(
                node.low[:, j] - distance * (1 + ROUNDING), distance * (1 - ROUNDING) - node.high[:, j]
            ).max(axis=1)
            left = rows[least <= np.sqrt(square[rows]) * (1 + ROUNDING)]
            if len(left):
                visit(subtree, left)

    visit(tree, np.arange(len(points)))
    return number, square


class Codebooks:
    """The codebook of each part of a vector, with its tree."""

    def __init__(self, entries: list[np.ndarray]):
        self.entries = entries
        self.trees = [build_tree(part, np.arange(len(part))) for part in entries]
        self.borders = np.cumsum([0, *(part.shape[1] for part in entries)])

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part: the vectors' parts, the entries nearest to them, and their squared distances."""
        for tree, entries, start, end in zip(self.trees, self.entries, self.borders, self.borders[1:]):
            points = vectors[:, start:end]
            yield points, *nearest_entries(tree, entries, points)

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        text = ",".join(str(x) for part in self.entries for x in part.ravel())
        return hashlib.sha256(text.encode()).hexdigest()


def scaled(vectors: DataFrame, id: str, vector: str, label: str) -> DataFrame:
    """Vectors in whole numbers, without those that are null or have null or non-finite components."""
    x = F.col("vector")
    kept = vectors.select(F.col(f"`{id}`").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector"))
    kept = kept.where(x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))  # NaN is greater
    whole = F.transform(x, lambda c: F.greatest(F.lit(-GREATEST), F.least(F.lit(GREATEST), F.floor(c.cast("double") * SCALE))))
    return kept.select("id", "label", whole.cast("array<int>").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def learn(rows: DataFrame, parts: int, size: int, rounds: int) -> Codebooks:
    """Codebooks of ``size`` entries that start as the vectors with the least ids."""
    start = np.array([r["vector"] for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(size).collect()])
    borders = [start.shape[1] * i // parts for i in range(parts + 1)]
    books = Codebooks([start[:, a:b] for a, b in zip(borders, borders[1:])])
    for _ in range(rounds):
        totals = rows.select("vector").mapInArrow(adder(books), "part int, entry int, position int, total long, members long")
        sums = totals.groupBy("part", "entry", "position").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")
        )
        entries = [part.copy() for part in books.entries]
        for r in sums.collect():  # one row per component of the codebooks
            entries[r["part"]][r["entry"], r["position"]] = int(r["total"]) // r["members"]
        books = Codebooks(entries)
    return books


def adder(books: Codebooks):
    """A function that adds up, over all batches of a task, the parts assigned to each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(part.shape, dtype=np.int64) for part in books.entries]
        members = [np.zeros(len(part), dtype=np.int64) for part in books.entries]
        for batch in batches:
            if batch.num_rows:
                for part, (points, number, _) in enumerate(books.assign(matrix(batch.column(0)))):
                    np.add.at(totals[part], number, points)
                    np.add.at(members[part], number, 1)
        for part, total in enumerate(totals):
            entry, position = np.nonzero(np.broadcast_to(members[part][:, None] > 0, total.shape))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(entry), part), pa.int32()), "entry": pa.array(entry, pa.int32()),
                "position": pa.array(position, pa.int32()), "total": total[entry, position], "members": members[part][entry],
            })

    return add


def encode(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", label: str = "label",
           parts: int = 8, size: int = 16, rounds: int = 6) -> DataFrame:
    """The code of every vector: ``id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    A code has two hex digits for each part. ``error`` sums the squared distances between parts and entries, and
    ``label_error`` the errors of all vectors with an equal label, nulls together. Left out are vectors that are null, have
    null or non-finite components, or differ in length from the one with the least id. Repeated rows count each time. With
    fewer vectors than ``size``, codebooks are smaller; without any, the result is empty. Components beyond 32,768 count
    as that.
    """
    if size > 256:
        raise ValueError("two hex digits name at most 256 entries")
    spark = vectors.sparkSession
    share_code(spark)
    rows = staged(scaled(vectors, id, vector, label), "vectors")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector").alias("length")).first()
    if first is None or first["length"] == 0:
        return spark.createDataFrame([], StructType([vectors.select(F.col(f"`{id}`")).schema[0], *StructType.fromDDL(
            "code string, error long, label_error long, codebooks_sha256 string")]))
    rows = rows.where(F.size("vector") == first["length"])
    books = learn(rows, parts, size, rounds)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = list(books.assign(matrix(batch.column("vector"))))
                codes = np.stack([number for _, number, _ in found], axis=1).astype(np.uint8)
                errors = sum(square for *_, square in found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)],
                    ["id", "label", "code", "error"],
                )

    schema = StructType([rows.schema["id"], rows.schema["label"], *StructType.fromDDL("code string, error long")])
    coded = staged(rows.mapInArrow(name, schema), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    few = totals.limit(LABELS_SENT + 1).count() <= LABELS_SENT
    joined = coded.join(F.broadcast(totals) if few else growing(totals), F.col("label").eqNullSafe(F.col("of")))
    return joined.select(
        F.col("id").alias(id), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
