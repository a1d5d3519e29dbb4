"""Text quality by a vote among the most similar labelled texts.

A text is described in two ways: by its wording, that is, how often short runs of letters occur within and across its
words, and by its form, runs of character kinds: capital, small letter, digit, blank, or the very symbol. Latent-semantic
analysis reduces each to a short vector, and the similarity of two texts is a weighted mean of both. The vectors of the labelled texts are sent
to all tasks; each text is compared with every one of them, a block at a time, and the labels of the nearest count by
their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.common import map_texts

RUN = 4
FEATURES = 2048
DIMENSIONS = 64
WORDING = 0.2  # weight of the wording in the similarity of two texts
NEIGHBOURS = 5
SHARPNESS = 16  # power of the similarity that weighs a neighbour's label


def _kinds() -> np.ndarray:
    """The kind of each byte: 1 capital, 2 small letter or part of a non-ASCII character, 3 digit, else the byte."""
    kinds = np.arange(256, dtype=np.uint32)
    for first, last, kind in (("A", "Z", 1), ("a", "z", 2), ("0", "9", 3)):
        kinds[ord(first) : ord(last) + 1] = kind
    kinds[128:] = 2
    return kinds


def _letters() -> np.ndarray:
    """Each byte itself, with capitals as small letters and line breaks as blanks."""
    letters = np.arange(256, dtype=np.uint32)
    letters[ord("A") : ord("Z") + 1] += 32
    letters[ord("\t") : ord("\r") + 1] = ord(" ")
    return letters


VIEWS = (_kinds(), _letters())


def run_counts(text: str) -> np.ndarray:
    """Hashed counts of the runs of ``RUN`` characters in a text: first by their kinds, then by their letters."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.concatenate([_counts(view[data]) for view in VIEWS])


def _counts(kinds: np.ndarray) -> np.ndarray:
    n = max(0, len(kinds) - RUN + 1)
    runs = np.zeros(n, np.uint32)
    for i in range(RUN):
        runs = runs * np.uint32(0x9E3779B1) + kinds[i : i + n] + np.uint32(1)
    return np.bincount((runs * np.uint32(0x85EBCA6B)) >> np.uint32(21), minlength=FEATURES)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Labelled vectors (``known``, ``labels``) and what turns counts into such vectors, for each view of a text."""

    rarity: list[np.ndarray]
    axes: list[np.ndarray]
    known: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Neighbours:
        model = cls([], [], np.empty(0), labels.astype(np.float32))
        for own in np.split(counts, len(VIEWS), axis=1):
            model.rarity.append((np.log(len(own) / (1 + (own > 0).sum(axis=0))) + 1).astype(np.float32))
            x = _unit(np.log1p(own.astype(np.float32)) * model.rarity[-1])
            model.axes.append(np.linalg.eigh(x.T @ x)[1][:, -DIMENSIONS:].astype(np.float32))
        model.known = model.vectors(counts)
        return model

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Vectors whose products are the similarities."""
        views = zip(np.split(counts, len(VIEWS), axis=1), self.rarity, self.axes, (1 - WORDING, WORDING))
        return np.hstack([
            _unit(np.log1p(own.astype(np.float32)) * rarity @ axes) * np.float32(weight**0.5) for own, rarity, axes, weight in views
        ])

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each row of counts; higher if the nearest labelled texts have label 1."""
        near = self.vectors(counts) @ self.known.T
        k = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(near, best, axis=1), 1e-3, 1).astype(np.float64) ** SHARPNESS
        return np.clip((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def train(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int = 4000, key: str = "doc_id", text: str = "text"
) -> Neighbours | None:
    """Learn from labelled documents, at most ``max_examples``, picked by the hash of their key.

    ``label`` is 0 or 1; rows with a null are left out. None if no labelled document is there.
    """
    known = labels.select(key, F.col(label).cast("int").alias("label")).dropna()
    picked = known.orderBy(F.xxhash64(key), key).limit(max_examples)

    def start():
        return lambda keys, texts: [keys, pa.array([np.minimum(run_counts(t), 65_535).astype("<u2").tobytes() for t in texts])]

    chosen = docs.select(key, text).join(F.broadcast(picked.select(key)), key, "left_semi")
    rows = map_texts(chosen, key, text, "counts binary", start).join(picked, key).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(key, ignore_index=True)
    counts = np.frombuffer(b"".join(rows["counts"]), "<u2").reshape(len(rows), -1)
    return Neighbours.fit(counts, rows["label"].to_numpy())


def score(docs: DataFrame, model: Neighbours | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the ``score`` of every row, from 0 to 1.

    Null and empty texts have no runs and are equally far from all examples. Without a model every score is 0.5.
    Repeated rows get equal scores. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # max_examples short vectors

    def start():
        def run(keys: pa.Array, texts: list[str]) -> list[pa.Array]:
            if shared.value is None:
                return [keys, pa.array(np.full(len(texts), 0.5))]
            return [keys, pa.array(shared.value.score(np.array([run_counts(t) for t in texts])).astype(float))]

        return run

    return map_texts(docs, key, text, "score double", start)
