"""Toxicity by a chain of linear classifiers.

Each category has a logistic model over the words of a text and over the probabilities of the categories before it in
the chain. A model would trust the earlier ones too much if it saw their probabilities for texts they were trained
on. So those come from models that were trained without the text's fold.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.common import TEXTS_AT_ONCE, map_texts, share_code

FEATURES = 1 << 20
WORD = re.compile(r"[^\W\d_]+")
# Word beginnings of these lengths stand for inflected and compound forms.
STEMS = (4, 5, 6)
# A feature is used if it occurs in this many examples, and with the category this many standard deviations more
# often than chance.
MIN_EXAMPLES, MIN_SURPLUS = 3, 3.0


def features(text: str) -> np.ndarray:
    """Hashed words and word beginnings of a text, each once."""
    words = set(WORD.findall(text.lower()))
    stems = {f"{w[:n]}-" for w in words for n in STEMS if len(w) > n}
    hashes = np.fromiter((zlib.crc32(w.encode()) for w in words | stems), np.uint32)
    return np.unique(hashes % np.uint32(FEATURES)).astype(np.int32)


@dataclass
class Model:
    """A logistic model: used features in order, and weights for them, the earlier categories and the offset."""

    used: np.ndarray
    weights: np.ndarray

    @staticmethod
    def table(used: np.ndarray, sets: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        x = np.zeros((len(sets), len(used) + earlier.shape[1] + 1), np.float32)
        for row, own in zip(x, sets):
            at = np.searchsorted(used, own)
            at[at == len(used)] = 0
            row[at[used[at] == own] if len(used) else []] = 1
        x[:, len(used) : -1], x[:, -1] = earlier, 1
        return x

    @classmethod
    def fit(cls, sets: list[np.ndarray], earlier: np.ndarray, truth: np.ndarray, passes: int = 200) -> Model:
        """Fit by gradient steps, each scaled by the past gradients. Both classes weigh the same."""
        share = float(np.clip(truth.mean(), 1e-3, 1 - 1e-3))
        n, n_true = np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32)
        for own, true in zip(sets, truth):
            n[own] += 1
            n_true[own] += true
        surplus = (n_true - n * share) / np.sqrt(n * share * (1 - share) + 0.5)
        used = np.flatnonzero((surplus > MIN_SURPLUS) & (n >= MIN_EXAMPLES)).astype(np.int32)
        x = cls.table(used, sets, earlier)
        importance = np.where(truth == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / len(truth)
        weights, past = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-12, np.float32)
        for _ in range(passes):
            slope = ((logistic(x @ weights) - truth) * importance).astype(np.float32) @ x + 1e-4 * weights
            past += slope**2
            weights -= 0.5 * slope / np.sqrt(past)
        return cls(used, weights)

    def probability(self, sets: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return logistic(self.table(self.used, sets, earlier) @ self.weights)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Chain:
    categories: list[str]
    models: list[Model]

    @classmethod
    def fit(cls, categories: list[str], sets: list[np.ndarray], truth: np.ndarray, folds: int = 4) -> Chain:
        """``truth`` has a column of 0 and 1 per category. Texts are dealt to the folds in turn."""
        fold = np.arange(len(sets)) % folds
        earlier, models = np.zeros((len(sets), 0), np.float32), []
        for k in range(len(categories)):
            models.append(Model.fit(sets, earlier, truth[:, k]))
            unseen = np.zeros(len(sets), np.float32)
            for held in range(folds) if k + 1 < len(categories) else []:
                inside, outside = np.flatnonzero(fold == held), np.flatnonzero(fold != held)
                if len(inside) and len(outside):
                    model = Model.fit([sets[i] for i in outside], earlier[outside], truth[outside, k])
                    unseen[inside] = model.probability([sets[i] for i in inside], earlier[inside])
            earlier = np.column_stack([earlier, unseen])
        return cls(categories, models)

    def probabilities(self, sets: list[np.ndarray]) -> np.ndarray:
        """A column per category."""
        known = np.zeros((len(sets), 0), np.float32)
        for model in self.models:
            known = np.column_stack([known, model.probability(sets, known)])
        return known


def train(
    docs: DataFrame, labels: DataFrame, categories: list[str], max_examples: int = 8000,
    key: str = "doc_id", text: str = "text",
) -> Chain:
    """Train a chain on labelled documents, at most ``max_examples``, picked by the hash of their key.

    ``labels`` has the key and a column of 0 and 1 per category, in the order of the chain. Rows with nulls are left
    out. Without any examples, every text gets a probability of one half.
    """
    known = labels.select(key, *[F.col(c).cast("int") for c in categories]).dropna()
    picked = known.orderBy(F.xxhash64(key), key).limit(max_examples)

    def start():
        return lambda keys, texts: [keys, pa.array([features(t).tobytes() for t in texts])]

    chosen = docs.select(key, text).join(F.broadcast(picked.select(key)), key, "left_semi")
    rows = map_texts(chosen, key, text, "features binary", start).join(picked, key).toPandas()
    if rows.empty:
        empty = np.zeros(0, np.int32)
        return Chain(categories, [Model(empty, np.zeros(k + 1, np.float32)) for k in range(len(categories))])
    rows = rows.sort_values(key, ignore_index=True)
    sets = [np.frombuffer(ids, np.int32) for ids in rows["features"]]
    return Chain.fit(categories, sets, rows[categories].to_numpy(np.float32))


def score(docs: DataFrame, chain: Chain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the probability of each category, in a column of its name, for every row.

    Null and empty texts are scored by the offset alone. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def start():
        def run(keys: pa.Array, texts: list[str]) -> list[pa.Array]:
            found = shared.value.probabilities([features(t) for t in texts])
            return [keys, *(pa.array(column.astype(float)) for column in found.T)]

        return run

    return map_texts(docs, key, text, ", ".join(f"`{c}` double" for c in chain.categories), start)


def drop(docs: DataFrame, chain: Chain, category: str, limit: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose probability of ``category`` lies below ``limit``, unchanged and without a shuffle."""
    share_code(docs.sparkSession)
    shared, number = docs.sparkSession.sparkContext.broadcast(chain), chain.categories.index(category)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                sets = [features(t or "") for t in part.column(at).to_pylist()]
                yield part.filter(pa.array(shared.value.probabilities(sets)[:, number] < limit))

    return docs.mapInArrow(run, docs.schema)
