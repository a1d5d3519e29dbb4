"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs. For every sample, each word draws from two gamma
distributions and a uniform one, seeded by the word and the sample alone, and the word with the least derived value
is taken together with the weight level it was taken at. Two texts take the same word at the same level with a
probability equal to their generalised Jaccard similarity: the sum of their smaller weights over the sum of their
larger ones. So the share of equal samples estimates that similarity.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from docferry.llm.common import TEXTS_AT_ONCE, map_texts, share_code

SAMPLES = 64
# Each sample is kept as a 16-bit number, so that different ones agree by chance once in 65,536 times.
SAMPLE_HEX = 4
LEVELS = 1 << 16
# Words drawn for at a time: bounds the memory that one long text takes.
WORDS_AT_ONCE = 4096
# The ordered table is cut into runs of about this many rows, or longer ones if there would be too many.
RUN_ROWS, MOST_RUNS = 1000, 5000


def _gamma_levels() -> np.ndarray:
    """The gamma distribution with shape 2 and scale 1 at ``LEVELS`` evenly spread probabilities."""
    p, x = (np.arange(LEVELS) + 0.5) / LEVELS, np.linspace(1e-4, 30, 2_000_000)
    return np.interp(p, 1 - np.exp(-x) * (1 + x), x)


class Sampler:
    def __init__(self, samples: int = SAMPLES, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.mix = rng.integers(1 << 62, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
        gamma = _gamma_levels()
        self.rate, self.log_size = gamma.astype(np.float32), np.log(gamma).astype(np.float32)
        self.samples = samples

    def fingerprint(self, text: str) -> str:
        """Samples of a text's words, 4 hexadecimal digits each; of a text without words, all zero."""
        counts = Counter(text.split())
        words = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in counts), np.uint64, len(counts))
        weights = np.fromiter(counts.values(), np.float32, len(counts))
        best, taken = np.full(self.samples, np.inf, np.float32), np.zeros(self.samples, np.uint64)
        for at in range(0, len(words), WORDS_AT_ONCE):
            self._take(words[at : at + WORDS_AT_ONCE], weights[at : at + WORDS_AT_ONCE], best, taken)
        return (taken >> np.uint64(48)).astype(">u2").tobytes().hex()

    def _take(self, words: np.ndarray, weights: np.ndarray, best: np.ndarray, taken: np.ndarray) -> None:
        """Update the least value and the sample taken so far with these words."""
        bits = words[:, None] * self.mix
        bits ^= bits >> np.uint64(32)
        draws = (bits * np.uint64(0x9E3779B97F4A7C15)).view(np.uint16).reshape(*bits.shape, 4)
        rate, shift = self.rate[draws[..., 3]], draws[..., 1] * np.float32(1 / LEVELS)
        level = np.floor(np.log(weights)[:, None] / rate + shift)
        value = self.log_size[draws[..., 2]] - rate * (level - shift + 1)
        least, k = value.argmin(axis=0), np.arange(self.samples)
        better = value[least, k] < best
        chosen = bits[least, k] + level[least, k].astype(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        taken[better] = (chosen * np.uint64(0x9E3779B97F4A7C15))[better]
        best[better] = value[least, k][better]


def likeness(a: str, b: str) -> float:
    """The share of equal samples of two fingerprints."""
    x, y = np.frombuffer(bytes.fromhex(a), ">u2"), np.frombuffer(bytes.fromhex(b), ">u2")
    return float((x == y).mean())


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the ``fingerprint`` of every row. Null and blank texts have no words and fingerprint zero."""

    def start():
        sampler = Sampler()
        return lambda keys, texts: [keys, pa.array([sampler.fingerprint(t) for t in texts])]

    return map_texts(docs, key, text, "fingerprint string", start)


def in_runs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Cut a table, in descending order of its integer key, into runs that also hold the row after their last.

    Returns ``run``, ``extra`` (true for a row that only serves as the successor), ``place``, the key and the text,
    partitioned by run and sorted. The last run ends with the table's first row. Only rows at the borders are sent
    twice. Null keys come last.
    """
    ordered = docs.select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))).alias("place"),
        F.col(key).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    runs = min(MOST_RUNS, docs.count() // RUN_ROWS) or 1
    shares = [i / runs for i in range(1, runs)]
    cuts = ordered.agg(F.percentile_approx("place", shares, 20 * runs)).first()[0] if shares else None
    borders = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def run_of(place: pd.Series) -> pd.Series:
        return pd.Series(len(borders) - np.searchsorted(borders, place.to_numpy(np.int64)), dtype="int32")

    placed = ordered.withColumn("run", run_of("place")).withColumn("extra", F.lit(False))
    tops = ordered.select("place").withColumn("run", run_of("place")).groupBy("run").agg(F.max("place").alias("place"))
    tops = tops.orderBy("run").collect()  # one row per run
    serves = [(top["place"], tops[i - 1]["run"]) for i, top in enumerate(tops)]
    serves = F.broadcast(docs.sparkSession.createDataFrame(serves, "place bigint, run int"))
    extra = ordered.join(serves, "place").withColumn("extra", F.lit(True))
    return placed.unionByName(extra).repartition("run").sortWithinPartitions("run", "extra", F.desc("place"))


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, a copy of it whose end comes from another text, and compare them.

    The next document is the one with the next smaller key; after the last comes the first. In the edited copy, the
    last half of the characters, rounded down, gives way to as many from the start of the next document, or all if
    it has fewer. Returns the key, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: the likeness to the edited copy and to the next document.

    Null texts are empty. Texts without words all have one fingerprint. Rows with equal keys follow each other in any
    order; null keys come last. A single row is its own successor. An empty table gives an empty result.
    """
    share_code(docs.sparkSession)
    schema = StructType([
        StructField(key, docs.schema[key].dataType),
        *StructType.fromDDL(
            "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double"
        ),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, last = Sampler(), None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, out = batch.slice(at, TEXTS_AT_ONCE), []
                columns = (part.column(c).to_pylist() for c in ("run", "extra", "key", "text"))
                for number, extra, one, body in zip(*columns):
                    own = sampler.fingerprint(body)
                    if last and last[0] == number:
                        _, previous, before, signed = last
                        half = len(before) // 2
                        edited = before[: len(before) - half] + body[:half]
                        changed = sampler.fingerprint(edited)
                        digest = hashlib.sha256(edited.encode()).hexdigest()
                        near = likeness(signed, changed), likeness(signed, own)
                        out.append((previous, len(before), digest, signed, changed, *near))
                    last = None if extra else (number, one, body, own)
                if out:
                    types = [part.column("key").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), types)], schema.names
                    )

    return in_runs(docs, key, text).mapInArrow(run, schema)
