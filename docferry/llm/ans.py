"""Token files compressed with a static range asymmetric numeral system.

A token folder holds two Parquet tables:

``frequencies``
    One row per token id with its share of ``2 ** SCALE_BITS``, counted over the whole corpus. All blocks share it.
``blocks``
    One row per block of whole documents, in ascending order of their keys: part files in order, rows in order. Token
    ``i`` of a block belongs to lane ``i % LANES``; each lane is a coder of its own and all write to one stream of
    32-bit words, so a step codes or decodes a token of every lane at once.

Every block can be read on its own: it stores its documents, the place of its first token in the part, a checksum,
and the lanes' states every ``CHECKPOINT_STEPS`` steps, from which reading can start in its middle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.common import TEXTS_AT_ONCE, map_texts, share_code, staged
from docferry.llm.token_pieces import TOKEN_BYTES, library_encoder
from docferry.session import new_work_dir

SCALE_BITS = 20
LANES = 512
CHECKPOINT_STEPS = 256
# A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 19
# States stay in [2**31, 2**63): a word of 32 bits moves between state and stream when they would leave it.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)

BLOCK_COLUMNS = (
    "part int, start bigint, lengths array<bigint>, n_tokens bigint, ids_crc32 bigint, "
    "states binary, offsets array<bigint>, words binary"
)


@dataclass
class Frequencies:
    """Token ids with their shares of ``2 ** SCALE_BITS``; every id that occurs has one of at least 1."""

    ids: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Frequencies:
        """Shares in proportion to the counts. Holds up to half of ``2 ** SCALE_BITS`` different ids."""
        room = (1 << SCALE_BITS) - len(ids)
        if room < len(ids):
            raise ValueError(f"{len(ids)} different ids are too many for {SCALE_BITS} bits")
        exact = np.asarray(counts, float) / max(1, np.sum(counts)) * room
        shares = exact.astype(np.int64) + 1
        order = np.lexsort((ids, exact.astype(np.int64) - exact))
        shares[order[: (1 << SCALE_BITS) - shares.sum()]] += 1
        return cls(np.asarray(ids, np.int64), shares)

    def tables(self) -> Coder:
        return Coder(self)


class Coder:
    def __init__(self, frequencies: Frequencies):
        ids, shares = frequencies.ids, frequencies.shares.astype(np.uint64)
        self.ids = ids.astype("<u4")
        self.place = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.int64)
        self.place[ids] = np.arange(len(ids))
        self.share = shares
        self.first = np.cumsum(shares) - shares
        self.at_slot = np.repeat(np.arange(len(ids)), frequencies.shares)
        self.filler = int(shares.argmax()) if len(ids) else 0

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[int], bytes]:
        """States at the checkpoints, the words before each, and the words."""
        steps = -(-len(ids) // LANES)
        places = np.full(steps * LANES, self.filler)
        places[: len(ids)] = self.place[ids]
        places = places.reshape(steps, LANES)
        state = np.full(LANES, LOW)
        words, saved, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            share = self.share[places[step]]
            full = state >= share << np.uint64(63 - SCALE_BITS)
            if full.any():
                words.append(state[full].astype("<u4"))
                written += len(words[-1])
                state[full] >>= WORD
            rounds, rest = np.divmod(state, share)
            state = (rounds << np.uint64(SCALE_BITS)) + rest + self.first[places[step]]
            if step % CHECKPOINT_STEPS == 0:
                saved.append((state.copy(), written))
        states = b"".join(s.astype("<u8").tobytes() for s, _ in reversed(saved))
        offsets = [written - at for _, at in reversed(saved)]
        return states, offsets, b"".join(w.tobytes() for w in reversed(words))

    def decode(self, n_tokens: int, states: bytes, offsets: list[int], words: bytes, checkpoint: int = 0) -> np.ndarray:
        """The ids from a checkpoint to the end of the block."""
        stream = np.frombuffer(words, "<u4").astype(np.uint64)
        state = np.frombuffer(states, "<u8").reshape(-1, LANES)[checkpoint].astype(np.uint64)
        at, first = int(offsets[checkpoint]), checkpoint * CHECKPOINT_STEPS
        steps = -(-n_tokens // LANES)
        places = np.empty((steps - first, LANES), np.int64)
        slots = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(steps - first):
            slot = state & slots
            place = places[step] = self.at_slot[slot]
            state = self.share[place] * (state >> np.uint64(SCALE_BITS)) + slot - self.first[place]
            empty = np.flatnonzero(state < LOW)
            if len(empty):
                state[empty] = state[empty] << WORD | stream[at : at + len(empty)]
                at += len(empty)
        return self.ids[places.ravel()[: n_tokens - first * LANES]]


def tokenize(docs: DataFrame, vocabulary_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's ids (``ids``, see ``_narrow``) and their number, with ``end_id`` after the last."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, a few MB
    end = int(end_id).to_bytes(TOKEN_BYTES, "little")

    def start():
        encode = library_encoder(vocabulary.value)

        def run(keys: pa.Array, texts: list[str]) -> list[pa.Array]:
            ids = [i + end for i in encode(texts)]
            lengths = pa.array([len(i) // TOKEN_BYTES for i in ids], pa.int64())
            return [keys, lengths, pa.array([_narrow(i) for i in ids], pa.binary())]

        return run

    return map_texts(docs, key, text, "n_tokens bigint, ids binary", start)


def _narrow(ids: bytes) -> bytes:
    """Ids as two bytes each if all of a document's fit, else four. Its number of tokens tells which."""
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else ids


def _ids_of(stored: bytes, n_tokens: int) -> np.ndarray:
    return np.frombuffer(stored, f"<u{len(stored) // n_tokens}")


def write_tokens(tokens: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write tokenized documents (see ``tokenize``) as a token folder, in ascending order of ``key``.

    Null keys come first, and rows with equal keys stand next to each other. An empty table gives a folder without
    blocks. ``tokens`` is read twice and so should be a stored table.
    """

    share_code(tokens.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = map(_ids_of, some.column("ids").to_pylist(), some.column("n_tokens").to_pylist())
                own = np.bincount(np.concatenate(list(ids)))
                if len(own) > len(counts):
                    counts = np.pad(counts, (0, len(own) - len(counts)))
                counts[: len(own)] += own
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    counted = tokens.select("ids", "n_tokens").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    table = counted.orderBy("id").toPandas()  # one row per vocabulary entry
    frequencies = Frequencies.from_counts(table["id"].to_numpy(np.int64), table["n"].to_numpy(np.int64))
    spark = tokens.sparkSession
    stored = pd.DataFrame({"id": frequencies.ids, "share": frequencies.shares})
    spark.createDataFrame(stored, "id bigint, share bigint").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)
    key_type = tokens.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value.tables()
        part, start, keys, held, n = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            states, offsets, words = coder.encode(ids)
            row = [keys, part, start, [len(h) for h in held], n, zlib.crc32(ids.tobytes()), states, offsets, words]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, fields)], fields.names)

        for batch in batches:
            fields = pa.schema([
                ("keys", pa.list_(batch.column(0).type)), ("part", pa.int32()), ("start", pa.int64()),
                ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                ("states", pa.binary()), ("offsets", pa.list_(pa.int64())), ("words", pa.binary()),
            ])
            for one, ids, length in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                keys.append(one)
                held.append(_ids_of(ids.as_py(), length).astype("<u4"))
                n += len(held[-1])
                if n >= BLOCK_TOKENS:
                    yield block()
                    start, keys, held, n = start + n, [], [], 0
        if held:
            yield block()

    ordered = tokens.select(key, "ids", "n_tokens").repartitionByRange(key).sortWithinPartitions(key, F.xxhash64("ids"))
    ordered.mapInArrow(encode, f"keys array<{key_type}>, {BLOCK_COLUMNS}").write.parquet(f"{path}/blocks")


def read_tokens(spark, path: str, key: str = "doc_id") -> DataFrame:
    """Read a token folder back: the key, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    Raises an error if a block does not match its checksum.
    """
    return _documents(spark, path, key, "ids array<bigint>", lambda ids: ids.tolist())


def read_digests(spark, path: str, key: str = "doc_id") -> DataFrame:
    """Like ``read_tokens`` but with ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""
    return _documents(spark, path, key, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.tobytes()))


def _documents(spark, path: str, key: str, column: str, describe) -> DataFrame:
    share_code(spark)
    table = spark.read.parquet(f"{path}/frequencies").orderBy("id").toPandas()
    shared = spark.sparkContext.broadcast(Frequencies(table["id"].to_numpy(), table["share"].to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one row per part file
    before = dict(zip((p["part"] for p in parts), np.cumsum([0, *(p["n"] for p in parts)]).tolist()))
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value.tables()
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "keys"}
                ids = coder.decode(row["n_tokens"], row["states"], row["offsets"], row["words"])
                if zlib.crc32(ids.tobytes()) != row["ids_crc32"]:
                    raise ValueError(f"block at token {row['start']} of part {row['part']} is damaged")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                out = [describe(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("keys")[i].values,
                    pa.array(starts + row["start"] + before[row["part"]]),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array(out),
                ], [key, "start", "n_tokens", column.split()[0]])

    return blocks.mapInArrow(decode, f"`{key}` {key_type}, start bigint, n_tokens bigint, {column}")


def store_corpus(docs: DataFrame, vocabulary_path: str, end_id: int = 0, path: str | None = None) -> str:
    """Tokenize whole documents and write them as a token folder, by default a new one in the shared work folder.

    Null texts count as empty and hold ``end_id`` alone. Returns the folder.
    """
    path = path or new_work_dir(docs.sparkSession, "token-files")
    write_tokens(staged(tokenize(docs, vocabulary_path, end_id), "tokenized"), path)
    return path
