"""Packing of tokenized documents into training sequences by sums of squares.

A document goes to the open sequence that leaves the least sum of squares, taken over all gap sizes, of the number
of open sequences with that gap. That keeps gaps of all sizes in stock. Long pieces are placed first, and a new
sequence is opened only when no open one has room.

Pieces are dealt at random into groups of about ``GROUP_PIECES`` and each group is packed on its own. Such a group
wastes less than a sequence or two, so splitting the work costs well under a thousandth of the space.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.common import map_texts, share_code, staged
from docferry.llm.token_pieces import TOKEN_BYTES, library_encoder

GROUP_PIECES = 20_000
PIECE_COLUMNS = "piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones, with a shorter one before them if it does not come out even."""
    first = n_tokens % capacity
    return [first] * bool(first) + [capacity] * (n_tokens // capacity)


def tokenized_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int,
    end_id: int = 0,
    with_ids: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    One row per piece: the key, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and the
    checksum of its ids, and with ``with_ids`` the ids. A null text counts as empty and gives one piece of one id.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, a few MB
    end = int(end_id).to_bytes(TOKEN_BYTES, "little")

    def start():
        encode = library_encoder(vocabulary.value)

        def run(keys: pa.Array, texts: list[str]) -> list[pa.Array]:
            rows, ids = [], []
            for i, own in enumerate(encode(texts)):
                own, at = own + end, 0
                for piece, length in enumerate(cut_lengths(len(own) // TOKEN_BYTES, capacity)):
                    part = own[at * TOKEN_BYTES : (at + length) * TOKEN_BYTES]
                    rows.append((i, piece, at, length, zlib.crc32(part)))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<u4").astype(np.int32))
                    at += length
            of, piece, at, length, crc = map(pa.array, zip(*rows))
            return [keys.take(of), piece.cast(pa.int32()), at, length, crc, *([pa.array(ids)] if with_ids else [])]

        return run

    return map_texts(docs, key, text, PIECE_COLUMNS + ", ids array<int>" * with_ids, start)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece. Lengths lie between 1 and ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]  # by gap
    number = np.zeros(capacity + 1, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        here = number[length:capacity]
        if here.any():
            # One sequence moves from its gap to the smaller one; filled sequences no longer count.
            change = 2 * (number[: capacity - length] - here) + 2
            change[0] = 1 - 2 * here[0]
            change[here == 0] = np.iinfo(np.int64).max
            gap = length + int(change.argmin())
            chosen = open_with[gap].pop()
            number[gap] -= 1
        else:
            gap, chosen, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > length:
            open_with[gap - length].append(chosen)
            number[gap - length] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Place pieces in sequences of at most ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    ``pieces`` needs the key, ``piece`` and ``length``; other columns go through unchanged. It is read twice and so
    should be a stored table. Repeated rows each get a place of their own. Sequence numbers are unique but have gaps.
    """
    share_code(pieces.sparkSession)
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    kept = pieces.select(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([key, "piece"], kind="stable", ignore_index=True)
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        number = int(rows.pop("pack_group").iloc[0]) << 32
        return rows.assign(sequence_id=sequence + number, offset=offset)

    dealt = kept.withColumn("pack_group", F.pmod(F.xxhash64(key, "piece", "length"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(group, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize documents and pack their pieces: see ``tokenized_pieces`` and ``pack``."""
    return pack(staged(tokenized_pieces(docs, vocabulary_path, capacity, end_id), "pieces"), capacity)
