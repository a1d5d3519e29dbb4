"""Byte-level BPE by dynamic programming over prefixes, and back.

The BPE encoding of a word has one property that replaces the usual merging:
for every prefix of the word there is exactly one token that can end it. An
automaton over the vocabulary lists the tokens that end at each position, and
a token is the right one if it may stand next to the last token of the prefix
before it. Following these last tokens from the end gives the ids.

Two tokens may stand side by side if merging their joined text would never
join anything across their border. ``PrefixEncoder._apart`` finds that out by
undoing the two tokens' merges from the latest to the earliest.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docferry.llm.common import map_texts
from docferry.llm.token_pieces import PieceEncoder

NEVER = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class PrefixEncoder:
    """Encodes and decodes with the vocabulary and merges of a byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.split_words = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str
        size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.made = [-1] * size  # the merge that makes a token; -1 for single bytes
        self.halves: list[tuple[int, int] | None] = [None] * size
        self.merge_of: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.merge_of[pair] = rank
            self.made[vocab[left + right]] = rank
            self.halves[vocab[left + right]] = pair
        self.may_meet: dict[tuple[int, int], bool] = {}
        self.endings = ahocorasick.Automaton()
        for token, i in vocab.items():
            if len(token) == 1 or self.halves[i] and self._apart(*self.halves[i], below=self.made[i]):
                self.endings.add_word(token, (i, len(token)))
        self.endings.make_automaton()
        symbols = byte_symbols()
        self.text_of = [b""] * size
        for token, i in vocab.items():
            self.text_of[i] = bytes(symbols[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of_special = {i: content.encode() for content, i in self.special.items()}
        for i, content in self.text_of_special.items():
            self.text_of[i] = content
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.digits = [str(i) for i in range(size)]

    def _apart(self, a: int, b: int, below: int = NEVER) -> bool:
        """Whether no merge before merge ``below`` joins the end of token ``a`` to the start of token ``b``.

        Walks back in time. ``a_gone`` and ``b_gone`` are the merges that used up the pieces now looked at. Equal
        merges run from left to right, so a merge across the border comes before the same merge on its right.
        """
        a_gone = b_gone = below
        while True:
            across = self.merge_of.get((a, b))
            if across is not None and across < a_gone and across <= b_gone and across < below:
                return False
            if self.made[a] > self.made[b]:
                a_gone, a = self.made[a], self.halves[a][1]
            elif self.made[b] >= 0:
                b_gone, b = self.made[b], self.halves[b][0]
            else:
                return True

    def word(self, symbols: str) -> list[int]:
        """Ids of one word, written in byte symbols."""
        last: list[tuple[int, int]] = [(-1, 0)] * (len(symbols) + 1)
        may_meet, done = self.may_meet, -1
        for end, (token, length) in self.endings.iter(symbols):
            if end == done:
                continue
            start = end + 1 - length
            if start:
                pair = last[start][0], token
                fits = may_meet.get(pair)
                if fits is None:
                    fits = may_meet[pair] = self._apart(*pair)
                if not fits:
                    continue
            last[end + 1] = token, length
            done = end
        ids, at = [], len(symbols)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        if len(self.may_meet) > 2_000_000:
            self.may_meet = {}
        for text in texts:
            ids: list[int] = []
            for part in self.cut_special.split(text) if self.cut_special else [text]:
                if part in self.special:
                    ids.append(self.special[part])
                elif part:
                    for word, _ in self.split_words(part):
                        ids += self.word(word)
            yield ids

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> tuple[PrefixEncoder, PieceEncoder]:
    prefix = PrefixEncoder(vocabulary)
    return prefix, PieceEncoder(prefix.encode)


def encode_texts(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns the key, ``ids`` (array of int) and ``decoded`` (the text that the ids stand for). A null text counts as
    empty and has no ids. Repeated rows each give their row; an empty table gives none. Other columns, whatever their
    names, are left out.
    """

    def full(codec: PrefixEncoder, ids: list[int]) -> tuple:
        return ids, codec.decode(ids)

    return _per_text(docs, vocabulary_path, key, text, "ids array<int>, decoded string", full)


def digest_round_trip(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Like ``encode_texts``, but returns digests: ``n_tokens``, ``ids_sha256`` of the decimal ids joined by commas,
    and ``decoded_sha256``."""

    def digests(codec: PrefixEncoder, ids: list[int]) -> tuple:
        listed = ",".join(map(codec.digits.__getitem__, ids))
        decoded = codec.decode(ids)
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _per_text(docs, vocabulary_path, key, text, schema, digests)


def _per_text(docs: DataFrame, vocabulary_path: str, key: str, text: str, schema: str, describe) -> DataFrame:
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, a few MB

    def start():
        codec, pieces = _encoder(vocabulary.value)

        def run(keys: pa.Array, texts: list[str]) -> list[pa.Array]:
            rows = [describe(codec, np.frombuffer(ids, "<u4").tolist()) for ids in pieces(texts)]
            return [keys, *map(pa.array, zip(*rows))]

        return run

    return map_texts(docs, key, text, schema, start)
