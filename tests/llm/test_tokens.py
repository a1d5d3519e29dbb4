"""Encoding, token files and packing, against the tokenizers library and exact round trips."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from docferry.llm import ans, bpe, packing
from docferry.llm.common import tokenizer_file
from tests.llm.rows import documents, nothing

VOCABULARY = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_prefix_encoding_equals_the_library(spark, expected):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = bpe.digest_round_trip(docs, VOCABULARY).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    for row in rows:
        ids = expected(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
    assert bpe.encode_texts(nothing(spark), VOCABULARY).count() == 0


def test_encoder_handles_overlapping_merges(expected):
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = bpe.PrefixEncoder(file.read())
    texts = ["a" * n for n in range(40)] + [" " * n + "=-" * n for n in range(30)] + ["aab" * 9, "ab" * 33 + "a"]
    assert list(codec.encode(texts)) == [expected(t) for t in texts]


def test_token_files_round_trip_in_order(spark, expected):
    docs = documents(spark).dropDuplicates(["doc_id"])
    path = ans.store_corpus(docs, VOCABULARY)
    rows, at = ans.read_tokens(spark, path).orderBy("doc_id").collect(), 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        assert (row.start, row.ids) == (at, [*expected(texts[row.doc_id]), 0])
        at += row.n_tokens
    digest = {r.doc_id: r.ids_crc32 for r in ans.read_digests(spark, path).collect()}
    assert digest == {r.doc_id: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}
    assert ans.read_tokens(spark, ans.store_corpus(nothing(spark), VOCABULARY)).count() == 0


def test_coder_starts_at_any_checkpoint():
    ids = np.random.default_rng(1).zipf(1.5, 400_000).clip(max=50_000).astype("<u4")
    coder = ans.Frequencies.from_counts(*np.unique(ids, return_counts=True)).tables()
    states, offsets, words = coder.encode(ids)
    assert len(words) < ids.nbytes / 4
    for checkpoint in range(len(offsets)):
        found = coder.decode(len(ids), states, offsets, words, checkpoint)
        assert (found == ids[checkpoint * ans.CHECKPOINT_STEPS * ans.LANES :]).all()


def test_packing_fills_sequences(spark, expected):
    docs = documents(spark)
    rows = packing.pack_documents(docs, VOCABULARY, capacity=256).toPandas()
    whole = {r.doc_id: np.array([*expected(r.text), 0], "<u4") for r in docs.collect()}
    for row in rows.itertuples():
        ids = whole[row.doc_id][row.start : row.start + row.length]
        assert len(ids) == row.length and zlib.crc32(ids.tobytes()) == row.ids_crc32
    assert rows.length.sum() == sum(len(whole[r.doc_id]) for r in docs.collect())
    ordered = rows.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id").length.cumsum() - ordered.length
    assert (before == ordered.offset).all() and rows.groupby("sequence_id").length.sum().max() <= 256
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) * 1.02 + 1
    assert packing.pack_documents(nothing(spark), VOCABULARY).count() == 0


def test_texts_without_blanks_are_not_kept():
    from docferry.llm.token_pieces import LONGEST_KEPT, PieceEncoder

    encoder = PieceEncoder(lambda texts: ([ord(c) for c in t] for t in texts))
    long = ["漢" * 5_000, "x" * 100 + ".", "short words stay"]
    assert encoder(long) == encoder(long)
    assert encoder.known and max(map(len, encoder.known)) <= LONGEST_KEPT
