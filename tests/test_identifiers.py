"""Content identifier codec: known vectors, laws, and the Spark column version."""

import base64
import hashlib

from hypothesis import given, settings, strategies as st

from docferry.functions.cid import BASE58_ALPHABET, canonical_cid, canonical_cid_column


def b58encode(data: bytes) -> str:
    n = int.from_bytes(data, "big")
    out = ""
    while n:
        n, r = divmod(n, 58)
        out = BASE58_ALPHABET[r] + out
    return "1" * (len(data) - len(data.lstrip(b"\0"))) + out


def b32(data: bytes) -> str:
    return base64.b32encode(data).decode().lower().rstrip("=")


VECTORS = [
    ("QmbWqxBEKC3P8tqsKc98xmWNzrzDtRLMiMPL8wBuTGsMnR", "bafybeigdyrzt5sfp7udm7hu76uh7y26nf3efuylqabf3oclgtqy55fbzdi"),
    ("QmdfTbBqBPQ7VNxZEYEj14VmRuZBkqFbiwReogJgS1zR1n", "bafybeihdwdcefgh4dqkjv67uzcmw7ojee6xedzdetojuzjevtenxquvyku"),
    ("zdj7Wkkhxcu2rsiN6GUyHCLsSLL47kdUNfjbFqBUUhMFTZKBi", "bafybeihdwdcefgh4dqkjv67uzcmw7ojee6xedzdetojuzjevtenxquvyku"),
]


def test_vectors_and_fixed_points():
    for raw, canon in VECTORS:
        assert canonical_cid(raw) == canon
        assert canonical_cid(canon) == canon


def test_unparseable_values_map_to_themselves():
    # Made-up junk spellings for the test: truncated, padded, upper-case, trailing newline.
    good = VECTORS[0][0]
    for junk in ["", "not-a-cid", "Qm0OIl", good[:-1], " " + good, good + "\n", VECTORS[0][1].upper(), VECTORS[0][1][:-2]]:
        assert canonical_cid(junk) == junk
    assert canonical_cid(None) is None


@settings(max_examples=200, deadline=None)
@given(st.binary(min_size=1, max_size=64), st.sampled_from([0x55, 0x70, 0x71]))
def test_spellings_of_one_identifier_share_a_canonical_form(payload, codec):
    digest = hashlib.sha256(payload).digest()
    multihash = bytes([0x12, 0x20]) + digest
    v1 = bytes([1, codec]) + multihash
    canon = "b" + b32(v1)
    assert canonical_cid("z" + b58encode(v1)) == canon
    assert canonical_cid(canon) == canon
    if codec == 0x70:
        assert canonical_cid(b58encode(multihash)) == canon


def test_column_matches_python(spark):
    values = [v for pair in VECTORS for v in pair] + ["", "junk", None]
    df = spark.createDataFrame([(v,) for v in values], "cid string")
    got = [r.c for r in df.select(canonical_cid_column("cid").alias("c")).collect()]
    assert got == [canonical_cid(v) for v in values]
