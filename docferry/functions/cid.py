"""Canonical content identifiers.

A content identifier (CID) can be spelled several ways: version 0
(``Qm...``, base58btc of a sha2-256 multihash) or version 1 in base32
(``b...``) or base58btc (``z...``). The canonical spelling is version 1,
lower-case unpadded base32 with the ``b`` prefix. Values that do not parse
(empty, junk, truncated, padded, upper-case base32) map to themselves.

Spark has no base58 or base32 functions, so the conversion runs as an
Arrow-batched pandas UDF. Each batch converts its distinct values once.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The base58btc alphabet (Bitcoin order) and the RFC 4648 base32 alphabet in lower case.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE32_ALPHABET = "abcdefghijklmnopqrstuvwxyz234567"

# Multicodec codes: dag-pb (the implied codec of version 0) and sha2-256.
DAG_PB = 0x70
SHA2_256 = 0x12

_B58_INDEX = {ch: i for i, ch in enumerate(BASE58_ALPHABET)}
_B32_INDEX = {ch: i for i, ch in enumerate(BASE32_ALPHABET)}


class _Unparseable(ValueError):
    pass


def _b58decode(text: str) -> bytes:
    if not text:
        raise _Unparseable("empty base58")
    number = 0
    for ch in text:
        digit = _B58_INDEX.get(ch)
        if digit is None:
            raise _Unparseable("not base58btc")
        number = number * 58 + digit
    leading_zeros = len(text) - len(text.lstrip("1"))
    body = number.to_bytes((number.bit_length() + 7) // 8, "big") if number else b""
    return b"\x00" * leading_zeros + body


def _b32encode(data: bytes) -> str:
    number = int.from_bytes(data, "big")
    bits = len(data) * 8
    pad = (-bits) % 5
    number <<= pad
    groups = (bits + pad) // 5
    return "".join(BASE32_ALPHABET[(number >> (5 * (groups - 1 - i))) & 31] for i in range(groups))


def _b32decode(text: str) -> bytes:
    if not text:
        raise _Unparseable("empty base32")
    number = 0
    for ch in text:
        digit = _B32_INDEX.get(ch)
        if digit is None:
            raise _Unparseable("not lower-case base32")
        number = (number << 5) | digit
    bits = len(text) * 5
    extra = bits % 8
    if extra >= 5 or number & ((1 << extra) - 1):
        raise _Unparseable("non-canonical base32 tail")
    return (number >> extra).to_bytes(bits // 8, "big")


def _varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    shift = 0
    for i in range(offset, min(len(data), offset + 9)):
        byte = data[i]
        value |= (byte & 0x7F) << shift
        if not byte & 0x80:
            return value, i + 1
        shift += 7
    raise _Unparseable("bad varint")


def _check_version1(data: bytes) -> None:
    """Version 1 bytes: 0x01, a varint codec, then exactly one multihash."""
    version, pos = _varint(data, 0)
    if version != 1:
        raise _Unparseable("not version 1")
    _codec, pos = _varint(data, pos)
    _hash_code, pos = _varint(data, pos)
    length, pos = _varint(data, pos)
    if len(data) - pos != length:
        raise _Unparseable("digest length mismatch")


def _canonical(text: str) -> str:
    if len(text) == 46 and text.startswith("Qm"):
        multihash = _b58decode(text)
        if len(multihash) != 34 or multihash[0] != SHA2_256 or multihash[1] != 0x20:
            raise _Unparseable("not a version 0 identifier")
        return "b" + _b32encode(bytes([1, DAG_PB]) + multihash)
    if text.startswith("b"):
        data = _b32decode(text[1:])
    elif text.startswith("z"):
        data = _b58decode(text[1:])
    else:
        raise _Unparseable("unknown multibase")
    _check_version1(data)
    return "b" + _b32encode(data)


def canonical_cid(value: str | None) -> str | None:
    """Canonical version 1 base32 spelling of ``value``; unparseable values are returned unchanged."""
    if value is None:
        return None
    try:
        return _canonical(value)
    except _Unparseable:
        return value


def _canonical_batch(values: pd.Series) -> pd.Series:
    memo: dict[str, str] = {}
    out = []
    for value in values:
        if value is None or (isinstance(value, float) and pd.isna(value)):
            out.append(None)
            continue
        hit = memo.get(value)
        if hit is None:
            hit = memo[value] = canonical_cid(value)
        out.append(hit)
    return pd.Series(out, index=values.index, dtype=object)


_canonical_udf = F.pandas_udf(_canonical_batch, StringType())


def canonical_cid_column(column) -> Column:
    """Column expression: the canonical spelling of a CID column (null stays null)."""
    col = F.col(column) if isinstance(column, str) else column
    return _canonical_udf(col)


# Executors unpickle the UDF by value, so they do not need this package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
