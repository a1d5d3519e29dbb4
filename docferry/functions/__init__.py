"""Scalar column helpers."""

from docferry.functions.cid import canonical_cid, canonical_cid_column
from docferry.functions.times import as_instant, iso_timestamp, ts_lit

__all__ = ["canonical_cid", "canonical_cid_column", "as_instant", "iso_timestamp", "ts_lit"]
