"""Default run parameters and fixed labels.

Every job takes its times as arguments; the values here are only the
defaults of the standard migration window, so a job called with just a
session and an export directory runs the documented scenario:

* the full load takes the collections as of ``FULL_LOAD_CUTOFF``;
* the first incremental window is ``[FULL_LOAD_CUTOFF, WINDOW_END)``;
* the catch-up job runs from the last ledger entry up to ``CATCH_UP_END``.
"""

from __future__ import annotations

from datetime import datetime, timezone


def utc(year: int, month: int, day: int) -> datetime:
    return datetime(year, month, day, tzinfo=timezone.utc)


FULL_LOAD_CUTOFF = utc(2021, 10, 1)
WINDOW_END = utc(2021, 11, 1)
CATCH_UP_END = utc(2021, 12, 1)
# Cutoff of the target-side "as of" counts.
COUNT_CUTOFF = utc(2021, 9, 15)
# First day of the reconciliation by day.
DAILY_COUNTS_SINCE = utc(2021, 9, 1)
# Start of the source-side counted range, and the watermark a counter
# that was never stored starts from.
RANGE_START = utc(2021, 7, 1)
INITIAL_WATERMARK = utc(2021, 7, 1)

# Valid enum labels, exact and case-sensitive.
PIN_STATUS_LABELS = ("PinQueued", "Pinning", "Pinned", "PinError", "Unpinned")
UPLOAD_TYPE_LABELS = ("Car", "Blob", "Multipart", "Upload")

# Stored source counters: counter key -> counted collection.
COUNTERS = (
    ("users_total_v2", "User"),
    ("uploads_total_v2", "Upload"),
    ("content_total", "Content"),
    ("pins_total_v2", "Pin"),
)
# Reconciliation report columns: report column -> (collection, target table).
RECONCILED = (
    ("users", "User", "user"),
    ("cids", "Content", "content"),
    ("uploads", "Upload", "upload"),
    ("pins", "Pin", "pin"),
)
