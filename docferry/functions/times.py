"""Time helpers: window bounds as instants, ISO text as timestamps."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_instant(value) -> datetime | None:
    """Accept a datetime, ISO-8601 text or epoch milliseconds; return an aware UTC datetime.

    A naive datetime is taken as UTC. ``None`` stays ``None`` (an open bound).
    """
    if value is None:
        return None
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, (int, float)):
        return datetime.fromtimestamp(value / 1000.0, tz=timezone.utc)
    text = str(value).strip()
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def from_micros(micros: int | None) -> datetime | None:
    """The instant of a number of microseconds since 1970, exact."""
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def epoch_millis(value) -> int:
    return int(as_instant(value).timestamp() * 1000)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.lit(as_instant(value)).cast("timestamp")


def iso_timestamp(column) -> Column:
    """Parse ISO-8601 text (``...Z`` or with an offset) to a timestamp, keeping microseconds.

    Text that does not parse gives null, so that the not-null rule reports it
    instead of the whole job failing on one bad document.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.try_to_timestamp(col)
