"""Evaluation clock.

Every query that looks back from "now" takes an explicit ``as_of`` instead of
reading the wall clock, so results are reproducible and replays agree.
Instants are carried as UTC epoch microseconds and turned into Spark
literals with ``timestamp_micros``, which does not depend on the session
time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_datetime(as_of: str | datetime | int | None) -> datetime:
    """Normalize ``as_of`` to an aware UTC datetime.

    Strings are ISO-8601 and read as UTC when they carry no offset; naive
    datetimes are UTC; integers are epoch microseconds; ``None`` is now.
    """
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, int):
        return _EPOCH + timedelta(microseconds=as_of)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def to_micros(as_of: str | datetime | int | None) -> int:
    """Epoch microseconds of ``as_of`` (exact integer arithmetic)."""
    delta = to_datetime(as_of) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(as_of: str | datetime | int | None) -> Column:
    """Timestamp literal for ``as_of``."""
    return F.timestamp_micros(F.lit(to_micros(as_of)))


def utc_date(as_of: str | datetime | int | None) -> date:
    """UTC calendar date of ``as_of``."""
    return to_datetime(as_of).date()


def day_start_micros(as_of: str | datetime | int | None, days_back: int = 0) -> int:
    """Epoch microseconds of UTC midnight of ``as_of``'s date minus ``days_back`` days."""
    d = utc_date(as_of) - timedelta(days=days_back)
    return to_micros(datetime(d.year, d.month, d.day, tzinfo=timezone.utc))


def hour_ceiling_micros(micros: int) -> int:
    """Smallest whole UTC hour at or after ``micros``."""
    hour = 3_600_000_000
    return -((-micros) // hour) * hour
