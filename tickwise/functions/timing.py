"""Time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with microsecond fraction; negative when the
    clocks were skewed, null when either side is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / 1_000_000.0
