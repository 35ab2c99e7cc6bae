"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def standard_symbol(symbol: Column | str) -> Column:
    """Canonical ticker: U+0020 padding removed, then upper case.

    Spark's ``trim`` strips only the space character, so tabs and other
    white space stay part of the symbol, as in the warehouse.
    """
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.upper(F.trim(s))


def standard_name(name: Column | str) -> Column:
    """Display name with U+0020 padding removed, case kept."""
    s = F.col(name) if isinstance(name, str) else name
    return F.trim(s)


def one_decimal(x: Column | str) -> Column:
    """Number as text with one decimal, rounded half to even on the exact
    binary value, without thousands separators (``20.25`` gives ``20.2``).

    The SQL ``format_number`` with a pattern uses ``DecimalFormat``, which
    rounds the exact double; ``format_string('%.1f')`` would round half up.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.call_function("format_number", c, F.lit("0.0"))
