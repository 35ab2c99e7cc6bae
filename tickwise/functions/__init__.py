"""Column expressions shared by the operators.

All are built from Spark's JVM-side functions, so they stay inside
whole-stage code generation.
"""

from tickwise.functions.classify import (
    direction,
    market_cap_category,
    performance_category,
    price_trend_category,
    quality_category,
    quality_score,
    volatility_category,
)
from tickwise.functions.text import one_decimal, standard_name, standard_symbol
from tickwise.functions.timing import seconds_between

__all__ = [
    "direction",
    "market_cap_category",
    "one_decimal",
    "performance_category",
    "price_trend_category",
    "quality_category",
    "quality_score",
    "seconds_between",
    "standard_name",
    "standard_symbol",
    "volatility_category",
]
