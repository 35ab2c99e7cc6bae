"""Classifiers: thresholds to labels. In every chain the first match wins and
a null input falls through to the last branch unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def price_trend_category(pct: Column | str) -> Column:
    """24-hour change to a trend label; a null change is Strong Loss and 0 is Slight Loss."""
    p = _c(pct)
    return (
        F.when(p > 10, "Strong Gain")
        .when(p > 5, "Moderate Gain")
        .when(p > 0, "Slight Gain")
        .when(p > -5, "Slight Loss")
        .when(p > -10, "Moderate Loss")
        .otherwise("Strong Loss")
    )


def market_cap_category(rank: Column | str) -> Column:
    """Market-cap rank to a size label; a null rank is Micro Cap."""
    r = _c(rank)
    return (
        F.when(r <= 10, "Large Cap")
        .when(r <= 50, "Mid Cap")
        .when(r <= 100, "Small Cap")
        .otherwise("Micro Cap")
    )


def volatility_category(stddev: Column | str, avg: Column | str) -> Column:
    """Hourly standard deviation relative to the hourly mean price."""
    s, a = _c(stddev), _c(avg)
    return (
        F.when(s.isNull(), "Unknown")
        .when(s < a * 0.01, "Low Volatility")
        .when(s < a * 0.05, "Medium Volatility")
        .otherwise("High Volatility")
    )


def quality_score(invalid: Column | str, total: Column | str) -> Column:
    """Share of valid rows in percent: ``(1 - invalid / max(total, 1)) * 100``."""
    i, t = _c(invalid), _c(total)
    return (F.lit(1.0) - i.cast("double") / F.greatest(t, F.lit(1)).cast("double")) * 100.0


def quality_category(score: Column | str) -> Column:
    """Quality score to a label."""
    s = _c(score)
    return (
        F.when(s >= 95, "Excellent")
        .when(s >= 80, "Good")
        .when(s >= 60, "Fair")
        .otherwise("Poor")
    )


def performance_category(completed_at: Column | str, duration_seconds: Column | str) -> Column:
    """Stage run speed: Running until completed, then Fast (< 30 s), Normal (< 120 s) or Slow."""
    c, d = _c(completed_at), _c(duration_seconds)
    return (
        F.when(c.isNull(), "Running")
        .when(d < 30, "Fast")
        .when(d < 120, "Normal")
        .otherwise("Slow")
    )


def direction(pct: Column | str) -> Column:
    """Sign of a change as up, down or flat (null is flat)."""
    p = _c(pct)
    return F.when(p > 0, "up").when(p < 0, "down").otherwise("flat")
