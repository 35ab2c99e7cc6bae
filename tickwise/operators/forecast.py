"""Forecasts of each asset's price at the end of a day.

Prices swing around their level in cycles of days to weeks. For each forecast date
a model learns an asset's level and cycle from the hours before that date, the
latest counting most, and carries on what the last hour was off. It is fitted
per asset, so Spark deals the assets out and each task sees the recent hours of
one at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import clock

#: Lengths in days of the cycles that are tried.
CYCLES = np.geomspace(5, 40, 16)
#: Days after which an hour counts e times less, and days of history that a model sees.
MEMORY, HISTORY = 8.0, 40
#: Weight against large swings, in hours, and share of the last hour's deviation that stays.
CALM, CARRIED = 0.1, 0.9
#: Hour of the forecast date that is aimed at, as a share of the day.
AIM = 0.8


def fitted_price(days: np.ndarray, prices: np.ndarray) -> float:
    """The price that prices at ``days`` (below 0, in order) lead to at day 0."""
    y = np.log(prices)
    weight = np.exp(days / MEMORY)
    level = weight @ y / weight.sum()
    best = None
    for cycle in CYCLES:
        angle = 2 * np.pi * days / cycle
        waves = np.stack([np.ones_like(angle), np.sin(angle), np.cos(angle)], axis=1)
        weighed = waves * weight[:, None]
        fit = np.linalg.solve(waves.T @ weighed + np.diag([1e-6, CALM, CALM]), weighed.T @ (y - level))
        off = y - level - waves @ fit
        loss = weight @ off**2 + CALM * (fit[1:] ** 2).sum()
        if best is None or loss < best[0]:
            best = loss, fit[0] + fit[2] + CARRIED * off[-1]
    return float(np.exp(np.clip(level + best[1], y.min() - 1, y.max() + 1)))


def _forecasts(dates: list[date]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of_asset(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values(["at", "avg_price_usd"])
        at, prices = hours["at"].to_numpy() / 86400, hours["avg_price_usd"].to_numpy()
        out = []
        for day in dates:
            midnight = datetime.combine(day, time(), timezone.utc).timestamp() / 86400
            seen = (at < midnight) & (at >= midnight - HISTORY)
            if seen.any():
                out.append((hours["symbol"].iloc[0], day, fitted_price(at[seen] - midnight - AIM, prices[seen])))
        return pd.DataFrame(out, columns=["symbol", "forecast_date", "fitted"])

    return of_asset


def price_forecast(hourly: DataFrame, days: DataFrame, as_of: str | datetime | int | None = None, dates: int = 7) -> DataFrame:
    """Forecast and actual price of each asset on the ``dates`` UTC dates ending
    with that of ``as_of``, wherever it has a day price then and before.

    ``hourly`` is the hourly mart and ``days`` its day prices. The baseline is the
    last day price before the date; it also stands in for assets without an hour in
    the last ``HISTORY`` days. A forecast depends on ticks before its date alone."""
    last = clock.utc_date(as_of)
    wanted = [last - timedelta(k) for k in reversed(range(dates))]
    before = F.lag("day_price").over(Window.partitionBy("symbol").orderBy("price_date"))
    targets = days.withColumn("baseline_price", before).where(F.col("price_date").isin(wanted) & F.col("baseline_price").isNotNull())
    hour = F.col("extraction_hour")
    start, end = (F.timestamp_micros(F.lit(clock.day_start_micros(as_of, k))) for k in (dates - 1 + HISTORY, 0))
    recent = hourly.where(F.col("avg_price_usd").isNotNull() & (hour >= start) & (hour < end))
    fitted = recent.select("symbol", F.unix_seconds(hour).alias("at"), "avg_price_usd").groupBy("symbol").applyInPandas(
        _forecasts(wanted), "symbol string, forecast_date date, fitted double"
    )
    predicted = F.coalesce("fitted", "baseline_price")
    return (
        targets.withColumnRenamed("price_date", "forecast_date")
        .join(fitted, ["symbol", "forecast_date"], "left")
        .select(
            "symbol",
            "forecast_date",
            F.col("day_price").alias("actual_price"),
            "baseline_price",
            predicted.alias("predicted_price"),
            (F.abs(predicted - F.col("day_price")) / F.col("day_price") * 100.0).alias("error_pct"),
        )
    )


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Per forecast date: assets, and the mean error of forecast and baseline in percent."""
    baseline = F.abs(F.col("baseline_price") - F.col("actual_price")) / F.col("actual_price") * 100.0
    return forecast.groupBy("forecast_date").agg(
        F.count("*").alias("assets"), F.avg("error_pct").alias("mean_error_pct"), F.avg(baseline).alias("mean_baseline_error_pct")
    )
