"""Backtest of a trend-following signal on hourly prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The fast average must exceed the slow one by more than this share of it.
MARGIN = 1e-6


def signal_backtest(prices: DataFrame, fast: int = 12, slow: int = 26) -> DataFrame:
    """Return of holding each asset only while its fast moving average lies above
    the slow one, beside that of always holding it, and the current signal.

    Both averages are exponential over the observed hours, ``fast`` and ``slow``
    of them. An asset is held from an hour with the signal on to the next
    observed hour. Assets with fewer than two hours are absent. The prices come
    down to one per hour before an asset's history meets in one row."""
    hours = prices.groupBy("asset_id", "symbol", F.date_trunc("hour", "extracted_at").alias("hour")).agg(
        F.max_by("current_price", "extracted_at").alias("price")
    )
    history = hours.groupBy("asset_id", "symbol").agg(F.sort_array(F.collect_list(F.struct("hour", "price"))).alias("history"))
    history = history.where(F.size("history") > 1).select("asset_id", "symbol", F.col("history.price").alias("prices"))
    first, last = F.element_at("prices", 1), F.element_at("prices", -1)

    def state(fast_average: Column, slow_average: Column, price: Column, value: Column, trades: Column, held: Column, on: Column) -> Column:
        return F.struct(
            fast_average.alias("fast"),
            slow_average.alias("slow"),
            price.alias("price"),
            value.alias("value"),
            trades.alias("trades"),
            held.alias("held"),
            on.alias("on"),
        )

    def averages(s: Column, price: Column) -> Column:
        moved = [s[name] + (price - s[name]) * (2.0 / (n + 1)) for name, n in (("fast", fast), ("slow", slow))]
        value = F.when(s["on"], s["value"] * price / s["price"]).otherwise(s["value"])
        trades = s["trades"] + F.when(s["on"] & ~s["held"], 1).otherwise(0).cast("long")
        return state(*moved, price, value, trades, s["on"], moved[0] - moved[1] > moved[1] * MARGIN)

    start = state(first, first, first, F.lit(1.0), F.lit(0).cast("long"), F.lit(False), F.lit(False))
    result = history.withColumn("end", F.aggregate("prices", start, averages))
    return result.select(
        "asset_id",
        "symbol",
        F.size("prices").cast("long").alias("hours"),
        F.col("end.trades").alias("trades"),
        ((F.col("end.value") - 1.0) * 100.0).alias("strategy_return_pct"),
        ((last / first - 1.0) * 100.0).alias("hold_return_pct"),
        F.col("end.on").alias("signal_on"),
    )
