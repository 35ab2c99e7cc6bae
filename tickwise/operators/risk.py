"""Daily returns of each asset and what they say about risk.

An asset's day price is taken from the last hour of the UTC date that has one,
and a return needs the day price of the calendar day before. All of it runs on
the hourly mart, so an asset comes with one row per day, not per tick.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Assets in a block of the correlation matrix, on average.
BLOCK_ASSETS = 500

CORRELATIONS = "symbol_a string, symbol_b string, days bigint, correlation double"


def day_prices(hourly: DataFrame) -> DataFrame:
    """``symbol, price_date, day_price``: the mean ``avg_price_usd`` over the
    asset's names in the last hour of each UTC date that has one."""
    priced = hourly.where(F.col("avg_price_usd").isNotNull())
    by_hour = priced.groupBy("symbol", "extraction_hour").agg(F.avg("avg_price_usd").alias("price"))
    return by_hour.groupBy("symbol", F.to_date("extraction_hour").alias("price_date")).agg(
        F.max_by("price", "extraction_hour").alias("day_price")
    )


def daily_returns(days: DataFrame) -> DataFrame:
    """``days`` with ``return_pct``, the change from the day price of the calendar
    day before; null where there is none."""
    by_day = Window.partitionBy("symbol").orderBy("price_date")
    before, previous = F.lag("price_date").over(by_day), F.lag("day_price").over(by_day)
    change = (F.col("day_price") / previous - 1.0) * 100.0
    return days.withColumn("return_pct", F.when(F.date_diff("price_date", before) == 1, change))


def risk_metrics(days: DataFrame, tail: int = 20) -> DataFrame:
    """Historical value at risk, expected shortfall and maximum drawdown of each
    asset with a return. The worst of every ``tail`` returns, rounded up, make
    the tail: 20 stands for 95 % confidence. A drawdown is the loss from the
    highest day price so far, across days without a price."""
    order = Window.partitionBy("symbol")
    so_far = order.orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = daily_returns(days).select(
        "symbol",
        "return_pct",
        ((1.0 - F.col("day_price") / F.max("day_price").over(so_far)) * 100.0).alias("drawdown"),
        F.row_number().over(order.orderBy(F.col("return_pct").asc_nulls_last())).alias("rank"),
        F.count("return_pct").over(order).alias("n"),
    )
    k = F.ceil(F.col("n") / tail)
    return (
        ranked.groupBy("symbol")
        .agg(
            F.count("return_pct").alias("returns"),
            (0.0 - F.max(F.when(F.col("rank") <= k, F.col("return_pct")))).alias("value_at_risk_pct"),
            (0.0 - F.avg(F.when(F.col("rank") <= k, F.col("return_pct")))).alias("expected_shortfall_pct"),
            F.max("drawdown").alias("max_drawdown_pct"),
        )
        .where(F.col("returns") > 0)
    )


def _correlations_of_blocks(rows: pa.Table, min_days: int) -> pa.Table:
    """Correlations between the assets of two blocks, or within one."""
    grid = rows.to_pandas().pivot(index=["block", "symbol"], columns="price_date", values="return_pct")
    block, symbol = (grid.index.get_level_values(k).to_numpy() for k in range(2))
    left, right = (np.flatnonzero(block == rows.column(c)[0].as_py()) for c in "ij")
    values = grid.to_numpy(float)
    x, y = values[left], values[right]
    shape = len(left), len(right)
    n, sum_x, sum_y = (np.zeros(shape) for _ in range(3))
    low, high = (np.full((2, *shape), v) for v in (np.inf, -np.inf))
    for a, b in zip(x.T, y.T):
        both = ~np.isnan(a)[:, None] & ~np.isnan(b)[None, :]
        a, b = np.where(both, a[:, None], 0.0), np.where(both, b[None, :], 0.0)
        n, sum_x, sum_y = n + both, sum_x + a, sum_y + b
        for k, v in enumerate((a, b)):
            np.minimum(low[k], v, out=low[k], where=both)
            np.maximum(high[k], v, out=high[k], where=both)
    # The means of the days that a pair shares are known now, so that nothing cancels out.
    xx, yy, xy = (np.zeros(shape) for _ in range(3))
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_x, mean_y = sum_x / n, sum_y / n
        for a, b in zip(x.T, y.T):
            both = ~np.isnan(a)[:, None] & ~np.isnan(b)[None, :]
            a, b = np.where(both, a[:, None] - mean_x, 0.0), np.where(both, b[None, :] - mean_y, 0.0)
            xx, yy, xy = xx + a * a, yy + b * b, xy + a * b
        found = np.clip(xy / np.sqrt(xx) / np.sqrt(yy), -1.0, 1.0)
    found[(low == high).any(axis=0)] = np.nan
    one_block = rows.column("i")[0].as_py() == rows.column("j")[0].as_py()
    i, j = np.nonzero((n >= min_days) & (np.triu(np.ones(shape, bool), 1) if one_block else True))
    a, b = symbol[left[i]], symbol[right[j]]
    first = np.array([p < q for p, q in zip(a, b)], bool)
    out = pd.DataFrame({"symbol_a": np.where(first, a, b), "symbol_b": np.where(first, b, a), "days": n[i, j].astype(int)})
    return pa.table(
        [pa.array(out[c], t) for c, t in zip(out, (pa.string(), pa.string(), pa.int64()))] + [pa.array(found[i, j], from_pandas=True)],
        ["symbol_a", "symbol_b", "days", "correlation"],
    )


def price_correlations(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Correlation of the daily returns of every two assets that share at least
    ``min_days`` dates with a return, over exactly these dates; null if either
    asset's returns are all equal on them.

    The matrix is computed in blocks of assets. A task holds the returns of two
    blocks, so neither the number of assets nor the length of history has to
    fit one task together, and no pair is ever joined date by date."""
    returns = daily_returns(days).where(F.col("return_pct").isNotNull()).select("symbol", "price_date", "return_pct")
    blocks = max(1, -(-returns.select("symbol").distinct().count() // BLOCK_ASSETS))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = returns.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).drop("other")
    return dealt.groupBy("i", "j").applyInArrow(lambda rows: _correlations_of_blocks(rows, min_days), CORRELATIONS)
