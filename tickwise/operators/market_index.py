"""A chained index of the market, and how assets move with it.

Both take the conformed price history and reduce it to one row per asset and
UTC date first, so that all later steps work on few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def market_index(prices: DataFrame) -> DataFrame:
    """Market-cap index of each category, and of the whole market under a null
    category: 100 on the first date, then moved by the change of those assets
    that have a cap on both the date and the one before it. An asset that
    appears, leaves or skips a day does not move the index."""
    caps = (
        prices.where("market_cap > 0 and not isnan(market_cap)")
        .groupBy("asset_id", "category", F.to_date("extracted_at").alias("index_date"))
        .agg(F.max_by("market_cap", "extracted_at").alias("cap"))
    )
    by_asset = Window.partitionBy("asset_id").orderBy("index_date")
    caps = caps.withColumn("before", F.lag("index_date").over(by_asset)).withColumn("cap_before", F.lag("cap").over(by_asset))
    whole = F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("category"))
    own = F.struct(F.lit(False).alias("whole"), F.col("category"))
    scopes = F.when(F.col("category").isNull(), F.array(whole)).otherwise(F.array(whole, own))
    scope = ["whole", "category"]
    sums = (
        caps.withColumn("scope", F.explode(scopes))
        .groupBy("scope.whole", "scope.category", "index_date", "before")
        .agg(F.count("*").alias("n"), F.sum("cap").alias("cap"), F.sum("cap_before").alias("cap_before"))
    )
    # Assets seen on the comparison date are those last seen latest, if any were seen on it.
    dates = sums.groupBy(*scope, "index_date").agg(
        F.sum("n").alias("assets"),
        F.sum("cap").alias("total_market_cap"),
        F.max_by(F.struct("before", "n", "cap", "cap_before"), "before").alias("shared"),
    )
    by_date = Window.partitionBy(*scope).orderBy("index_date")
    dates = dates.withColumn("is_shared", F.coalesce(F.col("shared.before") == F.lag("index_date").over(by_date), F.lit(False)))
    ratio = F.when(F.col("is_shared"), F.col("shared.cap") / F.col("shared.cap_before"))
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dates.withColumn("ratio", ratio).select(
        "category",
        "index_date",
        "assets",
        "total_market_cap",
        F.when(F.col("is_shared"), F.col("shared.n")).otherwise(0).alias("shared_assets"),
        ((F.col("ratio") - 1.0) * 100.0).alias("change_pct"),
        (F.product(F.coalesce("ratio", F.lit(1.0))).over(so_far) * 100.0).alias("index_value"),
    )


def _is_next_day(date: str, order: WindowSpec) -> Column:
    """Whether the row before is of the calendar day before."""
    return F.date_diff(date, F.lag(date).over(order)) == 1


def stress_test(prices: DataFrame, index: DataFrame, shocks: Sequence[float] = (-10.0, -20.0, -40.0), min_days: int = 3) -> DataFrame:
    """Expected change of each asset if the whole market moved by each of
    ``shocks`` percent, from the slope (``beta``) of the asset's daily returns
    against the market's. Only changes from one calendar day to the next count;
    assets with fewer than ``min_days`` of them are absent. No asset loses more
    than all. ``beta`` is null if the market's returns are all equal."""

    dates = index.where("category is null").withColumn("next_day", _is_next_day("index_date", Window.orderBy("index_date")))
    market = dates.where("next_day").select(F.col("index_date").alias("price_date"), F.col("change_pct").alias("market"))
    market = market.where("market is not null")
    days = prices.groupBy("asset_id", "symbol", F.to_date("extracted_at").alias("price_date")).agg(
        F.max_by("current_price", "extracted_at").alias("price")
    )
    by_asset = Window.partitionBy("asset_id").orderBy("price_date")
    change = (F.col("price") / F.lag("price").over(by_asset) - 1.0) * 100.0
    returns = days.withColumn("change", F.when(_is_next_day("price_date", by_asset), change)).where("change is not null")
    slope = F.when(F.min("market") < F.max("market"), F.regr_slope("change", "market"))
    betas = returns.join(market, "price_date").groupBy("asset_id", "symbol").agg(F.count("*").alias("days"), slope.alias("beta"))
    shocked = betas.where(F.col("days") >= min_days).withColumn("shock_pct", F.explode(F.array(*[F.lit(float(s)) for s in shocks])))
    expected = F.when(F.col("beta").isNotNull(), F.greatest(F.col("beta") * F.col("shock_pct"), F.lit(-100.0)))
    return shocked.select("asset_id", "symbol", "shock_pct", "days", "beta", expected.alias("expected_change_pct"))
