"""Market-wide metrics over the latest prices and the hourly mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.reports import top_n


def market_totals(latest: DataFrame) -> DataFrame:
    """Total positive market cap, total 24-hour volume and asset count (one row)."""
    return latest.agg(
        F.sum(F.when(F.col("market_cap") > 0, F.col("market_cap"))).alias("total_market_cap"),
        F.sum("volume_24h").alias("total_volume_24h"),
        F.count(F.lit(1)).alias("assets"),
    )


def market_dominance(latest: DataFrame) -> DataFrame:
    """Each asset's percentage of the total positive market cap."""
    total = market_totals(latest).select("total_market_cap")
    share = F.when(
        (F.col("market_cap") > 0) & F.col("total_market_cap").isNotNull(),
        F.col("market_cap") / F.col("total_market_cap") * 100.0,
    )
    return latest.crossJoin(total).select("symbol", "market_cap", share.alias("dominance_pct"))


def top_movers(latest: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest 24-hour gains and losses, ties by symbol.

    Each row is tagged for both sides and ranked within its side; the
    ranking filter keeps at most ``n`` rows per side in every task before
    the shuffle."""
    pct = F.col("price_change_pct_24h")
    sides = latest.where(pct.isNotNull()).select(
        "symbol", "price_change_pct_24h", F.explode(F.array(F.lit("gainer"), F.lit("loser"))).alias("side")
    )
    key = F.when(F.col("side") == "gainer", -pct).otherwise(pct)
    ranked = top_n(sides.withColumn("__key", key), [F.col("__key").asc(), F.col("symbol").asc()], n, "side")
    return ranked.select("side", F.col("position").cast("int").alias("position"), "symbol", "price_change_pct_24h")


def top_assets(latest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-ranked assets by market-cap rank, ties by symbol."""
    ranked = top_n(
        latest.where(F.col("market_cap_rank").isNotNull()),
        [F.col("market_cap_rank").asc(), F.col("symbol").asc()],
        n,
    )
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "symbol",
        "crypto_name",
        "market_cap_rank",
        "current_price",
        "market_cap",
    )


def top_asset_history(hourly: DataFrame, top: DataFrame) -> DataFrame:
    """Hourly average prices over all history of the given top assets.
    ``top`` holds at most ``n`` rows, so it is broadcast."""
    symbols = F.broadcast(top.select("symbol").distinct())
    return hourly.join(symbols, "symbol", "left_semi").select(
        "symbol", "crypto_name", "extraction_hour", "avg_price_usd"
    )


def volume_spikes(hourly: DataFrame, factor: float = 2.0) -> DataFrame:
    """Hours whose mean volume exceeds ``factor`` times the symbol's mean over
    the preceding 24 hours (current hour excluded, any name)."""
    w = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_seconds("extraction_hour"))
        .rangeBetween(-86_400, -1)
    )
    base = hourly.withColumn("baseline_volume", F.avg("avg_volume_24h").over(w))
    return base.where(
        F.col("avg_volume_24h").isNotNull()
        & (F.col("baseline_volume") > 0)
        & (F.col("avg_volume_24h") > F.col("baseline_volume") * factor)
    ).select(
        "symbol",
        "crypto_name",
        "extraction_hour",
        "avg_volume_24h",
        "baseline_volume",
        (F.col("avg_volume_24h") / F.col("baseline_volume")).alias("ratio"),
    )
