"""The trustworthy price history: one valid tick per asset and snapshot.

Raw ticks come under many spellings of a symbol, repeated, and now and then
scaled by orders of magnitude. Each row either belongs to the history of a
configured asset or is set aside with the reason, so nothing is lost unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import clock

#: A price over so many times above or below its asset's median is an outlier.
OUTLIER_FACTOR = 100.0
#: UTC dates before and after a row's own whose prices make the median.
MEDIAN_DAYS = 3

CONFORMED_COLUMNS = [
    "asset_id",
    "symbol",
    "name",
    "category",
    "extracted_at",
    "price_id",
    "current_price",
    "market_cap",
    "total_volume",
    "market_cap_rank",
    "created_at",
]

_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_ORDINARY = "".join(map(chr, range(0x21, 0x7F)))


def symbol_key(symbol: str | Column) -> Column:
    """What all spellings of a symbol share: no white space of any kind at the
    ends, ordinary characters for full-width ones, upper case."""
    return F.upper(F.translate(F.regexp_replace(symbol, r"(?U)^\s+|\s+$", ""), _FULL_WIDTH, _ORDINARY))


def _medians(rows: DataFrame) -> DataFrame:
    """``asset_id, price_date, median`` where a price may be an outlier: on dates
    around which an asset's prices differ by almost the factor. All other dates
    need no median, and that is nearly all of them."""
    prices = rows.groupBy("asset_id", "price_date", "current_price").agg(F.count("*").alias("n"))
    near = Window.partitionBy("asset_id").orderBy(F.unix_date("price_date")).rangeBetween(-MEDIAN_DAYS, MEDIAN_DAYS)
    spread = prices.groupBy("asset_id", "price_date").agg(F.min("current_price").alias("low"), F.max("current_price").alias("high"))
    wide = spread.select("asset_id", "price_date", F.min("low").over(near).alias("low"), F.max("high").over(near).alias("high"))
    wide = wide.where(F.col("high") > 0.99 * OUTLIER_FACTOR * F.col("low"))
    days = F.sequence(F.date_sub("price_date", MEDIAN_DAYS), F.date_add("price_date", MEDIAN_DAYS))
    around = wide.select("asset_id", F.col("price_date").alias("median_date"), F.explode(days).alias("price_date"))
    return (
        around.join(prices, ["asset_id", "price_date"])
        .groupBy("asset_id", F.col("median_date").alias("price_date"))
        .agg(F.percentile("current_price", F.lit(0.5), F.col("n")).alias("median"), F.sum("n").alias("n"))
        .where("n >= 3")
        .drop("n")
    )


def conform_prices(ticks: DataFrame, assets: DataFrame, as_of) -> DataFrame:
    """Every row of ``ticks`` under its configured asset, with ``raw_symbol`` and
    ``set_aside``: null for rows of the history, else ``unknown symbol``,
    ``invalid value``, ``future time``, ``repeat`` or ``outlier``.

    Of the rows of one asset and instant the one written first stays. Prices are
    compared with the exact median of the dates around them, if these hold at
    least three. Repeating rows changes nothing but the number of repeats."""
    known = (
        assets.withColumn("symbol_key", symbol_key("symbol"))
        .where("symbol_key <> ''")
        .groupBy("symbol_key")
        .agg(F.min_by(F.struct("asset_id", "symbol", "name", "category"), "asset_id").alias("asset"))
    )
    price, volume = F.col("current_price"), F.col("total_volume")
    first_fault = (
        F.when(F.col("asset").isNull(), "unknown symbol")
        .when(price.isNull() | F.isnan(price) | (price <= 0) | F.coalesce(volume < 0, F.lit(False)), "invalid value")
        .when(F.col("extracted_at") > clock.ts_lit(as_of), "future time")
    )
    rows = (
        ticks.withColumn("symbol_key", symbol_key("symbol"))
        .join(known, "symbol_key", "left")
        .select(
            "asset.*",
            "extracted_at",
            F.col("id").alias("price_id"),
            *CONFORMED_COLUMNS[6:],
            ticks["symbol"].alias("raw_symbol"),
            F.to_date("extracted_at").alias("price_date"),
            first_fault.alias("fault"),
        )
    )
    # Laid out by asset and date, rows are shuffled once for the search for repeats and
    # the join with the medians. Rows without a time have no dates around them.
    instant = Window.partitionBy("asset_id", "price_date", "extracted_at", "fault").orderBy("created_at", "price_id")
    repeat = F.when(F.row_number().over(instant) > 1, "repeat")
    rows = rows.repartition("asset_id", "price_date").withColumn("fault", F.coalesce("fault", repeat))
    medians = _medians(rows.where("fault is null and price_date is not null"))
    joined = rows.join(medians, ["asset_id", "price_date"], "left")
    outlier = (price > OUTLIER_FACTOR * F.col("median")) | (price < F.col("median") / OUTLIER_FACTOR)
    return joined.select(*CONFORMED_COLUMNS, "raw_symbol", F.coalesce("fault", F.when(outlier, "outlier")).alias("set_aside"))
