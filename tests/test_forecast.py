"""The forecast beats the last price, and never looks ahead."""

from pyspark.sql import functions as F

from tickwise.operators import audit, forecast, risk
from tickwise.operators import prices as P
from tickwise.plans import jobs
from tickwise.sources import tables

AS_OF = jobs.DEFAULT_AS_OF


def test_median_error_against_the_last_price(spark, data_root):
    found = jobs.price_forecast_job(spark, f"{data_root}/sf0.1").toPandas()
    baseline = (found.baseline_price / found.actual_price - 1).abs() * 100
    assert len(found) > 1000 and found.forecast_date.nunique() == 7
    assert found.error_pct.median() <= 0.7 * baseline.median()
    assert (found.predicted_price > 0).all()


def test_later_ticks_change_no_earlier_forecast(spark, data_root):
    raw = tables.price_ticks(spark, f"{data_root}/sf0.01")

    def forecasts(ticks):
        hourly = P.hourly_performance(audit.without_outliers(P.clean_prices(ticks)))
        return {(r.symbol, r.forecast_date): r.predicted_price for r in forecast.price_forecast(hourly, risk.day_prices(hourly), AS_OF).collect()}

    later = F.col("extracted_at") >= F.lit("2026-03-28").cast("timestamp")
    changed = raw.withColumn("current_price", F.when(later, F.col("current_price") * 7).otherwise(F.col("current_price")))
    before, after = forecasts(raw), forecasts(changed)
    early = {k for k in before if str(k[1]) <= "2026-03-28"}
    assert early and {k: before[k] for k in early} == {k: after[k] for k in early}
    assert any(before[k] != after[k] for k in before if k not in early)


def test_assets_with_little_history(spark):
    """Invented prices: one earlier day, long ago or just before, is enough."""
    rows = [("new", "2026-03-30 10", 2.0), ("new", "2026-03-31 10", 4.0), ("old", "2025-01-01 10", 3.0), ("old", "2026-03-31 10", 6.0), ("only", "2026-03-31 10", 1.0)]
    hourly = spark.createDataFrame(rows, "symbol string, h string, avg_price_usd double").withColumn(
        "extraction_hour", F.to_timestamp("h", "yyyy-MM-dd HH")
    )
    found = {r.symbol: r for r in forecast.price_forecast(hourly, risk.day_prices(hourly), AS_OF).collect()}
    assert set(found) == {"new", "old"}
    assert found["old"].predicted_price == found["old"].baseline_price == 3.0 and found["old"].error_pct == 50.0
    assert 1.9 < found["new"].predicted_price < 2.1
