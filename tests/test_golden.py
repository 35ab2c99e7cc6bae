"""Small hand-built cases with known answers, including odd rows
(padded and lower-case symbols, zero and negative values, nulls)."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickwise.operators import alerts, audit, health, market, prices, reports
from tickwise.schemas import PIPELINE_RUNS, PRICE_TICKS

AS_OF = "2024-01-02T12:30:00+00:00"


def _tick(i, symbol, price, cap, vol, pct, rank, at):
    row = {f.name: None for f in PRICE_TICKS.fields}
    row.update(id=str(i), symbol=symbol, name=f"{symbol.strip().upper()} coin", current_price=price, market_cap=cap,
               total_volume=vol, price_change_percentage_24h=pct, market_cap_rank=rank,
               extracted_at=at, created_at=at)
    if pct is not None and price is not None:
        row["price_change_24h"] = price * pct / 100
    return tuple(row[f.name] for f in PRICE_TICKS.fields)


def d(h, m=0, day=2):
    return datetime(2024, 1, day, h, m)


@pytest.fixture
def raw(spark):
    # Made-up ticks for the test.
    rows = [
        _tick(1, " btc ", 100.0, 1000.0, 10.0, 1.0, 1, d(9)),
        _tick(2, "BTC", 102.0, 1000.0, 10.0, 2.0, 1, d(9, 30)),
        _tick(3, "BTC", 0.0, 1000.0, 10.0, 2.0, 1, d(9, 45)),
        _tick(4, "BTC", 111.1, 1000.0, 10.0, 10.0, 1, d(12)),
        _tick(5, "ETH", 50.0, -1.0, None, 5.0, 11, d(11)),
        _tick(6, "ETH", 60.0, 500.0, 0.0, -20.25, 11, d(11, 40)),
        _tick(7, "ETH", 70.0, 500.0, -1.0, 30.0, 11, d(12, 10)),
        _tick(8, "ADA", 1.0, None, 5.0, None, None, d(12)),
        _tick(9, "DOT", 7.0, 70.0, 5.0, 0.0, 100, d(23, 59, day=1)),
    ]
    return spark.createDataFrame(rows, PRICE_TICKS)


def test_staging_drops_invalid_and_computes_tick_change(raw):
    staged = {r.price_id: r for r in prices.stage_prices(raw).collect()}
    assert set(staged) == {"1", "2", "4", "5", "6", "8", "9"}
    assert staged["1"].symbol == "BTC" and staged["1"].price_change_pct_from_previous is None
    assert staged["2"].price_change_pct_from_previous == pytest.approx(2.0)
    assert staged["4"].price_change_pct_from_previous == pytest.approx(8.921569, abs=1e-6)
    assert staged["6"].price_change_pct_from_previous == pytest.approx(20.0)
    assert staged["5"].is_invalid_market_cap and not staged["8"].is_invalid_market_cap


def test_hourly_performance(raw):
    hp = {(r.symbol, r.extraction_hour.hour): r for r in prices.hourly_performance(prices.clean_prices(raw)).collect()}
    assert len(hp) == 5 and all(r.data_quality_score == 100.0 for r in hp.values())
    btc9 = hp[("BTC", 9)]
    assert btc9.avg_price_usd == pytest.approx(101) and btc9.price_volatility == pytest.approx(1.414214, abs=1e-6)
    assert btc9.volatility_category == "Medium Volatility"
    assert hp[("BTC", 12)].hourly_change_pct == pytest.approx(10.0) and hp[("BTC", 12)].volatility_category == "Unknown"
    eth = hp[("ETH", 11)]
    assert eth.avg_price_usd == pytest.approx(55) and eth.volatility_category == "High Volatility"


def test_raw_quality_score_counts_invalid_prices(raw):
    q = {(r.symbol, r.extraction_hour.hour): r for r in prices.raw_quality_score(raw).collect()}
    assert q[("BTC", 9)].data_quality_score == pytest.approx(66.666667, abs=1e-6)
    assert q[("BTC", 9)].quality_category == "Fair"


def test_daily_ohlc(raw):
    btc = [r for r in prices.daily_ohlc(prices.clean_prices(raw)).collect() if r.symbol == "BTC"][0]
    assert (btc.open_price, btc.high_price, btc.low_price, btc.close_price) == (100.0, 111.1, 100.0, 111.1)
    assert btc.daily_range_pct == pytest.approx(10.635580, abs=1e-6)


def test_latest_prices_and_anomalies(raw):
    latest = prices.latest_prices(prices.clean_prices(raw), AS_OF)
    rows = {r.symbol: r for r in latest.collect()}
    assert set(rows) == {"BTC", "ETH", "ADA"}
    assert (rows["BTC"].price_trend_category, rows["BTC"].market_cap_category) == ("Moderate Gain", "Large Cap")
    assert (rows["ETH"].price_trend_category, rows["ETH"].market_cap_category) == ("Strong Loss", "Mid Cap")
    assert (rows["ADA"].price_trend_category, rows["ADA"].market_cap_category) == ("Strong Loss", "Micro Cap")
    msgs = [r.message for r in alerts.price_anomaly_alerts(latest, AS_OF).collect()]
    assert msgs == ["ETH changed -20.2% in 24h"]


def test_market_metrics(raw):
    latest = prices.latest_prices(prices.clean_prices(raw), AS_OF)
    totals = market.market_totals(latest).first()
    assert totals.total_market_cap == 1500.0 and totals.assets == 3
    shares = {r.symbol: r.dominance_pct for r in market.market_dominance(latest).collect()}
    assert shares["BTC"] == pytest.approx(100 * 1000 / 1500) and shares["ADA"] is None
    movers = [(r.side, r.position, r.symbol) for r in market.top_movers(latest, 2).orderBy("side", "position").collect()]
    assert movers == [("gainer", 1, "BTC"), ("gainer", 2, "ETH"), ("loser", 1, "ETH"), ("loser", 2, "BTC")]


@pytest.fixture
def run_log(spark):
    def run(i, run_id, stage, status, n, start, seconds):
        end = None if seconds is None else start + timedelta(seconds=seconds)
        return (str(i), run_id, stage, status, n, None, start, end)

    # Made-up run log for the test.
    rows = [
        run(1, "r1", "extract", "success", 5, d(9), 10),
        run(2, "r2", "extract", "success", 5, d(10), 30),
        run(3, "r3", "extract", "failed", 0, d(12), 120),
        run(4, "r1", "load", "success", 5, d(9, 0) + timedelta(seconds=10), 1.5),
        run(5, "r2", "load", "running", 0, d(10) + timedelta(seconds=30), None),
    ]
    return spark.createDataFrame(rows, PIPELINE_RUNS)


@pytest.mark.parametrize(
    "pct,label",
    [(10.0, "Moderate Gain"), (10.0001, "Strong Gain"), (5.0, "Slight Gain"), (0.0, "Slight Loss"),
     (-5.0, "Moderate Loss"), (-10.0, "Strong Loss"), (None, "Strong Loss")],
)
def test_trend_boundaries(spark, pct, label):
    from tickwise.functions import price_trend_category

    df = spark.createDataFrame([(pct,)], "p double")
    assert df.select(price_trend_category("p")).first()[0] == label


@pytest.mark.parametrize("rank,label", [(10, "Large Cap"), (11, "Mid Cap"), (50, "Mid Cap"), (100, "Small Cap"),
                                        (101, "Micro Cap"), (None, "Micro Cap")])
def test_cap_boundaries(spark, rank, label):
    from tickwise.functions import market_cap_category

    df = spark.createDataFrame([(rank,)], "r int")
    assert df.select(market_cap_category("r")).first()[0] == label


def test_freshness_alert_at_exactly_two_hours_and_empty(spark):
    at = datetime(2024, 1, 2, 10, 30)
    one = spark.createDataFrame([_tick(1, "BTC", 1.0, 1.0, 1.0, 1.0, 1, at)], PRICE_TICKS)
    assert alerts.freshness_alert(one, AS_OF).count() == 0
    later = "2024-01-02T12:30:00.000001+00:00"
    assert alerts.freshness_alert(one, later).first().message == "No data extracted in the last 2.0 hours"
    empty = spark.createDataFrame([], PRICE_TICKS)
    assert alerts.freshness_alert(empty, AS_OF).first().message == "No data extracted yet"


def test_operators_accept_empty_input(spark):
    empty = spark.createDataFrame([], PRICE_TICKS)
    staged = prices.stage_prices(empty)
    assert staged.count() == 0
    assert prices.hourly_performance(staged).count() == 0
    assert prices.daily_ohlc(staged).count() == 0
    assert market.market_totals(prices.latest_prices(staged, AS_OF)).first().assets == 0


@pytest.mark.parametrize(
    "tick_age_minutes,with_runs,status",
    [(30, True, "healthy"), (180, True, "unhealthy"), (30, False, "warning"), (60 * 30, False, "warning")],
)
def test_health_statuses(spark, run_log, tick_age_minutes, with_runs, status):
    at = datetime(2024, 1, 2, 12, 30) - timedelta(minutes=tick_age_minutes)
    raw = spark.createDataFrame([_tick(1, "BTC", 1.0, 1.0, 1.0, 1.0, 1, at)], PRICE_TICKS)
    logs = run_log if with_runs else spark.createDataFrame([], PIPELINE_RUNS)
    report = health.ingest_health(raw, logs, AS_OF).first()
    assert report.status == status
    assert report.issues == {"healthy": None, "unhealthy": ["Data is stale - no recent extractions"],
                             "warning": ["No pipeline run data available"]}[status]
    if with_runs:
        assert [(p.stage, p.status, p["count"]) for p in report.pipeline_runs][0] == ("extract", "failed", 1)


def test_health_job_reports_errors(spark, tmp_path):
    from tickwise.plans import jobs

    report = jobs.ingest_health_job(spark, str(tmp_path / "missing")).first()
    assert report.status == "error" and report.error


def _hourly(spark, rows):
    """Made-up hourly rows; the columns that a case leaves out are null."""
    names = ["symbol", "extraction_hour", "avg_volume_24h", "hourly_change_pct", "data_quality_score", "total_records"]
    rows = [(r["symbol"], r.get("name", r["symbol"]), 1.0, *[r.get(n) for n in names[1:]]) for r in rows]
    return spark.createDataFrame(
        rows,
        "symbol string, crypto_name string, avg_price_usd double, extraction_hour timestamp, avg_volume_24h double, "
        "hourly_change_pct double, data_quality_score double, total_records long",
    )


def test_volume_spikes_compare_with_the_day_before(spark):
    volumes = [
        ("A", d(0), 10.0),
        ("A", d(1), 20.0),  # twice the mean is no spike yet
        ("A", d(2), 31.0),
        ("A", d(2, day=3), 60.0),  # the same hour of the day before still counts
        ("A", d(3, day=3), 200.0),
        ("A", d(4, day=3), None),
        ("B", d(0), 0.0),
        ("B", d(1), 5.0),  # nothing to compare with
    ]
    hourly = _hourly(spark, [{"symbol": s, "name": f"{s}{h.hour}", "extraction_hour": h, "avg_volume_24h": v} for s, h, v in volumes])
    found = {(r.symbol, r.extraction_hour): (r.baseline_volume, r.ratio) for r in market.volume_spikes(hourly).collect()}
    assert found == {("A", d(2)): (15.0, 31 / 15), ("A", d(3, day=3)): (60.0, 200 / 60)}


def test_rank_changes_look_at_the_tick_just_before(spark):
    ticks = [("1", d(9), 1), ("2", d(9), 2), ("3", d(9, 5), None), ("4", d(9, 10), 1), ("5", d(9, 10), 1), ("6", d(1, day=5), 3)]
    staged = spark.createDataFrame([(i, "A", at, rank) for i, at, rank in ticks], "price_id string, symbol string, extracted_at timestamp, market_cap_rank int")
    found = {(r.price_id, r.previous_rank, r.market_cap_rank) for r in prices.rank_changes(staged).collect()}
    assert found == {("2", 1, 2), ("6", 1, 3)}


def test_hourly_change_histogram_shares_its_bins(spark):
    values = [("A", 0.0), ("A", 5.0), ("A", 10.0), ("B", 10.0), ("B", 2.4), ("B", 2.0), ("B", None)]
    hourly = _hourly(spark, [{"symbol": s, "hourly_change_pct": v} for s, v in values])
    found = {tuple(r) for r in reports.hourly_change_histogram(hourly, bins=4).collect()}
    assert found == {("A", 1, 0.0, 2.5, 1), ("A", 3, 5.0, 7.5, 1), ("A", 4, 7.5, 10.0, 1), ("B", 4, 7.5, 10.0, 1), ("B", 1, 0.0, 2.5, 2)}
    alike = reports.hourly_change_histogram(hourly.where("hourly_change_pct = 10")).collect()
    assert {(r.symbol, r.bin, r["count"]) for r in alike} == {("A", 1, 1), ("B", 1, 1)}


def test_hourly_change_box(spark):
    values = [("A", v) for v in (4.0, 1.0, 100.0, 2.0, 3.0, None)] + [("B", 5.0), ("B", 6.0), ("C", None)]
    hourly = _hourly(spark, [{"symbol": s, "hourly_change_pct": v} for s, v in values])
    found = {tuple(r) for r in reports.hourly_change_box(hourly).collect()}
    assert found == {("A", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), ("B", 2, 5.25, 5.5, 5.75, 5.0, 6.0, 0)}


def test_top_asset_history_has_all_hours_and_names(spark):
    hourly = _hourly(spark, [{"symbol": s, "name": n, "extraction_hour": d(1, day=k)} for s, n, k in [("A", "x", 1), ("A", "y", 9), ("B", "z", 1)]])
    top = spark.createDataFrame([("A",)], "symbol string")
    found = {tuple(r) for r in market.top_asset_history(hourly, top).collect()}
    assert found == {("A", "x", d(1, day=1), 1.0), ("A", "y", d(1, day=9), 1.0)}


def test_system_status(raw):
    status = health.system_status(raw, AS_OF).first()
    assert (status.total_records, status.unique_symbols, status.avg_price) == (4, 3, pytest.approx(60.525))
    assert (status.latest_extraction, status.minutes_since_last, status.status) == (d(12, 10), 20.0, "Healthy")
    assert health.system_status(raw, "2024-01-02T14:10:00+00:00").first().status == "Healthy"
    assert health.system_status(raw, "2024-01-02T14:10:01+00:00").first().status == "Unhealthy"
    assert tuple(health.system_status(raw.limit(0), AS_OF).first()) == (0, 0, 0.0, None, 9999.0, "Unhealthy")


def test_quality_summaries_weigh_hours_equally(spark):
    scores = [("A", d(9), 100.0, 40), ("A", d(9, day=1), 50.0, 2), ("B", d(9), 60.0, 5), ("B", d(9) - timedelta(days=8), 0.0, 7)]
    hourly = _hourly(spark, [{"symbol": s, "extraction_hour": h, "data_quality_score": q, "total_records": n} for s, h, q, n in scores])
    recent = reports.recent_quality_metrics(hourly, AS_OF)
    assert tuple(reports.quality_kpis(recent).first()) == (70.0, pytest.approx(100 / 3), 47)
    assert {tuple(r) for r in reports.daily_quality_trend(recent).collect()} == {(date(2024, 1, 2), 80.0), (date(2024, 1, 1), 50.0)}
    assert {tuple(r) for r in reports.quality_by_symbol(recent).collect()} == {("A", 75.0), ("B", 60.0)}
    assert tuple(reports.quality_kpis(recent.limit(0)).first()) == (None, None, None)


def test_audits_of_symbols(spark, raw):
    spellings = {r.symbol: (r.rows, r.raw_spellings) for r in audit.symbol_spellings(raw).collect()}
    assert spellings == {"BTC": (4, 2), "ETH": (3, 1), "ADA": (1, 1), "DOT": (1, 1)}
    staged = prices.clean_prices(raw)
    assets = spark.createDataFrame(
        [("BTC", "b", True), ("ETH", "e", True), ("DOT", "d", True), ("NEW", "n", True), ("OLD", "o", False)],
        "symbol string, name string, tracked boolean",
    )
    assert [tuple(r) for r in audit.unknown_symbols(staged, assets).collect()] == [("ADA", 1, d(12), d(12))]
    # the newest valid ticks are BTC 12:00, ETH 11:40 and DOT 23:59 the day before
    stale = {r.symbol: r.hours_since for r in audit.stale_assets(staged, assets, "2024-01-02T13:40:00+00:00").collect()}
    assert stale == {"DOT": pytest.approx(13 + 41 / 60), "NEW": None}
    gaps = [tuple(r) for r in audit.collection_gaps(staged).collect()]
    assert gaps == [("BTC", d(10), d(11), 2)]
