"""The conformed price history and what is built on it, on hand-made rows."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import conform, failures, market_index, signals

AS_OF = "2026-03-31T23:59:59+00:00"
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def table(spark, schema, rows):
    """Rows of a base table from dictionaries; what they leave out is null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_every_tick_is_kept_or_set_aside_with_a_reason(spark):
    asset = lambda k, symbol: dict(asset_id=k, symbol=symbol, name=f"n{k}", category="c")
    assets = table(spark, schemas.ASSETS, [asset(2, "AB1"), asset(1, "ab1"), asset(3, "X"), asset(4, " ")])
    tick = lambda id, symbol, hour, price=1.0, **more: dict(
        id=id, symbol=symbol, extracted_at=START + dt.timedelta(hours=hour), created_at=START, current_price=price, **more
    )
    rows = [
        (tick("a", "\t ab1 ", 0), None),
        (tick("b", "ａＢ１", 24), None),
        (tick("c", "AB1", 48), None),
        (tick("d", "AB1", 48), "repeat"),
        (tick("e", "ab1", 72, 100.0), None),  # exactly 100 times the median
        (tick("f", "ab1", 73, 101.0), "outlier"),
        (tick("g", "ab1", 74, 0.009), "outlier"),
        (tick("h", "ab1", 75, 1.0), None),
        (tick("i", "ab1", 76, 0.0), "invalid value"),
        (tick("j", "ab1", 77, None), "invalid value"),
        (tick("k", "ab1", 78, total_volume=-1.0), "invalid value"),
        (tick("l", "ab1", 24 * 40), "future time"),
        (tick("m", "a b1", 0), "unknown symbol"),
        (tick("n", " ", 0), "unknown symbol"),
        (tick("o", "x", 0, 1.0), None),  # two prices are too few for a median
        (tick("p", "x", 1, 1000.0), None),
    ]
    ticks = table(spark, schemas.PRICE_TICKS, [r for r, _ in rows])
    found = {r.price_id: r for r in conform.conform_prices(ticks, assets, AS_OF).collect()}
    assert {k: r.set_aside for k, r in found.items()} == {r["id"]: reason for r, reason in rows}
    assert found["b"].asset_id == 1 and found["b"].symbol == "ab1" and found["m"].raw_symbol == "a b1"
    twice = conform.conform_prices(ticks.union(ticks), assets, AS_OF).where("set_aside is null")
    assert sorted(r.price_id for r in twice.collect()) == sorted(r["id"] for r, reason in rows if reason is None)


def test_repeats_do_not_count_in_medians(spark):
    """Made-up ticks: of each instant the first written counts, however its
    repeats are priced. A tick without a time is compared with nothing."""
    assets = table(spark, schemas.ASSETS, [dict(asset_id=1, symbol="X", name="n", category="c")])
    tick = lambda id, hour, price: dict(id=id, symbol="X", extracted_at=hour and START + dt.timedelta(hours=hour), created_at=START, current_price=price)
    rows = [(tick(f"a{h}", h, 1.0), None) for h in (1, 2, 25)] + [(tick(f"b{h}{k}", h, 500.0), "repeat") for h in (1, 2, 25) for k in range(3)]
    rows += [(tick("c", 26, 500.0), "outlier"), (tick("d", None, 500.0), None), (tick("e", 24 * 9, 500.0), None)]
    found = conform.conform_prices(table(spark, schemas.PRICE_TICKS, [r for r, _ in rows]), assets, AS_OF)
    assert {r.price_id: r.set_aside for r in found.collect()} == {r["id"]: reason for r, reason in rows}


def test_medians_join_rows_where_the_search_for_repeats_left_them(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        found = conform.conform_prices(table(spark, schemas.PRICE_TICKS, []), table(spark, schemas.ASSETS, []), AS_OF)
        plan = found.hint("rebalance")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    steps = re.findall(r"SortMergeJoin|Exchange|Window \[row_number", plan)
    assert steps[:3] == ["Exchange", "SortMergeJoin", "Window [row_number"]


def history(spark, assets):
    """Conformed rows from ``{asset_id: [cap and price of each day or None]}``."""
    rows = [
        (k, f"s{k}", "even" if k % 2 == 0 else "odd", START + dt.timedelta(days=d), float(v), float(v))
        for k, values in assets.items()
        for d, v in enumerate(values)
        if v is not None
    ]
    return spark.createDataFrame(rows, "asset_id long, symbol string, category string, extracted_at timestamp, market_cap double, current_price double")


def test_assets_that_come_and_go_do_not_move_the_index(spark):
    index = market_index.market_index(history(spark, {1: [100, 110, None, 121, 121], 2: [None, 900, 900, None, 450]}))
    found = {(r.category, r.index_date.day): r for r in index.collect()}
    whole = [found[None, d] for d in range(1, 6)]
    assert [r.assets for r in whole] == [1, 2, 1, 1, 2] and [r.shared_assets for r in whole] == [0, 1, 1, 0, 1]
    assert [r.index_value for r in whole] == pytest.approx([100, 110, 110, 110, 110])
    assert [r.change_pct for r in whole] == [None, pytest.approx(10), pytest.approx(0), None, pytest.approx(0)]
    # Each category compares with its own date before, however long ago.
    assert found["odd", 4].index_value == pytest.approx(121) and found["even", 5].index_value == pytest.approx(50)


def test_stress_follows_the_market(spark):
    market = [100, 110, 99, 99, 120]
    prices = history(spark, {1: market, 2: [v * 7 for v in market], 3: [1, 2, None, 2, 1], 4: [1, 1, 1, 1, 1]})
    index = market_index.market_index(prices.where("asset_id = 1"))
    found = {(r.symbol, r.shock_pct): r for r in market_index.stress_test(prices, index, [-10, -200]).collect()}
    assert {s for s, _ in found} == {"s1", "s2", "s4"}  # the third has two returns only
    assert found["s2", -10.0].beta == pytest.approx(1) and found["s2", -10.0].expected_change_pct == pytest.approx(-10)
    assert found["s1", -200.0].expected_change_pct == -100 and found["s4", -10.0].beta == 0 and found["s1", -10.0].days == 4
    flat = market_index.stress_test(prices, market_index.market_index(prices.where("asset_id = 4")))
    assert {(r.beta, r.expected_change_pct) for r in flat.collect()} == {(None, None)}


def backtest(prices, fast, slow):
    """Trades, strategy return and signal, hour by hour."""
    a = b = prices[0]
    on, held, trades, value = False, False, 0, 1.0
    for before, price in zip(prices, prices[1:]):
        if on:
            value *= price / before
            trades += not held
        held = on
        a, b = a + (price - a) * 2 / (fast + 1), b + (price - b) * 2 / (slow + 1)
        on = a - b > b * 1e-6
    return trades, (value - 1) * 100, on


def test_backtest_equals_a_walk_through_the_hours(spark):
    rng = random.Random(5)
    walks = {k: [100.0] for k in range(6)}
    for walk in walks.values():
        while len(walk) < 200:
            walk.append(walk[-1] * rng.uniform(0.97, 1.03))
    walks |= {6: [1.0, 2.0], 7: [5.0], 8: [3.0] * 9}
    rows = [(k, "s", START + dt.timedelta(hours=2 * h, minutes=m), p * (1 if m else 9)) for k, walk in walks.items() for h, p in enumerate(walk) for m in (0, 59)]
    table = spark.createDataFrame(rows, "asset_id long, symbol string, extracted_at timestamp, current_price double")
    found = {r.asset_id: r for r in signals.signal_backtest(table, 3, 8).collect()}
    assert set(found) == set(walks) - {7}
    for k, r in found.items():
        trades, gain, on = backtest(walks[k], 3, 8)
        assert (r.hours, r.trades, r.signal_on) == (len(walks[k]), trades, on)
        assert (r.strategy_return_pct, r.hold_return_pct) == (pytest.approx(gain), pytest.approx((walks[k][-1] / walks[k][0] - 1) * 100))


def test_failures_of_one_cause_meet(spark):
    """Made-up error messages."""
    trace = "Traceback (most recent call last):\n" + '  File "a.py", line 3\n\tcall()\n' * 5000
    messages = {
        trace + "Timeout: run 123456  of\r\n 77": "Timeout: run # of 77",
        "Timeout: run 9999 of 77 ": "Timeout: run # of 77",
        "HTTP 503": "HTTP 503",
        "late " + trace[:34]: "late Traceback (most recent call last):",
        trace: "",
        None: None,
    }
    rows = spark.createDataFrame([(m, c) for m, c in messages.items()], "message string, cause string")
    assert rows.where(~failures.failure_cause("message").eqNullSafe(F.col("cause"))).isEmpty()
    run = lambda hours, status, message=None: dict(stage="load", status=status, started_at=START + dt.timedelta(hours=hours), error_message=message)
    runs = [run(1, "failed", "a"), run(1, "success"), run(2, "failed", "a"), run(3, "running"), run(4, "success"), run(5, "failed", "b"), run(80, "success"), run(90, "failed")]
    found = {r.cause: r for r in failures.failure_causes(table(spark, schemas.PIPELINE_RUNS, runs)).collect()}
    assert (found["a"].failures, found["a"].avg_recovery_seconds) == (2, 2.5 * 3600)
    assert found["b"].avg_recovery_seconds == 75 * 3600 and found[None].avg_recovery_seconds is None
