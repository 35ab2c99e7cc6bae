"""Daily returns, risk figures and correlations, by hand and by brute force."""

import datetime as dt
import itertools
import random
import statistics

import pytest

from tickwise.operators import risk
from tickwise.plans import jobs

DAY = dt.date(2026, 3, 1)


def priced(spark, prices):
    """Day prices from ``{symbol: [price or None for each day]}``, made up for the test."""
    rows = [(s, DAY + dt.timedelta(k), p) for s, ps in prices.items() for k, p in enumerate(ps) if p is not None]
    return spark.createDataFrame(rows, "symbol string, price_date date, day_price double")


def test_day_price_is_that_of_the_last_priced_hour(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    rows = [("A", "n", at(1, 3), 9.0), ("A", "n", at(1, 5), 1.0), ("A", "m", at(1, 5), 3.0), ("A", "n", at(1, 6), None), ("A", "n", at(2, 0), None)]
    hourly = spark.createDataFrame(rows, "symbol string, crypto_name string, extraction_hour timestamp, avg_price_usd double")
    assert [tuple(r) for r in risk.day_prices(hourly).collect()] == [("A", DAY, 2.0)]


def test_risk_of_a_price_with_a_gap(spark):
    # Returns: +100 %, -50 %, none over the gap, -60 %. The highest price before the last is 200.
    found = {r.symbol: r for r in risk.risk_metrics(priced(spark, {"A": [100.0, 200.0, 100.0, None, 150.0, 60.0], "B": [1.0, None, 2.0], "C": [1.0, 1.1]})).collect()}
    assert set(found) == {"A", "C"}
    assert tuple(found["A"])[1:] == (3, pytest.approx(60), pytest.approx(60), pytest.approx(70))
    assert tuple(found["C"])[1:] == (1, pytest.approx(-10), pytest.approx(-10), 0.0)


def test_tail_of_many_returns(spark):
    rng = random.Random(1)
    prices = [100.0]
    for _ in range(45):
        prices.append(prices[-1] * rng.uniform(0.9, 1.1))
    returns = sorted((b / a - 1) * 100 for a, b in zip(prices, prices[1:]))
    row = risk.risk_metrics(priced(spark, {"A": prices})).first()
    assert (row.returns, row.value_at_risk_pct) == (45, pytest.approx(-returns[2]))
    assert row.expected_shortfall_pct == pytest.approx(-statistics.mean(returns[:3])) and row.expected_shortfall_pct >= row.value_at_risk_pct


@pytest.mark.parametrize("size", [500, 3])
def test_correlations_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(risk, "BLOCK_ASSETS", size)
    rng = random.Random(2)
    prices = {s: [rng.uniform(1, 2) if rng.random() < 0.8 else None for _ in range(14)] for s in ["", "b", "A", "é", "Z", "ａ", "x", "𝒳"]}
    prices["flat"] = [2.0**k for k in range(14)]  # equal returns
    prices["short"] = [1.0, 2.0, 3.0]
    returns = {s: {k: (ps[k] / ps[k - 1] - 1) * 100 for k in range(1, len(ps)) if ps[k] and ps[k - 1]} for s, ps in prices.items()}
    want = {}
    for a, b in itertools.combinations(sorted(prices), 2):
        shared = sorted(set(returns[a]) & set(returns[b]))
        if len(shared) >= 3:
            x, y = ([returns[s][k] for k in shared] for s in (a, b))
            constant = len(set(x)) == 1 or len(set(y)) == 1
            want[a, b] = (len(shared), None if constant else pytest.approx(statistics.correlation(x, y)))
    found = risk.price_correlations(priced(spark, prices)).collect()
    assert len(found) == len(want) and {(r.symbol_a, r.symbol_b): (r.days, r.correlation) for r in found} == want
    scaled = risk.price_correlations(priced(spark, prices | {"b": [p and p * 1000 for p in prices["b"]]})).collect()
    assert {(r.symbol_a, r.symbol_b): (r.days, r.correlation) for r in scaled} == want


def test_jobs_run_on_tables_with_odd_rows(spark, data_root):
    assert jobs.risk_metrics_job(spark, f"{data_root}/odd").where("expected_shortfall_pct < value_at_risk_pct - 1e-9").isEmpty()
    assert jobs.price_correlations_job(spark, f"{data_root}/odd").where("abs(correlation) > 1 or symbol_a >= symbol_b").isEmpty()
