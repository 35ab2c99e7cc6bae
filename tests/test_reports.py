"""Reports without reference SQL, checked against exact computations."""

import math


from tickwise.operators import prices, reports
from tickwise.sources import tables


def test_approximate_quartiles_within_rank_bound(spark, data_root):
    hourly = prices.hourly_performance(prices.clean_prices(tables.price_ticks(spark, f"{data_root}/sf0.01")))
    got = {r.symbol: r for r in reports.hourly_change_quartiles_approx(hourly).collect()}
    values = hourly.where("hourly_change_pct IS NOT NULL").select("symbol", "hourly_change_pct").toPandas()
    assert set(got) == set(values["symbol"])
    for symbol, g in values.groupby("symbol"):
        v = sorted(g["hourly_change_pct"])
        n = len(v)
        r = got[symbol]
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks, (symbol, q)
            target = math.ceil(p * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_watch_list_filter_keeps_all_when_empty(spark, data_root):
    latest = prices.latest_prices(prices.clean_prices(tables.price_ticks(spark, f"{data_root}/sf0.01")),
                                  "2026-03-31T23:59:59+00:00")
    none_tracked = tables.assets(spark, f"{data_root}/sf0.01").where("false")
    assert reports.filter_symbols(latest, reports.watch_list(none_tracked)).count() == latest.count()
    assert reports.filter_symbols(latest, []).count() == latest.count()
    assert reports.filter_symbols(latest, ["QRN"]).select("symbol").distinct().collect()[0][0] == "QRN"
