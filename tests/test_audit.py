"""Ingest latency against an exact computation."""

from tickwise.operators import audit
from tickwise.sources import tables


def test_latency_counts_and_bounds(spark, data_root):
    raw = tables.price_ticks(spark, f"{data_root}/odd")
    got = {r.extraction_date: r for r in audit.ingest_latency(raw).collect()}
    pdf = raw.select("extracted_at", "created_at").toPandas()
    pdf["date"] = pdf["extracted_at"].dt.date
    pdf["d"] = (pdf["created_at"] - pdf["extracted_at"]).dt.total_seconds()
    for day, g in pdf.groupby("date"):
        r = got[day]
        assert r.rows == len(g)
        assert r.late_rows == int((g["d"] > 3600).sum())
        assert abs(r.avg_delay_seconds - g["d"].mean()) < 1e-6
        for q, v in ((0.5, r.median_delay_seconds), (0.95, r.p95_delay_seconds)):
            rank = (g["d"] <= v).sum()
            assert abs(rank - q * len(g)) <= 0.01 * len(g) + 1


def test_price_outliers_match_exact_median(spark, data_root):
    import statistics

    from tickwise.operators import prices

    staged = prices.clean_prices(tables.price_ticks(spark, f"{data_root}/odd"))
    got = sorted((r.price_id, round(r.median_price, 12)) for r in audit.price_outliers(staged).collect())
    pdf = staged.select("price_id", "symbol", "extraction_date", "price_usd").toPandas()
    want = []
    for _, g in pdf.dropna(subset=["price_usd"]).groupby(["symbol", "extraction_date"]):
        if len(g) < 3:
            continue
        median = statistics.median(g["price_usd"])
        for r in g.itertuples():
            if r.price_usd / median > 100 or r.price_usd / median < 0.01:
                want.append((r.price_id, round(median, 12)))
    assert got == sorted(want)
    assert got, "the odd tables hold prices scaled by 1000"
