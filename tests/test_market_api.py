"""Retry, back-off and rate-limit rules of the market API fetch."""

from tickwise.sources import market_api


def _scripted(*responses):
    """A made-up transport for the test that answers with ``responses`` in turn."""
    calls = []

    def transport(url, params, timeout):
        calls.append(params["ids"])
        return responses[len(calls) - 1]

    return transport, calls


def test_rate_limit_pauses_then_succeeds():
    transport, calls = _scripted((429, "slow down"), (200, "[]"))
    waits = []
    status, body = market_api.fetch_one(transport, "u", "a,b", 30, 3, 60.0, sleep=waits.append)
    assert (status, body) == (200, "[]")
    assert waits == [60.0] and calls == ["a,b", "a,b"]


def test_gives_up_after_max_tries_with_backoff():
    transport, calls = _scripted((500, "e1"), (503, "e2"), (500, "e3"))
    waits = []
    status, body = market_api.fetch_one(transport, "u", "a", 30, 3, 60.0, backoff=4.0, sleep=waits.append)
    assert (status, body) == (500, "e3")
    assert waits == [4.0, 8.0] and len(calls) == 3


def test_params_ask_for_usd_by_market_cap():
    p = market_api.market_params("x,y,z")
    assert p["vs_currency"] == "usd" and p["order"] == "market_cap_desc" and p["per_page"] == 3
    assert p["price_change_percentage"] == "1h,24h,7d"


def test_landing_id_is_stable_and_positive():
    a = market_api.landing_id(1, "a,b")
    assert a == market_api.landing_id(1, "a,b") and a > 0 and a != market_api.landing_id(2, "a,b")


def test_requests_are_chunked_by_page_limit(spark):
    from datetime import datetime

    ids = [f"asset-{i:03d}" for i in range(7)] + ["asset-000"]
    reqs = market_api.chunked_requests(spark, ids, datetime(2026, 3, 1), chunk_size=3).collect()
    assert [len(r.requested_ids.split(",")) for r in reqs] == [3, 3, 1]
    assert {r.extracted_at for r in reqs} == {datetime(2026, 3, 1)}
