"""Fetching market snapshots from the remote market API, on executors.

Requests are rows of a DataFrame (``requested_ids``, comma-separated asset
ids, and ``extracted_at``, the snapshot instant shared by all requests of
one fetch). ``fetch_snapshots`` spreads them over ``parallelism`` tasks and
lands one raw response per request with ``mapInPandas``: each task issues
its requests one after another, so ``parallelism`` bounds the concurrent
load on the API. A request is retried up to ``max_tries`` times with
exponential back-off; an HTTP 429 first pauses ``rate_limit_pause``
seconds. The last response is landed whatever its status, so failures are
recorded rather than dropped; parsing and validation happen downstream.

The transport is a ``"module:function"`` name resolved on the executor,
called as ``transport(url, params, timeout)`` and returning ``(status,
body)``; the default uses ``urllib``.
"""

from __future__ import annotations

import hashlib
import importlib
import time
from collections.abc import Iterator
from urllib import error, parse, request

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import MARKET_SNAPSHOTS

COLLECTOR = "tickwise"


def http_get(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with query ``params``; returns status and body text."""
    full = f"{url}?{parse.urlencode(params)}"
    try:
        with request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")


def market_params(ids: str) -> dict:
    """Query of one snapshot request: USD prices of the given ids by market
    cap, one page, with 1 h, 24 h and 7 d changes."""
    return {
        "vs_currency": "usd",
        "ids": ids,
        "order": "market_cap_desc",
        "per_page": max(1, len(ids.split(","))),
        "page": 1,
        "sparkline": "false",
        "price_change_percentage": "1h,24h,7d",
    }


def _resolve(name: str):
    module, _, func = name.partition(":")
    return getattr(importlib.import_module(module), func)


def fetch_one(transport, url: str, ids: str, timeout: float, max_tries: int, rate_limit_pause: float,
              backoff: float = 4.0, sleep=time.sleep) -> tuple[int, str]:
    """One request with retries: 429 waits ``rate_limit_pause`` seconds, other
    failures back off exponentially from ``backoff`` seconds."""
    status, body = 0, ""
    for attempt in range(max_tries):
        try:
            status, body = transport(url, market_params(ids), timeout)
        except OSError as exc:  # network failure: record it and retry
            status, body = 0, f"{type(exc).__name__}: {exc}"
        if status == 200:
            return status, body
        if attempt + 1 < max_tries:
            sleep(rate_limit_pause if status == 429 else backoff * (2**attempt))
    return status, body


def landing_id(extracted_micros: int, ids: str) -> int:
    """Stable id of a landed response: a 62-bit hash of instant and request."""
    digest = hashlib.sha256(f"{extracted_micros}|{ids}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 2


def _fetcher(transport_name: str, url: str, timeout: float, max_tries: int, rate_limit_pause: float, backoff: float):
    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = _resolve(transport_name)
        for frame in frames:
            rows = []
            for ids, extracted in zip(frame["requested_ids"], frame["extracted_at"]):
                status, body = fetch_one(transport, url, ids, timeout, max_tries, rate_limit_pause, backoff)
                micros = pd.Timestamp(extracted).value // 1000
                rows.append(
                    {
                        "landing_id": landing_id(micros, ids),
                        "collector": COLLECTOR,
                        "requested_ids": ids,
                        "http_status": status,
                        "extracted_at": extracted,
                        "received_at": pd.Timestamp.now(tz="UTC"),
                        "payload": body,
                    }
                )
            yield pd.DataFrame(rows, columns=MARKET_SNAPSHOTS.fieldNames())

    return fetch


def fetch_snapshots(
    requests: DataFrame,
    url: str,
    parallelism: int = 4,
    transport: str = "tickwise.sources.market_api:http_get",
    timeout: float = 30.0,
    max_tries: int = 3,
    rate_limit_pause: float = 60.0,
    backoff: float = 4.0,
) -> DataFrame:
    """Land one raw response per request row (``requested_ids``,
    ``extracted_at``), in the landed-response table's schema. ``url`` is the
    market API's coins-by-market endpoint."""
    spread = requests.select("requested_ids", "extracted_at").repartition(parallelism, "requested_ids")
    return spread.mapInPandas(
        _fetcher(transport, url, timeout, max_tries, rate_limit_pause, backoff), schema=MARKET_SNAPSHOTS
    )


def chunked_requests(spark: SparkSession, asset_ids: list[str], extracted_at, chunk_size: int = 250) -> DataFrame:
    """Requests for the configured asset ids, ``chunk_size`` ids per request
    (the API's page limit), all stamped with one snapshot instant. The ids
    are configuration, so they are chunked here and handed to Spark as
    request rows."""
    ids = sorted(set(asset_ids))
    chunks = [",".join(ids[i : i + chunk_size]) for i in range(0, len(ids), chunk_size)]
    rows = [(c, extracted_at) for c in chunks]
    return spark.createDataFrame(rows, "requested_ids string, extracted_at timestamp")
