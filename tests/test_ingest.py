"""Ingest, payload parsing and constraints against single-process versions."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import sequential_ingest
from tickwise.plans import jobs, warehouse
from tickwise.sources import tables


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _ts(v):
    return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)


def test_ingest_matches_sequential_rules(spark, root):
    snap = tables.market_snapshots(spark, root).toPandas()
    snap["extracted_at"] = snap["extracted_at"].map(_ts)
    stored = tables.price_ticks(spark, root).select("symbol", "extracted_at").toPandas()
    stored_keys = {(s, _ts(t)) for s, t in stored.itertuples(index=False)}
    want = sequential_ingest(snap, stored_keys)
    out = warehouse.new_root(spark, "test-ingest")
    got = jobs.ingest_landings(spark, root, tables.market_snapshots(spark, root), out).toPandas()
    assert {r.landing_id: (r.status, r.records_processed) for r in got.itertuples()} == want
    assert got["run_id"].is_unique
    # a second run over the same landings appends nothing
    again = jobs.ingest_landings(spark, root, tables.market_snapshots(spark, root), out)
    assert again.agg(F.sum("records_processed")).first()[0] == 0
    appended = sum(n for s, n in want.values() if s == "success")
    assert jobs.stored_prices(spark, root, out).count() == len(stored) + appended


def test_ingest_logs_both_stages(spark, data_root):
    root = f"{data_root}/sf0.01"
    out = warehouse.new_root(spark, "test-ingest-log")
    res = jobs.ingest_landings(spark, root, tables.market_snapshots(spark, root), out)
    log = jobs.stored_run_log(spark, root, out)
    runs = log.join(res.select("run_id", F.col("status").alias("landing_status"), "error"), "run_id")
    stages = {(r.landing_status, r.error.startswith("HTTP") if r.error else False, r.stage, r.status)
              for r in runs.collect()}
    assert ("success", False, "extract", "success") in stages
    assert ("success", False, "load", "success") in stages
    assert ("failed", True, "extract", "failed") in stages
    assert all(not (http and stage == "load") for _, http, stage, _ in stages)
