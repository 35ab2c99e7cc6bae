"""tickwise: market price snapshot analytics on Spark.

The library turns landed market API responses and an ingest run log into a
clean price time series, hourly and daily marts, latest-price rankings,
data-quality checks, run statistics, health reports and alerts. Every
transformation is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions so Catalyst can prune, push down and plan it; the
continuous parts have Structured Streaming forms.

Packages:

* ``tickwise.functions`` - column expressions (classifiers, text, time).
* ``tickwise.operators`` - DataFrame transformations (staging, marts,
  health, alerts, reports, checks, market metrics).
* ``tickwise.sources`` - readers with declared schemas, payload parsing,
  CSV seeds, JDBC and the market API source.
* ``tickwise.plans`` - jobs that read tables by path, build and store
  models, and run the audited ingest.
* ``tickwise.streaming`` - Structured Streaming forms of ingest, dedup,
  windowed aggregates, latest prices, tick changes, run log and alerts.
"""

__version__ = "0.1.0"
