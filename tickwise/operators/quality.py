"""Declared data tests on staged prices and staged runs.

Each check has two forms: the offending rows (``check_*``), which pass when
empty, and a failure count in ``run_checks``. Counting is one pass of
``count_if`` per model, unpivoted into one row per check; offending rows of
all checks of a model come from one scan that explodes the failing check
names of each row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import clock

PRICE_NOT_NULL = ["price_id", "symbol", "price_usd", "market_cap", "volume_24h", "extracted_at"]
PRICE_MIN_ZERO = ["price_usd", "market_cap", "volume_24h"]
RUN_NOT_NULL = ["run_id", "stage", "status"]

STAGED_PRICES = "staged_prices"
STAGED_RUNS = "staged_runs"


def _price_conditions(as_of) -> list[tuple[str, str, Column]]:
    """(check name, column, failing condition) of the row-level price checks."""
    checks = [(f"not_null_{c}", c, F.col(c).isNull()) for c in PRICE_NOT_NULL]
    checks += [(f"accepted_range_{c}", c, F.coalesce(F.col(c) < 0, F.lit(False))) for c in PRICE_MIN_ZERO]
    checks.append(
        (
            "expression_extracted_at",
            "extracted_at",
            F.coalesce(F.col("extracted_at") > clock.ts_lit(as_of), F.lit(False)),
        )
    )
    return checks


def _run_conditions() -> list[tuple[str, str, Column]]:
    return [(f"not_null_{c}", c, F.col(c).isNull()) for c in RUN_NOT_NULL]


def check_unique_price_id(stg: DataFrame) -> DataFrame:
    """Non-null price ids occurring more than once, with their counts."""
    return (
        stg.where(F.col("price_id").isNotNull())
        .groupBy("price_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _failing_rows(df: DataFrame, checks, id_col: str, model: str) -> DataFrame:
    """One row per (row, failing check): model, check name, column, record id."""
    tags = F.array_compact(
        F.array(*[F.when(cond, F.struct(F.lit(name).alias("check_name"), F.lit(col).alias("column_name"))) for name, col, cond in checks])
    )
    return df.select(F.col(id_col).alias("record_id"), F.explode(tags).alias("t")).select(
        F.lit(model).alias("model"),
        F.col("t.check_name").alias("check_name"),
        F.col("t.column_name").alias("column_name"),
        "record_id",
    )


def check_not_null(stg: DataFrame, staged_runs: DataFrame) -> DataFrame:
    """Rows with a null in a column declared not null, one row per row and column."""
    prices = _failing_rows(stg, [(f"not_null_{c}", c, F.col(c).isNull()) for c in PRICE_NOT_NULL], "price_id", STAGED_PRICES)
    runs = _failing_rows(staged_runs, _run_conditions(), "run_id", STAGED_RUNS)
    return prices.unionByName(runs).select("model", "column_name", "record_id")


def check_accepted_range(stg: DataFrame, minimum: float = 0.0) -> DataFrame:
    """Staged rows with a price, market cap or volume below ``minimum``; null passes."""
    vals = F.array_compact(
        F.array(
            *[
                F.when(F.col(c) < minimum, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                for c in PRICE_MIN_ZERO
            ]
        )
    )
    return stg.select("price_id", F.explode(vals).alias("t")).select(
        "price_id", F.col("t.column_name").alias("column_name"), F.col("t.value").alias("value")
    )


def check_future_extraction(stg: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Staged rows stamped after ``as_of``."""
    return stg.where(F.col("extracted_at") > clock.ts_lit(as_of)).select("price_id", "symbol", "extracted_at")


def stale_row_count(stg: DataFrame, as_of: str | datetime | int | None = None, max_hours: float = 2) -> DataFrame:
    """Rows strictly older than ``as_of - max_hours`` (a metric, not a test)."""
    cutoff = clock.to_micros(as_of) - int(max_hours * 3_600_000_000)
    return stg.agg(F.count_if(F.col("extracted_at") < F.timestamp_micros(F.lit(cutoff))).alias("stale_rows"))


def _counts(df: DataFrame, checks, model: str) -> DataFrame:
    counted = df.agg(*[F.count_if(cond).alias(name) for name, _, cond in checks])
    stack = ", ".join(f"'{name}', '{col}', `{name}`" for name, col, _ in checks)
    return counted.selectExpr(
        f"'{model}' AS model",
        f"stack({len(checks)}, {stack}) AS (check_name, column_name, failures)",
    )


def run_checks(stg: DataFrame, staged_runs: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """The fourteen declared tests with failure counts and verdicts."""
    unique = check_unique_price_id(stg).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(STAGED_PRICES).alias("model"),
        F.lit("unique_price_id").alias("check_name"),
        F.lit("price_id").alias("column_name"),
        "failures",
    )
    counts = (
        unique.unionByName(_counts(stg, _price_conditions(as_of), STAGED_PRICES))
        .unionByName(_counts(staged_runs, _run_conditions(), STAGED_RUNS))
    )
    return counts.select(
        "check_name", "model", "column_name", F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_failures(stg: DataFrame, staged_runs: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Offending records of every check: ``check_name, model, record_id``.
    Row checks give one row per offending staged row; the unique check gives
    each repeated price id once."""
    unique = check_unique_price_id(stg).select(
        F.lit("unique_price_id").alias("check_name"),
        F.lit(STAGED_PRICES).alias("model"),
        F.col("price_id").alias("record_id"),
    )
    prices = _failing_rows(stg, _price_conditions(as_of), "price_id", STAGED_PRICES)
    runs = _failing_rows(staged_runs, _run_conditions(), "run_id", STAGED_RUNS)
    rows = prices.unionByName(runs).select("check_name", "model", "record_id")
    return unique.unionByName(rows)
