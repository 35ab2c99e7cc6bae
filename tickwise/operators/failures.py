"""Why run stages fail, and how fast they recover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TRACEBACK = r"\ATraceback \(most recent call last\):\r?(?:\n[ \t][^\n]*+)*+(?:\n|\z)"


def failure_cause(message: str | Column) -> Column:
    """An error message without what differs between failures of one cause: the
    frames of a traceback, ids (runs of four or more digits) and line breaks."""
    cause = F.regexp_replace(message, _TRACEBACK, "")
    cause = F.regexp_replace(cause, "[0-9]{4,}", "#")
    return F.trim(F.regexp_replace(cause, r"[ \t\r\n]+", " "))


def _with_recovery(runs: DataFrame) -> DataFrame:
    """``runs`` with ``recovered_at``, the stage's next later start of a successful
    run. It is sought within the date first, then among the first successes of
    later dates, so that no task holds a stage's whole history."""
    success = F.when(F.col("status") == "success", F.col("started_at"))
    runs = runs.withColumn("run_date", F.to_date("started_at"))
    later_that_day = Window.partitionBy("stage", "run_date").orderBy(F.unix_micros("started_at").desc())
    later_that_day = later_that_day.rangeBetween(Window.unboundedPreceding, -1)
    later_dates = Window.partitionBy("stage").orderBy(F.col("run_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    dates = runs.groupBy("stage", "run_date").agg(F.min(success).alias("first_success"))
    dates = dates.select("stage", "run_date", F.min("first_success").over(later_dates).alias("next_success"))
    found = runs.withColumn("same_day", F.min(success).over(later_that_day)).where("status = 'failed'")
    return found.join(dates, ["stage", "run_date"]).withColumn("recovered_at", F.coalesce("same_day", "next_success"))


def failure_causes(runs: DataFrame) -> DataFrame:
    """Failed run stages by stage and cause: how many, since when, and the mean
    seconds until the stage next started a run that succeeded."""
    runs = runs.select("stage", "status", "started_at", "error_message")
    seconds = (F.unix_micros("recovered_at") - F.unix_micros("started_at")) / 1e6
    return (
        _with_recovery(runs)
        .groupBy("stage", failure_cause("error_message").alias("cause"))
        .agg(
            F.count("*").alias("failures"),
            F.min("started_at").alias("first_failed_at"),
            F.max("started_at").alias("last_failed_at"),
            F.avg(seconds).alias("avg_recovery_seconds"),
        )
    )
