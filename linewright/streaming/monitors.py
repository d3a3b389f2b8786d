"""Streaming monitors for data quality issues and late-arriving rows in the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, unix_micros

from linewright.distributed.rows import union_all
from linewright.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_divide,
    utc_day,
    utc_hour,
)
from linewright.functions.logic import explode_named_rows
from linewright.operators.checks import ROW_CHECKS
from linewright.sources.warehouse import Release
from linewright.streaming.runner import StreamJob

DAILY_DEFECTS = "daily_defects"
HOURLY_INTAKE = "hourly_intake"
LATE_ROWS = "late_rows"


def defect_monitor(
    feed: DataFrame, min_issues: int = 5, rate_denominator: int = 10
) -> StreamJob:
    """Count each check's issues per UTC day of `changed_at`. The state is one row per day.

    A check alerts when it flags at least `min_issues` rows, at a rate above 1 / `rate_denominator`.
    """
    daily_counts = feed.groupBy(utc_day("changed_at").alias("day")).agg(
        count("*").alias("rows"),
        *(count_if(check.met).alias(name) for name, check in ROW_CHECKS.items()),
    )
    count_columns = {name: ("rows", name) for name in ROW_CHECKS}
    issue_count = col("issue_count")
    report = daily_counts.select(
        "day",
        explode_named_rows(["defect_type", "row_count", "issue_count"], count_columns),
    )
    should_alert = (issue_count >= min_issues) & (
        issue_count * rate_denominator > col("row_count")
    )
    return StreamJob(
        "defect_monitor",
        report.withColumn("alert", should_alert),
        lambda release, rows: release.write(DAILY_DEFECTS, rows),
        output_mode="complete",
    )


def intake_monitor(feed: DataFrame, closes_after_hours: int = 25) -> StreamJob:
    """Count rows per UTC hour of `changed_at`, and copy late rows to a side table.

    A row is late if it arrives at least `closes_after_hours` after the start of its hourly window.
    Lateness is based on the row's own timestamps, so it is independent of processing time.
    """
    hour_start = utc_hour("changed_at")
    is_late = (
        _micros_between(hour_start, "received_at")
        >= closes_after_hours * MICROS_PER_HOUR
    )
    delay_seconds = floor_divide(
        _micros_between("changed_at", "received_at"), MICROS_PER_SECOND
    )

    def apply_batch(release: Release, rows: DataFrame) -> None:
        row_metrics = rows.select(
            hour_start.alias("hour_start"),
            (~is_late).cast("long").alias("on_time_rows"),
            is_late.cast("long").alias("late_rows"),
            greatest(delay_seconds, lit(0)).alias("max_delay_seconds"),
        )
        existing_metrics = (
            [release.read(HOURLY_INTAKE)] if HOURLY_INTAKE in release else []
        )
        hourly_metrics = (
            union_all([row_metrics, *existing_metrics])
            .groupBy("hour_start")
            .agg(
                F.sum("on_time_rows").alias("on_time_rows"),
                F.sum("late_rows").alias("late_rows"),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
        )
        release.write_all(
            {HOURLY_INTAKE: hourly_metrics}, append={LATE_ROWS: rows.where(is_late)}
        )

    return StreamJob("intake_monitor", feed, apply_batch)


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
