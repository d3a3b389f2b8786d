"""Batch and streaming ingestion of the change feed of new and corrected lines.

Each streaming query processes the available data and stops. Rerunning it with the same
`output_dir` resumes where the previous run ended.
"""

from pyspark.sql import DataFrame, SparkSession

from linewright.operators.feed import build_version_history
from linewright.plans import ledger
from linewright.schema import KEY, LINE_COLUMNS
from linewright.sources.tables import CSV_FILES, FEED, LEDGER
from linewright.sources.warehouse import Warehouse
from linewright.streaming import ingest, monitors, regional_sales, sessions, versions

HISTORY = "line_version_history"


def merge_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored ledger copy, keeping the latest valid version of each line."""
    warehouse = Warehouse(spark, output_dir)
    ledger.open_ledger(LEDGER.read(spark, data_dir), warehouse)
    return ledger.merge_feed(FEED.read(spark, data_dir), warehouse).select(
        *LINE_COLUMNS, "action"
    )


def gate_feed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each feed batch as a unit, so an invalid batch doesn't block the others."""
    return ledger.validate_and_publish_batches(
        FEED.read(spark, data_dir), Warehouse(spark, output_dir)
    )


def line_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each line with its validity interval (SCD Type 2)."""
    history = build_version_history(
        LEDGER.read(spark, data_dir), FEED.read(spark, data_dir)
    )
    validity_columns = ("version_no", "valid_from", "valid_to", "is_current")
    dimension_columns = ("order_id", "order_date", "ship_date", "region")
    measure_columns = ("sales", "quantity", "discount", "profit")
    stored_history = Warehouse(spark, output_dir).write(HISTORY, history)
    return stored_history.select(
        KEY, *validity_columns, *dimension_columns, *measure_columns
    )


def refresh_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the ledger's stored trend for the months affected by the feed."""
    lines = LEDGER.read(spark, data_dir)
    feed = FEED.read(spark, data_dir)
    return ledger.refresh_trend(lines, feed, Warehouse(spark, output_dir))


def daily_ledger_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a KPI snapshot as of the end of each day in the feed."""
    lines = LEDGER.read(spark, data_dir)
    feed = FEED.read(spark, data_dir)
    return ledger.store_daily_closes(lines, feed, Warehouse(spark, output_dir))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming CSV files into the raw table, deduplicating files by content."""
    job = ingest.csv_ingest(CSV_FILES.read_stream(spark, data_dir))
    return ingest.read_ingested_contents(job.catch_up(Warehouse(spark, output_dir)))


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming lines and write them to a typed version log, dropping redeliveries."""
    job = versions.version_log(FEED.read_stream(spark, data_dir))
    return job.catch_up(Warehouse(spark, output_dir)).read(versions.VERSION_LOG)


def stream_dq_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count defects per day in incoming lines and alert when a defect type spikes."""
    job = monitors.defect_monitor(FEED.read_stream(spark, data_dir))
    return job.catch_up(Warehouse(spark, output_dir)).read(monitors.DAILY_DEFECTS)


def stream_hourly_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming lines per event-time hour, separating out late arrivals."""
    job = monitors.intake_monitor(FEED.read_stream(spark, data_dir))
    return job.catch_up(Warehouse(spark, output_dir)).read(monitors.HOURLY_INTAKE)


def stream_order_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group incoming lines into activity sessions for each order."""
    job = sessions.order_sessions(FEED.read_stream(spark, data_dir))
    return sessions.read_current_sessions(job.catch_up(Warehouse(spark, output_dir)))


def stream_sales_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ledger's regional sales report, handling out-of-order corrections."""
    warehouse = Warehouse(spark, output_dir)
    regional_sales.initialize_report(LEDGER.read(spark, data_dir), warehouse)
    job = regional_sales.regional_sales(FEED.read_stream(spark, data_dir))
    return regional_sales.read_current_report(job.catch_up(warehouse))
