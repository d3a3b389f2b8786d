"""Entry points for the end-to-end reporting pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from linewright.operators.checks import dq_summary
from linewright.operators.cleaning import clean_orders
from linewright.operators.loading import audit_files
from linewright.plans import exports, outputs, publishing
from linewright.plans.acceptance import run_acceptance_checks
from linewright.plans.loading import load_folder
from linewright.plans.recovery_drill import simulate_failure_and_restart
from linewright.plans.reporting_run import run_reports
from linewright.sources.scratch import create_scratch_folder
from linewright.sources.tables import CSV_FILES, FEED, RAW_LINES
from linewright.sources.warehouse import Warehouse


def csv_to_reports_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from CSV ingestion to report export and return a run summary."""
    return run_reports(spark, data_dir, output_dir or create_scratch_folder(spark))


def load_raw_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all valid CSV files into the raw table and list the rejected files."""
    with Warehouse(spark, output_dir).release() as release:
        return load_folder(release, data_dir)


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's load status, error location and the file it duplicates, if any."""
    return audit_files(CSV_FILES.read(spark, data_dir))


def publish_clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw table and the feed, publishing each only if it satisfies all constraints."""
    extracts = {table.name: table.read(spark, data_dir) for table in (RAW_LINES, FEED)}
    return publishing.publish_extracts(Warehouse(spark, output_dir), extracts)


def materialize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean lines to a table without validating constraints, and read it back."""
    clean_lines = clean_orders(RAW_LINES.read(spark, data_dir))
    return Warehouse(spark, output_dir).write(outputs.CLEAN, clean_lines)


def build_business_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the data once, publish the seven business reports in one release and summarize them."""
    with Warehouse(spark, output_dir).release() as release:
        publishing.store_without_validation(release, RAW_LINES.read(spark, data_dir))
    return publishing.describe_reports(release)


def export_clean_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean lines as CSV sorted by key, and return the records as written."""
    with Warehouse(spark, output_dir).release() as release:
        release.write(outputs.CLEAN, clean_orders(RAW_LINES.read(spark, data_dir)))
        partition_counts = exports.export_clean(release)
    return exports.read_clean_records(release, partition_counts)


def export_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the quality summary and the business reports, and return the records as written."""
    raw = RAW_LINES.read(spark, data_dir)
    with Warehouse(spark, output_dir).release() as release:
        publishing.store_without_validation(
            release, raw, {outputs.QUALITY: dq_summary(raw)}
        )
        exports.export_reports(release)
    return exports.read_report_records(release)


def rerun_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure during cleaning, restart, and count visible rows after each attempt."""
    return simulate_failure_and_restart(
        RAW_LINES.read(spark, data_dir), Warehouse(spark, output_dir)
    )


def acceptance_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw table, the clean table and the reports, then check that they reconcile."""
    raw = RAW_LINES.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.release() as release:
        publishing.store_without_validation(release, raw, {outputs.RAW: raw})
    return run_acceptance_checks(spark, warehouse.root.path)
