"""Queries that clean the raw table, in full or step by step, and audit the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linewright.distributed.lookup import Lookup
from linewright.operators import audits, cleaning, reconciliation, recovery
from linewright.schema import KEY
from linewright.sources.tables import RAW_LINES
from linewright.sources.warehouse import Warehouse

QUARANTINE = "rejected_rows"
REPAIR_LOG = "repair_log"
RECOVERED = "recovered_lines"
UNRECOVERED = "lost_rows"


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, normalize, repair and deduplicate the raw lines."""
    return cleaning.clean_orders(RAW_LINES.read(spark, data_dir))


def filter_parseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw rows with a valid key and parseable numeric values."""
    return cleaning.filter_parseable(RAW_LINES.read(spark, data_dir))


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and upper-case the raw order, customer and product IDs."""
    return cleaning.normalize_ids(RAW_LINES.read(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the raw ship modes, segments, regions and categories."""
    return cleaning.normalize_labels(RAW_LINES.read(spark, data_dir))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the raw name and location columns."""
    return cleaning.trim_text(RAW_LINES.read(spark, data_dir))


def normalize_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the raw postal codes and strip the trailing `.0` added by spreadsheets."""
    return cleaning.normalize_postal_code(RAW_LINES.read(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw order and ship dates."""
    return cleaning.parse_dates(RAW_LINES.read(spark, data_dir))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw amounts, quantities and discounts, preserving their signs."""
    return cleaning.parse_numbers(RAW_LINES.read(spark, data_dir))


def repair_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw numbers and take the absolute value of sales, quantity and discount."""
    return cleaning.repair_signs(parse_numbers(spark, data_dir))


def filter_valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw dates and keep the rows shipped on or after their order date."""
    return cleaning.filter_valid_dates(parse_dates(spark, data_dir))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate uncleaned raw rows by key, keeping the row that sorts first in column order.

    All rows with a missing key are retained.
    """
    return cleaning.dedupe_by_key(RAW_LINES.read(spark, data_dir))


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows dropped by cleaning, with reasons; return counts per key and reason."""
    rejected = audits.rejected_rows(RAW_LINES.read(spark, data_dir))
    quarantined = Warehouse(spark, output_dir).write(QUARANTINE, rejected)
    return quarantined.groupBy(KEY, "reason").agg(count("*").alias("rejected_rows"))


def repair_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit log of every cell changed by cleaning, with its before and after values."""
    repair_log = audits.build_repair_log(RAW_LINES.read(spark, data_dir))
    return Warehouse(spark, output_dir).write(REPAIR_LOG, repair_log)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw rows that share a key as redundant duplicates or conflicting records."""
    return audits.find_key_conflicts(RAW_LINES.read(spark, data_dir))


def row_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key ranges missing from the clean table and report whether they are in the raw data."""
    return audits.find_key_gaps(RAW_LINES.read(spark, data_dir))


def reconciliation_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between the raw and clean totals by cause."""
    raw = RAW_LINES.read(spark, data_dir)
    return reconciliation.reconciliation_bridge(raw, cleaning.clean_orders(raw))


def reconciliation_by_month_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months and regions whose metrics are affected by data quality issues."""
    raw = RAW_LINES.read(spark, data_dir)
    return reconciliation.reconciliation_by_month_region(
        raw, cleaning.clean_orders(raw)
    )


def recover_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover lines rejected only for formatting; store them and the unrecoverable raw rows."""
    dropped_rows = recovery.find_dropped_key_rows(RAW_LINES.read(spark, data_dir))
    with Warehouse(spark, output_dir).release() as release:
        recovered = release.write(RECOVERED, recovery.recover_lines(dropped_rows))
        recovered_keys = Lookup(recovered.select(KEY), [KEY], stored=True)
        release.write(UNRECOVERED, recovered_keys.join(dropped_rows, "anti"))
    return recovered
