"""Data quality checks and profiling for the raw table and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from linewright.operators import checks, constraints, profiling, sketches
from linewright.operators.cleaning import clean_orders
from linewright.operators.rules import check_rules
from linewright.plans import outputs
from linewright.schema import KEY
from linewright.sources.files import Location, relative_file_path
from linewright.sources.tables import LEDGER, RAW_LINES, RULES
from linewright.sources.warehouse import Warehouse


def dq_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each of the ten defect types in the raw table and write the summary."""
    summary = checks.dq_summary(RAW_LINES.read(spark, data_dir))
    return Warehouse(spark, output_dir).write(outputs.QUALITY, summary)


def dq_negative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales amounts that start with a minus sign."""
    return _run_single_check(spark, data_dir, "negative_sales")


def dq_currency_formatted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales amounts that start with a dollar sign."""
    return _run_single_check(spark, data_dir, "currency_formatted_sales")


def dq_null_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer names that are null or a null marker."""
    return _run_single_check(spark, data_dir, "null_customer_name")


def dq_null_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postal codes that are null or a null marker."""
    return _run_single_check(spark, data_dir, "null_postal_code")


def dq_mixed_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a date in either of the two slash-separated formats."""
    return _run_single_check(spark, data_dir, "mixed_date_formats")


def dq_whitespace_case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a whitespace-padded or lowercase ship mode, category or region."""
    return _run_single_check(spark, data_dir, "whitespace_case_labels")


def dq_malformed_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order IDs that are still malformed after trimming and uppercasing."""
    return _run_single_check(spark, data_dir, "malformed_order_id")


def dq_malformed_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer IDs that are still malformed after trimming and uppercasing."""
    return _run_single_check(spark, data_dir, "malformed_customer_id")


def dq_malformed_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product IDs that are still malformed after trimming and uppercasing."""
    return _run_single_check(spark, data_dir, "malformed_product_id")


def dq_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null or duplicate key."""
    return checks.dq_summary(RAW_LINES.read(spark, data_dir), checks={})


def dq_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign errors, missing states and unnormalized IDs that the ten standard checks miss."""
    return checks.dq_summary(
        RAW_LINES.read(spark, data_dir), checks.SUPPLEMENTAL_CHECKS, key=None
    )


def dq_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks before and after cleaning to show which defects remain."""
    raw = RAW_LINES.read(spark, data_dir)
    return checks.dq_before_after(raw, clean_orders(raw))


def sampled_dq_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the defect counts from a 10% random sample of the raw rows."""
    row_position = [
        relative_file_path(Location(spark, RAW_LINES.path(data_dir))),
        "_metadata.row_index",
    ]
    return checks.estimate_issues(RAW_LINES.read(spark, data_dir), row_position)


def flag_defective_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defective raw rows, each with the checks that it fails."""
    flagged = checks.flag_defective_rows(RAW_LINES.read(spark, data_dir))
    return flagged.select(KEY, "order_id", "customer_id", "defect_types")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each constraint after casting the raw lines without repairing them."""
    return constraints.check_constraints(_read_typed_without_repair(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that would violate the primary key constraint."""
    return constraints.check_primary_key(RAW_LINES.read(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column after casting the raw lines."""
    return constraints.check_not_null(_read_typed_without_repair(spark, data_dir))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each amount and date rule after casting the raw lines."""
    return constraints.check_row_rules(_read_typed_without_repair(spark, data_dir))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger and return it only if it satisfies every constraint."""
    return constraints.enforce_constraints(LEDGER.read(spark, data_dir))


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data stewards' rules on the raw table and evaluate each against its tolerance."""
    return check_rules(RAW_LINES.read(spark, data_dir), RULES.read(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, null markers, padding, distinct values and lengths."""
    return profiling.column_profile(RAW_LINES.read(spark, data_dir))


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of the raw IDs, dates, postal codes and numbers."""
    return profiling.profile_formats(RAW_LINES.read(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder values and heavy hitters in the raw key columns."""
    return sketches.find_frequent_keys(RAW_LINES.read(spark, data_dir))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependency violations in ledger orders, customers, products and locations."""
    return profiling.dependency_violations(LEDGER.read(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the newly cleaned lines with the ledger to detect drift and unseen values."""
    current = clean_orders(RAW_LINES.read(spark, data_dir))
    return profiling.distribution_drift(LEDGER.read(spark, data_dir), current)


def _run_single_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    selected_checks = {name: checks.ROW_CHECKS[name]}
    return checks.dq_summary(RAW_LINES.read(spark, data_dir), selected_checks, key=None)


def _read_typed_without_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.cast_without_repair(RAW_LINES.read(spark, data_dir))
