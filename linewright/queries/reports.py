"""Business reports, each computed directly from the raw table and sorted for display.

To build several reports, prefer `runs.build_business_reports`, which cleans the data only once.
"""

from pyspark.sql import DataFrame, SparkSession

from linewright.operators import reconciliation
from linewright.operators.checks import dq_summary
from linewright.operators.cleaning import clean_orders
from linewright.operators.reports import LINE_REPORTS, report_sort_order
from linewright.sources.tables import RAW_LINES


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs: orders, customers, sales, profit, margin, units and days to ship."""
    return _build_report(spark, data_dir, "kpi_summary")


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, lines, sales, profit and margin per region, highest sales first."""
    return _build_report(spark, data_dir, "sales_by_region")


def profitability_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit, margin and mean discount per sub-category, lowest profit first."""
    return _build_report(spark, data_dir, "profitability_by_category")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales."""
    return _build_report(spark, data_dir, "top_products")


def discount_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and margin per discount band, in ascending order of discount."""
    return _build_report(spark, data_dir, "discount_performance")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, lines, sales and profit per order month."""
    return _build_report(spark, data_dir, "monthly_trend")


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact of defects on line count, sales and profit."""
    raw = RAW_LINES.read(spark, data_dir)
    summary = reconciliation.business_summary(raw, clean_orders(raw))
    return summary.orderBy(*report_sort_order("business_summary"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of raw rows, orders, issues, and sales before and after cleaning."""
    raw = RAW_LINES.read(spark, data_dir)
    return reconciliation.run_summary(raw, dq_summary(raw), clean_orders(raw)).drop(
        "status"
    )


def _build_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lines = clean_orders(RAW_LINES.read(spark, data_dir))
    return LINE_REPORTS[name](lines).orderBy(*report_sort_order(name))
