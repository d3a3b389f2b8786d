"""Sales analysis on the ledger."""

from pyspark.sql import DataFrame, SparkSession

from linewright.operators import baskets, breakdowns, sketches, trends
from linewright.operators.profit_bridge import profit_bridge
from linewright.sources.tables import LEDGER
from linewright.sources.warehouse import Warehouse

SKETCHES = "monthly_sketches"


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report measures for every combination of year, region, segment and category."""
    return breakdowns.sales_cube(LEDGER.read(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per region and month."""
    return breakdowns.top_products_per_region(LEDGER.read(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales and assign ABC classes by cumulative share."""
    return breakdowns.classify_products_abc(LEDGER.read(spark, data_dir))


def discount_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the break-even discount for each region and sub-category."""
    return breakdowns.discount_break_even(LEDGER.read(spark, data_dir))


def fulfillment_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of days to ship, per ship mode and region."""
    return breakdowns.fulfillment_times(LEDGER.read(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly sales, growth and year-to-date totals per region and category."""
    return trends.monthly_growth(LEDGER.read(spark, data_dir))


def trailing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs over a trailing 30-day window, with exact order and customer counts."""
    return trends.trailing_kpis(LEDGER.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new customers."""
    return trends.cohort_retention(LEDGER.read(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently ordered together and compute their lift."""
    return baskets.find_frequent_pairs(LEDGER.read(spark, data_dir))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches per region and use them to estimate distinct orders and customers."""
    monthly_sketches = sketches.build_monthly_sketches(LEDGER.read(spark, data_dir))
    return sketches.roll_up_sketches(
        Warehouse(spark, output_dir).write(SKETCHES, monthly_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value quantiles for each segment."""
    return sketches.order_value_quantiles(LEDGER.read(spark, data_dir))


def profit_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sub-category's yearly profit change by volume, price, cost and assortment."""
    return profit_bridge(LEDGER.read(spark, data_dir))
