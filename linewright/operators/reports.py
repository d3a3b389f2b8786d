"""Business reports computed from clean lines.

Each report aggregates the lines directly: distinct order counts and rounded amounts are not
additive across groups, so no report can be derived from another.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_distinct,
    desc,
    lit,
)

from linewright.distributed.lookup import null_safe_join
from linewright.distributed.rows import ascending
from linewright.functions.dates import month_label, month_start
from linewright.functions.logic import first_matching_name
from linewright.functions.numbers import percent, ratio
from linewright.operators import measures

# Inclusive upper bound of each discount band. The last band is unbounded.
DISCOUNT_BANDS = {
    "No discount": Decimal("0"),
    "Low (0-10%)": Decimal("0.10"),
    "Medium (10-20%)": Decimal("0.20"),
    "High (>20%)": None,
}

# Composite product key for reports, since ids are reissued and names are not unique.
PRODUCT_COLUMNS = ("product_name", "sub_category")


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Return a single row of KPIs. Days to ship are averaged over lines, not orders."""
    order_count = count_distinct("order_id")
    return lines.agg(
        order_count.alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        *measures.total_measures(),
        measures.profit_margin_pct(),
        ratio(F.sum("sales"), order_count).alias("average_order_value"),
        F.sum("quantity").alias("total_units_sold"),
        ratio(F.sum(measures.days_to_ship()), F.count("*"), 1).alias(
            "avg_fulfillment_days"
        ),
    )


def sales_by_region(lines: DataFrame) -> DataFrame:
    """Aggregate volume and margin by region. An order that spans regions counts in each."""
    return lines.groupBy("region").agg(
        *measures.volume_measures(), measures.profit_margin_pct()
    )


def profitability_by_category(lines: DataFrame) -> DataFrame:
    """Aggregate volume, margin and unweighted mean discount by category and sub-category."""
    return lines.groupBy("category", "sub_category").agg(
        *measures.volume_measures(),
        measures.profit_margin_pct(),
        percent(F.sum("discount"), F.count("*"), 1).alias("avg_discount_pct"),
    )


def top_product_sort_order() -> list[Column]:
    """Return the product sort order: `total_sales` descending, with ties broken by name."""
    return [desc("total_sales"), *ascending(*PRODUCT_COLUMNS)]


def top_products(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by rounded sales."""
    products = lines.groupBy(*PRODUCT_COLUMNS).agg(*measures.volume_measures())
    return products.orderBy(*top_product_sort_order()).limit(count)


def get_top_product_lines(stored_lines: DataFrame, count: int = 10) -> DataFrame:
    """Filter a stored table to the lines used by `top_products`, at the cost of an extra scan.

    Counting orders shuffles one row per product and order, whereas ranking only needs sums.
    """
    product_totals = stored_lines.groupBy(*PRODUCT_COLUMNS).agg(
        *measures.total_measures()
    )
    top_keys = (
        product_totals.orderBy(*top_product_sort_order())
        .limit(count)
        .select(*PRODUCT_COLUMNS)
    )
    return null_safe_join(stored_lines, broadcast(top_keys), PRODUCT_COLUMNS, "semi")


def discount_performance(
    lines: DataFrame, bands: Mapping[str, Decimal | None] = DISCOUNT_BANDS
) -> DataFrame:
    """Aggregate line count, totals and margin for each non-empty discount band."""
    band = first_matching_name(
        {
            name: lit(True) if upper_bound is None else col("discount") <= upper_bound
            for name, upper_bound in bands.items()
        }
    )
    return lines.groupBy(band.alias("discount_band")).agg(
        measures.line_items(), *measures.total_measures(), measures.profit_margin_pct()
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Aggregate volume by order month. Months with no lines are omitted."""
    months = lines.groupBy(month_start("order_date").alias("month")).agg(
        *measures.volume_measures()
    )
    return months.withColumn("month", month_label("month"))


LINE_REPORTS = {
    "kpi_summary": kpi_summary,
    "sales_by_region": sales_by_region,
    "profitability_by_category": profitability_by_category,
    "top_products": top_products,
    "discount_performance": discount_performance,
    "monthly_trend": monthly_trend,
}


def report_sort_order(report: str) -> list[Column]:
    """Return a report's sort order for display and export. Stored tables are unordered."""
    match report:
        case "dq_summary":
            return ascending("defect_type")
        case "kpi_summary":
            return ascending("total_orders")
        case "sales_by_region":
            return [desc("total_sales"), *ascending("region")]
        case "profitability_by_category":
            return ascending("total_profit", "category", "sub_category")
        case "top_products":
            return top_product_sort_order()
        case "discount_performance":
            return [array_position(lit(list(DISCOUNT_BANDS)), col("discount_band"))]
        case "monthly_trend":
            return ascending("month")
        case "business_summary":
            return ascending("metric_name")
    raise LookupError(f"no report is named {report!r}")
