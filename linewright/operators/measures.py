"""Shared aggregate expressions that keep metric definitions consistent across reports.

An *order* is a distinct non-null `order_id`; a *line item* is a row. Ratios use unrounded sums.
Distinct counts are exact: Spark shuffles by group and ID, so large groups do not cause skew.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff

from linewright.functions.numbers import percent, round_decimal


def orders() -> Column:
    return count_distinct("order_id").alias("orders")


def line_items() -> Column:
    return count("*").alias("line_items")


def total_measures() -> list[Column]:
    """Return the `total_sales` and `total_profit` aggregates."""
    return [
        round_decimal(F.sum(name)).alias(f"total_{name}")
        for name in ("sales", "profit")
    ]


def volume_measures() -> list[Column]:
    """Return the order count, line item count, total sales and total profit aggregates."""
    return [orders(), line_items(), *total_measures()]


def profit_margin_pct() -> Column:
    """Return profit as a percentage of sales, or null if there are no sales."""
    return percent(F.sum("profit"), F.sum("sales")).alias("profit_margin_pct")


def days_to_ship() -> Column:
    """Return the number of days from order date to ship date."""
    return datediff("ship_date", "order_date")
