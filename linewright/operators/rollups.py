"""Order and customer tables derived from denormalized lines.

Both use aggregations rather than windows, so skewed keys (a very large order or the walk-in
account) are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    max_by,
    min_by,
    struct,
    when,
)

from linewright.functions.text import is_missing
from linewright.operators import measures
from linewright.schema import KEY

CUSTOMER_ATTRIBUTES = ("customer_name", "segment", "postal_code")


def order_headers(lines: DataFrame) -> DataFrame:
    """Build one row per order. `consistent` is true if its lines share a customer and date."""

    def has_single_value(name: str) -> Column:
        return F.min(name) == F.max(name)

    return lines.groupBy("order_id").agg(
        min_by("customer_id", KEY).alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("last_ship_date"),
        datediff(F.max("ship_date"), F.min("order_date")).alias("fulfillment_days"),
        measures.line_items(),
        count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("units"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        (has_single_value("customer_id") & has_single_value("order_date")).alias(
            "consistent"
        ),
    )


def customer_master(lines: DataFrame) -> DataFrame:
    """Build one row per customer with the latest non-missing attributes and lifetime metrics."""

    def get_latest_non_missing(name: str) -> Column:
        sort_key = when(~is_missing(col(name)), struct("order_date", KEY))
        return max_by(name, sort_key).alias(name)

    return lines.groupBy("customer_id").agg(
        *map(get_latest_non_missing, CUSTOMER_ATTRIBUTES),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        *measures.volume_measures(),
    )
