"""Approximate aggregations that use fixed-size sketches to avoid shuffling every id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    date_format,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from linewright.distributed.lookup import Lookup
from linewright.functions.dates import month_label, month_start
from linewright.functions.logic import explode_named_rows
from linewright.functions.text import normal_id
from linewright.operators.profiling import cells
from linewright.sources.scratch import pin

KEY_COLUMNS = ("order_id", "customer_id", "product_id", "postal_code")

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCH_COLUMNS = {"orders": "order_id", "customers": "customer_id"}


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog sketches of orders and customers by region and month."""

    def build_sketch(column: str) -> Column:
        # Hash first: the sketch ignores empty strings, which count as ids here.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)

    sketches = (
        build_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()
    )
    return lines.groupBy("region", month_start("order_date").alias("month")).agg(
        count("*").alias("line_items"), *sketches
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per region for each month, year and `all`."""
    periods = array(month_label("month"), date_format("month", "yyyy"), lit("all"))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_COLUMNS
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(F.sum("line_items").alias("line_items"), *estimates)
    )


def order_value_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per segment, with a rank error of at most `1 / accuracy`.

    The sketch uses doubles, which lose precision for large amounts. Each estimate is therefore
    matched back to its exact order values, and the first to reach the target rank is returned.
    """
    order_values = pin(
        lines.groupBy("segment", "order_id")
        .agg(F.sum("sales").alias("value"))
        .drop("order_id")
    )
    double_value = col("value").cast("double")
    estimate = col("estimate")
    sketch = percentile_approx(
        double_value, [percentile / 100 for percentile in percentiles], accuracy
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    estimates = (
        order_values.groupBy("segment")
        .agg(count("*").alias("orders"), sketch.alias("estimates"))
        .select(
            "segment", "orders", explode(by_percentile).alias("percentile", "estimate")
        )
    )
    group_columns = ("segment", "percentile", "orders")
    rank = F.sum("count").over(
        Window.partitionBy(*group_columns).orderBy(asc_nulls_first("exact"))
    )
    meets_target_rank = col("rank") * 100 >= col("orders") * col("percentile")
    value_at_rank = F.min(when(meets_target_rank, col("exact")))
    return (
        Lookup(estimates, ["segment"])
        .join(order_values)
        .where(double_value <= estimate)
        .groupBy(
            *group_columns, when(double_value == estimate, col("value")).alias("exact")
        )
        .count()
        .withColumn("rank", rank)
        .groupBy(*group_columns)
        .agg(coalesce(value_at_rank, F.max("exact")).alias("order_value"))
    )


def find_frequent_keys(
    raw: DataFrame, columns: Sequence[str] = KEY_COLUMNS, inverse_support: int = 200
) -> DataFrame:
    """Return normalized values found in more than `1 / inverse_support` of rows, with counts.

    The first scan finds candidates using a fixed number of counters per column, with no false
    negatives. The second counts only those candidates, so rare ids are never shuffled.
    """
    normalized = raw.select(*(normal_id(col(name)).alias(name) for name in columns))
    frequent_items = normalized.stat.freqItems(
        list(columns), support=1 / (inverse_support + 1)
    )
    candidates = frequent_items.select(
        explode_named_rows(
            ["column_name", "values"], {name: [f"{name}_freqItems"] for name in columns}
        )
    ).select("column_name", explode_outer("values").alias("value"))
    return (
        cells(normalized, columns)
        .join(broadcast(candidates), ["column_name", "value"], "semi")
        .groupBy("column_name", "value")
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") * inverse_support > raw.agg(count("*")).scalar())
    )
