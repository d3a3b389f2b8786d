"""Time series metrics for sales.

All windows run over rows pre-aggregated by month or day, so partition size is bounded by the
date range regardless of how many lines a customer or region has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    explode_outer,
    expr,
    lag,
    lit,
    months_between,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from linewright.distributed import keys
from linewright.distributed.rows import union_all
from linewright.functions.dates import month_label, month_start
from linewright.functions.numbers import exact_sum, percent, ratio, round_decimal

SERIES_COLUMNS = ("region", "category")
TRAILING_DAYS = 30


def monthly_series(lines: DataFrame) -> DataFrame:
    """Return exact monthly `sales` per series, zero-filling gaps across the table's date range."""
    month = month_start("order_date")
    monthly_sales = lines.groupBy(*SERIES_COLUMNS, month.alias("month")).agg(
        F.sum("sales").alias("sales")
    )
    date_spine = lines.agg(
        sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH"))
    )
    # Explode the date spine on the first row of each series; other rows keep their own month.
    is_first = (
        row_number().over(Window.partitionBy(*SERIES_COLUMNS).orderBy("month")) == 1
    )
    return (
        monthly_sales.withColumn("is_first", is_first)
        .withColumn(
            "months",
            when(col("is_first"), date_spine.scalar()).otherwise(array("month")),
        )
        .withColumn("each_month", explode_outer("months"))
        .groupBy(*SERIES_COLUMNS, col("each_month"))
        .agg(
            exact_sum(when(col("month") == col("each_month"), col("sales"))).alias(
                "sales"
            )
        )
        .withColumnRenamed("each_month", "month")
    )


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Return gap-filled monthly sales per series, with year-to-date sales and growth rates."""
    series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("month")
    ytd_window = Window.partitionBy(*SERIES_COLUMNS, year("month")).orderBy("month")

    def compute_growth_pct(lag_months: int) -> Column:
        prior_sales = lag("sales", lag_months).over(series_window)
        return percent(col("sales") - prior_sales, prior_sales)

    metrics = monthly_series(lines).select(
        *SERIES_COLUMNS,
        "month",
        round_decimal("sales").alias("total_sales"),
        round_decimal(F.sum("sales").over(ytd_window)).alias("ytd_sales"),
        compute_growth_pct(1).alias("mom_pct"),
        compute_growth_pct(12).alias("yoy_pct"),
    )
    return metrics.withColumn("month", month_label("month"))


def trailing_kpis(lines: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Compute exact rolling KPIs over each order date and the preceding `days - 1` days."""
    if not 0 < days < keys.BLOCK_SIZE:
        raise ValueError(
            f"the trailing period must be from 1 to {keys.BLOCK_SIZE - 1} days"
        )
    amounts = (
        lines.groupBy("order_date")
        .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
        .withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .select(date_add("order_date", "age").alias("day"), "age", "sales", "profit")
    )
    partial_aggregates = [
        amounts,
        _trailing_distinct(lines, "order_id", days),
        _trailing_distinct(lines, "customer_id", days),
    ]
    return (
        union_all(partial_aggregates)
        .groupBy("day")
        .agg(
            F.min("age").alias("age"),
            F.sum("order_id").alias("total_orders"),
            F.sum("customer_id").alias("unique_customers"),
            round_decimal(F.sum("sales")).alias("total_sales"),
            round_decimal(F.sum("profit")).alias("total_profit"),
            ratio(F.sum("sales"), F.sum("order_id")).alias("average_order_value"),
        )
        .where(col("age") == 0)
        .drop("age")
    )


def _trailing_distinct(lines: DataFrame, column: str, days: int) -> DataFrame:
    """Return partial counts that sum to the rolling distinct count of `column` for each day.

    Each line contributes to a range of days, encoded as a bitmask over at most two 64-day
    blocks. OR-ing a value's masks counts it once per day, so each line expands to one or two
    rows instead of one per day in the window.
    """
    first_day = unix_date("order_date")
    block = col("block")
    window_mask = lit((1 << days) - 1).cast("long")
    offset = first_day - block * keys.BLOCK_SIZE
    block_mask = when(offset >= 0, keys.shift_left(window_mask, offset)).otherwise(
        keys.shift_right(window_mask, -offset)
    )
    blocks = sequence(
        keys.key_block_id(first_day), keys.key_block_id(first_day + days - 1)
    )
    mask_counts = (
        lines.withColumn("block", explode(blocks))
        .groupBy(column, "block")
        .agg(bit_or(block_mask).alias("mask"))
        .groupBy("block", "mask")
        .count()
    )
    day = date_from_unix_date((block * keys.BLOCK_SIZE + col("place")).cast("int"))
    return keys.explode_bits(mask_counts, col("mask"), "place").select(
        day.alias("day"), col("count").alias(column)
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    activity = (
        lines.groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("sales").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("sales").alias("sales"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return activity.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
        round_decimal("sales").alias("total_sales"),
    )
