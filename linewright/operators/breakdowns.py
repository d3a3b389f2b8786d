"""Sales, discount and shipping metrics broken down by dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    when,
    year,
)

from linewright.distributed.ordered import SortedGroups
from linewright.distributed.rows import top_n_per_group
from linewright.functions.dates import month_label, month_start
from linewright.functions.numbers import (
    exact_sum,
    percent,
    ratio,
    round_decimal,
    integer_sum,
)
from linewright.operators import measures
from linewright.operators.reports import PRODUCT_COLUMNS, top_product_sort_order
from linewright.schema import EXACT_TOTAL_TYPE

CUBE_DIMENSIONS = ("order_year", "region", "segment", "category")


def sales_cube(
    lines: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate the report measures for every subset of `dimensions`, with exact order counts.

    `rolled_up` is a bitmask of the rolled-up dimensions, with the first dimension as the highest bit.

    `cube` with a distinct count would shuffle each order once per grouping set. However, order
    counts are additive along any dimension that is constant within the order. Each order is
    therefore rolled up only along the dimensions that vary across its lines, and the remaining
    dimensions are rolled up afterwards on the aggregated totals.
    """
    bits = {name: 1 << position for position, name in enumerate(reversed(dimensions))}
    order_window = Window.partitionBy("order_id")
    varying_mask = col("varying")
    sums = [
        F.sum("lines").alias("lines"),
        *(exact_sum(n).alias(n) for n in ("sales", "profit")),
    ]

    def roll_up(df: DataFrame, allowed_mask: Column) -> DataFrame:
        subset = col("subset")
        grouping_columns = {
            name: when(subset.bitwiseAND(bits[name]) == 0, col(name)) for name in bits
        }
        return (
            df.withColumn("subset", explode(lit(list(range(1 << len(bits))))))
            .where(subset.bitwiseAND(allowed_mask) == subset)
            .withColumns({**grouping_columns, "rolled_up": col("rolled_up") + subset})
        )

    deviation_mask = sum(
        when(col(name).eqNullSafe(first(name).over(order_window)), 0).otherwise(bit)
        for name, bit in bits.items()
    )
    order_cells = (
        lines.withColumns({"order_year": year("order_date"), "lines": lit(1)})
        .groupBy("order_id", *dimensions)
        .agg(*sums)
        .withColumns({"deviations": deviation_mask, "rolled_up": lit(0)})
        .withColumn("varying", bit_or("deviations").over(order_window))
    )
    partial_totals = (
        roll_up(order_cells, varying_mask)
        .groupBy("order_id", "varying", "rolled_up", *dimensions)
        .agg(*sums)
        .groupBy("varying", "rolled_up", *dimensions)
        .agg(count("order_id").alias("orders"), *sums)
    )
    return (
        roll_up(partial_totals, bitwise_not(varying_mask))
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("lines").alias("line_items"),
            *measures.total_measures(),
            measures.profit_margin_pct(),
        )
    )


def top_products_per_region(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` best-selling products for each region and month."""
    products = lines.groupBy(
        "region", month_start("order_date").alias("month"), *PRODUCT_COLUMNS
    ).agg(*measures.volume_measures())
    top_products = top_n_per_group(
        products, ["region", "month"], top_product_sort_order(), top_n, "sales_rank"
    )
    return top_products.select(
        "region",
        month_label("month").alias("month"),
        "sales_rank",
        *products.drop("region", "month").columns,
    )


def classify_products_abc(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by sales and assign ABC classes by the sales share of higher-ranked products."""
    products = lines.groupBy(*PRODUCT_COLUMNS).agg(F.sum("sales").alias("total_sales"))
    ranked = SortedGroups.of(products, [], top_product_sort_order()).with_totals(
        products=lit(1), sales=col("total_sales")
    )
    running_total, grand_total = (
        col(name).cast(EXACT_TOTAL_TYPE) for name in ("running_sales", "all_sales")
    )

    def is_prior_share_below(threshold_pct: int) -> Column:
        return (running_total - col("total_sales")) * 100 < grand_total * threshold_pct

    abc_class = when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return ranked.rows.select(
        *PRODUCT_COLUMNS,
        "total_sales",
        col("running_products").alias("sales_rank"),
        percent(running_total, grand_total).alias("cumulative_pct"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def discount_break_even(
    lines: DataFrame, group_columns: Sequence[str] = ("region", "sub_category")
) -> DataFrame:
    """Return each group's lowest loss-making discount and its totals at or above that discount.

    Each window partition has one row per distinct discount, so at most 10,001 rows.
    """
    discount_totals = lines.groupBy(*group_columns, "discount").agg(
        count("*").alias("lines"),
        count_if(col("profit") < 0).alias("losses"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )
    loss_discount = when(col("profit") < 0, col("discount"))

    def mask_below_threshold(name: str) -> Column:
        return when(col("discount") >= col("threshold"), col(name))

    return (
        discount_totals.withColumn(
            "threshold", F.min(loss_discount).over(Window.partitionBy(*group_columns))
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("lines").alias("line_items"),
            F.sum("losses").alias("loss_lines"),
            F.min(loss_discount).alias("first_losing_discount"),
            integer_sum(mask_below_threshold("lines")).alias("lines_beyond"),
            round_decimal(exact_sum(mask_below_threshold("sales"))).alias(
                "sales_beyond"
            ),
            round_decimal(exact_sum(mask_below_threshold("profit"))).alias(
                "profit_beyond"
            ),
        )
    )


def fulfillment_times(
    lines: DataFrame,
    group_columns: Sequence[str] = ("ship_mode", "region"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute the mean and exact percentiles of days to ship per group, using a histogram."""
    group_window = Window.partitionBy(*group_columns)
    histogram = (
        lines.groupBy(*group_columns, measures.days_to_ship().alias("days"))
        .agg(count("*").alias("lines"))
        .withColumn("reached", F.sum("lines").over(group_window.orderBy("days")))
        .withColumn("total", F.sum("lines").over(group_window))
    )

    def percentile(pct: int) -> Column:
        reaches_percentile = col("reached") * 100 >= col("total") * pct
        return F.min(when(reaches_percentile, col("days"))).alias(f"p{pct}_days")

    return histogram.groupBy(*group_columns).agg(
        F.sum("lines").alias("line_items"),
        ratio(F.sum(col("days") * col("lines")), F.sum("lines"), 1).alias("avg_days"),
        *map(percentile, percentiles),
        F.max("days").alias("max_days"),
    )
