"""Linear regression of profit margin on discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from linewright.operators import measures


def fit_margin_regression(
    lines: DataFrame, group_col: str = "sub_category"
) -> DataFrame:
    """Fit a least-squares regression of margin on discount per group, in a single aggregation."""
    # Integer ten-thousandths are exact as doubles, so equal margins stay equal after division.
    profit, sales = ((col(name) * 10_000).cast("long") for name in ("profit", "sales"))
    points = lines.where(col("sales") > 0).select(
        group_col,
        col("discount").cast("double").alias("x"),
        (profit / sales).alias("y"),
    )
    x_varies, y_varies = (F.min(name) < F.max(name) for name in "xy")
    slope = when(y_varies, regr_slope("y", "x")).otherwise(0.0)
    intercept = when(y_varies, regr_intercept("y", "x")).otherwise(F.min("y"))
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return points.groupBy(group_col).agg(
        measures.line_items(),
        when(x_varies, slope).alias("slope"),
        when(x_varies, intercept).alias("intercept"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )
