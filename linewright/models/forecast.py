"""Top-down forecasting of monthly sales per region and category.

Individual series are too noisy to estimate seasonality from. Trend and monthly seasonal factors are
fitted to the total of all series, and the forecast is allocated by each series' historical share.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    months_between,
    pmod,
    sequence,
    when,
)

from linewright.distributed.lookup import null_safe_join
from linewright.functions.dates import month_label, month_start
from linewright.functions.logic import explode_named_rows
from linewright.functions.numbers import exact_sum, round_decimal
from linewright.operators.trends import SERIES_COLUMNS
from linewright.sources.scratch import pin

# Outlier months are clipped to this many median absolute deviations.
_OUTLIER_DEVIATIONS = 3


def forecast_sales(lines: DataFrame, horizon: int = 6) -> DataFrame:
    """Return a `forecast` of the next `horizon` months and a `backtest` for each series.

    The backtest applies the same method with the last `horizon` months held out.
    """
    monthly_sales = pin(
        lines.groupBy(*SERIES_COLUMNS, month_start("order_date").alias("month")).agg(
            F.sum("sales").alias("sales")
        )
    )
    last_month = lit(monthly_sales.agg(F.max("month")).first()[0]).cast("date")
    origins = {"backtest": [add_months(last_month, -horizon)], "forecast": [last_month]}
    # `ahead` is the offset in months from the forecast origin, the last month of training data.
    by_origin = monthly_sales.select(
        "*", explode_named_rows(["kind", "origin"], origins)
    ).withColumn("ahead", months_between("month", "origin").cast("int"))
    is_history = col("ahead") <= 0
    series_totals = by_origin.groupBy(*SERIES_COLUMNS, "kind", "origin").agg(
        exact_sum(when(is_history, col("sales"))).alias("past_sales")
    )
    factors = _fit_forecast_factors(by_origin.where(is_history), horizon)
    forecasts = (
        series_totals.withColumn("ahead", _explode_horizon(horizon))
        .join(broadcast(factors), ["kind", "ahead"], "left")
        .withColumn("month", add_months("origin", "ahead"))
    )
    actual = round_decimal(coalesce("sales", lit(0)))
    prediction = F.round(col("past_sales") * coalesce("factor", lit(0.0)), 2)
    return null_safe_join(
        forecasts, monthly_sales, [*SERIES_COLUMNS, "month"], "left"
    ).select(
        *SERIES_COLUMNS,
        month_label("month").alias("month"),
        "kind",
        when(col("kind") == "backtest", actual).alias("actual_sales"),
        prediction.alias("predicted_sales"),
    )


def _explode_horizon(horizon: int) -> Column:
    return explode(sequence(lit(1), lit(horizon)))


def _fit_forecast_factors(history: DataFrame, horizon: int) -> DataFrame:
    """Return expected sales per kind and month ahead, as a `factor` of total historical sales.

    The model is fitted on log monthly totals. Growth is the median year-over-year change. Each
    calendar month's level is its mean after detrending and clipping outliers around its median.
    Calendar months with no history fall back to the overall mean.
    """
    ahead = col("ahead")
    growth = col("growth")
    level = col("level")
    history_window = Window.partitionBy("kind")
    season_window = Window.partitionBy("kind", pmod(ahead, lit(12)))

    def seasonal_diff(value: Column) -> Column:
        return value - lag(value).over(season_window.orderBy(ahead))

    def median_or_zero(value: Column) -> Column:
        return coalesce(F.median(value).over(history_window), lit(0.0))

    median = F.median(level).over(season_window)
    tolerance = _OUTLIER_DEVIATIONS * median_or_zero(12 * F.abs(col("change") - growth))
    projected = level + growth * col("target")
    is_same_season = (col("target") - ahead) % 12 == 0
    expected = coalesce(avg(when(is_same_season, projected)), avg(projected))
    return (
        history.groupBy("kind", "ahead")
        .agg(F.sum("sales").alias("total"))
        .where(col("total") > 0)
        .withColumn("change", seasonal_diff(log("total")) / seasonal_diff(ahead))
        .withColumn("growth", median_or_zero(col("change")))
        .withColumn("level", log("total") - growth * ahead)
        .withColumn(
            "level", greatest(median - tolerance, least(median + tolerance, level))
        )
        .withColumn("target", _explode_horizon(horizon))
        .groupBy("kind", "target")
        .agg((exp(expected) / F.sum("total")).alias("factor"))
        .withColumnRenamed("target", "ahead")
    )
