"""Year-over-year profit variance analysis."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when
from pyspark.sql.types import DecimalType

from linewright.functions.numbers import exact_sum, integer_sum
from linewright.schema import EXACT_TOTAL_TYPE

_GROUP_COLUMNS = ("order_year", "category", "sub_category")
_WIDE_DECIMAL_TYPE = DecimalType(38, 4)
_UNIT = Decimal("0.0001")


def profit_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the year-over-year profit change into five effects per year and sub-category.

    For a product sold in both years, the volume effect is the quantity change times prior-year
    unit profit, the price effect is sales minus current quantity at the prior-year price, and the
    cost effect is the residual. Other products are new or discontinued. The effects sum exactly
    to the profit change.
    """
    year = F.year("order_date")
    is_prior_year = col("years_back") == 1

    def sum_measures(suffix: str, condition: Column) -> list[Column]:
        return [
            integer_sum(when(condition, col("quantity"))).alias(f"quantity{suffix}"),
            exact_sum(when(condition, col("sales"))).alias(f"sales{suffix}"),
            exact_sum(when(condition, col("profit"))).alias(f"profit{suffix}"),
        ]

    product_totals = (
        lines.withColumn("years_back", explode(lit([0, 1])))
        .withColumn("order_year", year + col("years_back"))
        .groupBy(*_GROUP_COLUMNS, "product_id")
        .agg(*sum_measures("", ~is_prior_year), *sum_measures("_before", is_prior_year))
    )
    quantity, sales, profit = map(col, ("quantity", "sales", "profit"))
    prior_quantity, prior_sales, prior_profit = map(
        col, ("quantity_before", "sales_before", "profit_before")
    )
    sold_both_years = (quantity > 0) & (prior_quantity > 0)

    def sum_effect(numerator: Column) -> Column:
        product_effect = when(
            sold_both_years, _rounded_quotient(numerator, prior_quantity) * _UNIT
        )
        return coalesce(F.sum(product_effect), lit(0)).cast(DecimalType(34, 4))

    volume_effect = sum_effect(
        (quantity - prior_quantity) * _to_fixed_point(prior_profit)
    )
    price_effect = sum_effect(
        prior_quantity * _to_fixed_point(sales)
        - quantity * _to_fixed_point(prior_sales)
    )
    cost_effect = (
        exact_sum(when(sold_both_years, profit - prior_profit))
        - volume_effect
        - price_effect
    )
    min_year, max_year = lines.agg(F.min(year), F.max(year)).first()
    return (
        product_totals.where(
            (col("order_year") > min_year) & (col("order_year") <= max_year)
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            exact_sum(prior_profit).alias("previous_profit"),
            volume_effect.cast(_WIDE_DECIMAL_TYPE).alias("volume_effect"),
            price_effect.cast(_WIDE_DECIMAL_TYPE).alias("price_effect"),
            cost_effect.cast(_WIDE_DECIMAL_TYPE).alias("cost_effect"),
            exact_sum(when(prior_quantity == 0, profit)).alias("new_effect"),
            exact_sum(when(quantity == 0, -prior_profit)).alias("discontinued_effect"),
            exact_sum(profit).alias("total_profit"),
        )
    )


def _to_fixed_point(amount: Column) -> Column:
    """Scale an amount to integer ten-thousandths to keep multiplication and division exact."""
    return (amount * int(1 / _UNIT)).cast(DecimalType(EXACT_TOTAL_TYPE.precision))


def _rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding half away from zero. The divisor must be positive."""
    remainder = dividend % divisor
    adjustment = (
        when(2 * remainder >= divisor, 1)
        .when(-2 * remainder >= divisor, -1)
        .otherwise(0)
    )
    return ((dividend - remainder) / divisor).cast(DecimalType(31)) + adjustment
