"""Reconcile dirty and clean totals to measure the impact of data defects.

A *dirty amount* is the value a naive aggregation would sum: the signed raw value from every row,
including duplicate and rejected rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from linewright.distributed.rows import repartition_if_small, union_all
from linewright.distributed.sums import rounded_sum
from linewright.functions.dates import month_label, month_start
from linewright.functions.logic import explode_named_rows
from linewright.functions.numbers import (
    SIGNED_DECIMAL,
    exact_sum,
    percent,
    round_decimal,
    strip_currency,
    integer_sum,
)
from linewright.functions.text import full_match
from linewright.operators import cleaning
from linewright.schema import AMOUNT_TYPE, EXACT_TOTAL_TYPE

_AMOUNT_COLUMNS = ("sales", "profit")


def parse_dirty_amount(column: str) -> Column:
    """Parse a raw amount, ignoring currency symbols; null if padded, malformed or out of range."""
    stripped = strip_currency(col(column))
    return when(full_match(stripped, SIGNED_DECIMAL), stripped.try_cast(AMOUNT_TYPE))


def business_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Compare dirty and clean row count, sales and profit, including the signed difference."""
    dirty_totals = raw.agg(
        count("*").alias("dirty_line_items"),
        *(
            F.sum(parse_dirty_amount(name)).alias(f"dirty_{name}")
            for name in _AMOUNT_COLUMNS
        ),
    )
    metrics = {
        f"total_{name}": [
            col(f"{prefix}_{name}").cast(EXACT_TOTAL_TYPE)
            for prefix in ("dirty", "clean")
        ]
        for name in ("line_items", *_AMOUNT_COLUMNS)
    }
    impact = col("dirty_value") - col("clean_value")
    return (
        _merge_aggregates(dirty_totals, _clean_totals(clean))
        .select(
            explode_named_rows(["metric_name", "dirty_value", "clean_value"], metrics)
        )
        .withColumn("absolute_impact", round_decimal(impact))
        .withColumn("relative_impact_pct", percent(impact, col("clean_value")))
    )


def reconciliation_bridge(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Reconcile dirty totals to clean totals in six steps. The first five sum to the sixth."""
    # In a parseable amount, "-" can only appear as the sign.
    annotated = repartition_if_small(raw).withColumns(
        {
            "negated": col("sales").contains("-"),
            **{f"dirty_{name}": parse_dirty_amount(name) for name in _AMOUNT_COLUMNS},
        }
    )
    converted = cleaning.convert_lines(annotated).withColumn(
        "kept", cleaning.is_survivor()
    )
    is_valid, is_negated, sales, profit = map(
        col, ("kept", "negated", "sales", "profit")
    )
    dirty_sales = col("dirty_sales")
    dirty_profit = col("dirty_profit")
    signed_sales = when(is_negated, -sales).otherwise(sales)
    zero = lit(0)
    raw_steps = _step_totals(
        converted,
        dirty_total=(lit(1), dirty_sales, dirty_profit),
        rejected_rows=[
            when(~is_valid, -value) for value in (lit(1), dirty_sales, dirty_profit)
        ],
        padded_amounts=(
            zero,
            when(is_valid & dirty_sales.isNull(), signed_sales),
            when(is_valid & dirty_profit.isNull(), profit),
        ),
        sign_repair=(zero, when(is_valid & is_negated, 2 * sales), zero),
        duplicates=[when(is_valid, -value) for value in (lit(1), sales, profit)],
    )
    # The duplicates step subtracts all valid rows, then adds back those retained by deduplication.
    clean_measures = (lit(1), sales, profit)
    clean_steps = _step_totals(
        clean, duplicates=clean_measures, clean_total=clean_measures
    )
    return (
        raw_steps.unionByName(clean_steps)
        .groupBy("step")
        .agg(
            integer_sum("line_items").alias("line_items"),
            *(exact_sum(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
    )


def reconciliation_by_month_region(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Compare dirty and clean row counts and sales by month and region.

    Rows with an unparseable date have a null month.
    """
    dirty_totals = raw.groupBy(
        month_start(cleaning.converted("order_date")).alias("month"), "region"
    ).agg(
        count("*").alias("dirty_lines"),
        F.sum(parse_dirty_amount("sales")).alias("dirty_sales"),
    )
    clean_totals = clean.groupBy(
        month_start("order_date").alias("month"), "region"
    ).agg(count("*").alias("clean_lines"), F.sum("sales").alias("clean_sales"))
    impact = (col("dirty_sales") - col("clean_sales")).cast(EXACT_TOTAL_TYPE)
    return (
        union_all(
            [
                dirty_totals.withColumn("region", cleaning.converted("region")),
                clean_totals,
            ]
        )
        .groupBy(month_label("month").alias("month"), "region")
        .agg(
            *(integer_sum(name).alias(name) for name in ("dirty_lines", "clean_lines")),
            *(exact_sum(name).alias(name) for name in ("dirty_sales", "clean_sales")),
        )
        .withColumn("sales_impact", impact)
        .withColumn("sales_impact_pct", percent(impact, col("clean_sales")))
    )


def run_summary(
    raw: DataFrame, quality_report: DataFrame, clean: DataFrame | None
) -> DataFrame:
    """Return a single-row run summary. `clean` is None if the run stopped without a clean table.

    Dirty sales here include values in any numeric format, with or without padding.
    The total is null if it overflows the column type.
    """
    dirty_sales = rounded_sum(raw.select(strip_currency(col("sales"))))
    aggregates = [
        raw.agg(count("*").alias("raw_rows"), dirty_sales.alias("dirty_sales")),
        quality_report.agg(F.sum("issue_count").alias("dq_found")),
    ]
    if clean is None:
        missing_columns = ("clean_rows", "clean_order_count", "clean_sales")
        metrics = _merge_aggregates(*aggregates).withColumns(
            dict.fromkeys(missing_columns, lit(None).cast("long"))
        )
    else:
        clean_metrics = clean.agg(
            count("*").alias("clean_rows"),
            count_distinct("order_id").alias("clean_order_count"),
            F.sum("sales").alias("clean_sales"),
        )
        metrics = _merge_aggregates(*aggregates, clean_metrics)
    return metrics.select(
        lit("stopped" if clean is None else "complete").alias("status"),
        "raw_rows",
        "clean_rows",
        "clean_order_count",
        "dq_found",
        "dirty_sales",
        round_decimal("clean_sales").alias("clean_sales"),
    )


def _clean_totals(clean: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(f"clean_{name}") for name in _AMOUNT_COLUMNS)
    return clean.agg(count("*").alias("clean_line_items"), *sums)


def _merge_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with disjoint columns into one row."""
    combined = union_all(aggregates)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def _step_totals(
    df: DataFrame, **steps: list[Column] | tuple[Column, ...]
) -> DataFrame:
    """Return one row per step with its summed line item, sales and profit contributions."""
    sums = {
        step: (integer_sum(line_items), exact_sum(sales), exact_sum(profit))
        for step, (line_items, sales, profit) in steps.items()
    }
    return df.agg(explode_named_rows(["step", "line_items", *_AMOUNT_COLUMNS], sums))
