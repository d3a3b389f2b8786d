"""Acceptance checks for the completeness and consistency of a finished run's output tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from linewright.distributed.keys import sum_with_duplicate_count
from linewright.distributed.rows import repartition_if_small, union_all
from linewright.functions.logic import any_of, explode_named_rows
from linewright.functions.numbers import exact_sum, round_decimal
from linewright.operators.cleaning import survivors
from linewright.operators.constraints import LINE_CONSTRAINTS
from linewright.plans import outputs
from linewright.plans.settings import require_settings
from linewright.schema import EXACT_TOTAL_TYPE, KEY
from linewright.sources.warehouse import Warehouse

# Reports that count every clean line exactly once.
_LINE_CHECKS = {
    "region_lines": "sales_by_region",
    "category_lines": "profitability_by_category",
    "band_lines": "discount_performance",
    "month_lines": "monthly_trend",
}
_VALUE_RULES = ("chk_sales_non_negative", "chk_quantity_positive", "chk_discount_range")
_INEQUALITY_CHECK = "cleaning_changed_sales"


def run_acceptance_checks(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per check with its `actual` and `expected` values, even if some checks fail.

    Missing metrics default to 0, the expected value for the violation and duplicate counts.
    """
    require_settings(output_dir=output_dir)
    snapshot = Warehouse(spark, output_dir).snapshot()
    clean = snapshot.read(outputs.CLEAN)
    violations = LINE_CONSTRAINTS.breaches()
    violation_flag = any_of(violations[name] for name in _VALUE_RULES).cast("int")
    line_counts = sum_with_duplicate_count(
        clean, KEY, "repeats", {"rows": lit(1), "faulty": violation_flag}
    )
    usable = survivors(repartition_if_small(snapshot.read(outputs.RAW)))
    key_counts = sum_with_duplicate_count(usable, KEY, "repeats", {"rows": lit(1)})
    sales = snapshot.read(outputs.RECONCILIATION).where(
        col("metric_name") == "total_sales"
    )

    metrics = [
        _table_check_metrics(
            line_counts,
            actual={
                "row_count": "rows",
                "value_rules": "faulty",
                "unique_key": "repeats",
            },
            expected=dict.fromkeys(_LINE_CHECKS, "rows"),
        ),
        _table_check_metrics(
            key_counts, actual={}, expected={"row_count": col("rows") - col("repeats")}
        ),
        _table_check_metrics(
            snapshot.read("kpi_summary"),
            actual={
                f"kpi_{name}": f"total_{name}" for name in ("orders", "sales", "profit")
            },
            expected={},
        ),
        _table_check_metrics(
            clean,
            actual={},
            expected={
                "kpi_orders": count_distinct("order_id"),
                "kpi_sales": round_decimal(F.sum("sales")),
                "kpi_profit": round_decimal(F.sum("profit")),
            },
        ),
        _table_check_metrics(
            sales,
            {_INEQUALITY_CHECK: "dirty_value"},
            {_INEQUALITY_CHECK: "clean_value"},
        ),
    ]
    for check, report in _LINE_CHECKS.items():
        metrics.append(
            _table_check_metrics(
                snapshot.read(report), actual={check: "line_items"}, expected={}
            )
        )
    is_equal = col("actual") == col("expected")
    return (
        union_all(metrics)
        .groupBy("check_name")
        .agg(
            exact_sum("actual").alias("actual"), exact_sum("expected").alias("expected")
        )
        .withColumn("passed", is_equal != (col("check_name") == _INEQUALITY_CHECK))
    )


def _table_check_metrics(
    table: DataFrame, actual: dict[str, Column | str], expected: dict[str, Column | str]
) -> DataFrame:
    """Return a table's metrics as `(check_name, actual, expected)` rows."""

    def get_metric(metrics: dict[str, Column | str], check: str) -> Column:
        value = metrics.get(check, lit(None))
        return (col(value) if isinstance(value, str) else value).cast(EXACT_TOTAL_TYPE)

    rows = {
        check: (get_metric(actual, check), get_metric(expected, check))
        for check in actual | expected
    }
    return table.select(explode_named_rows(["check_name", "actual", "expected"], rows))
