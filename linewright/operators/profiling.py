"""Data profiling: column statistics, format patterns, functional dependencies and drift.

Each profile first computes value counts for all columns in a single scan. Later steps operate on
distinct values, so even a heavily skewed value takes only one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    struct,
    when,
)

from linewright.functions.logic import explode_named_rows
from linewright.functions.numbers import percent, integer_sum
from linewright.functions.text import is_missing_marker, is_padded, value_shape
from linewright.schema import LINE_COLUMNS

FORMATTED_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "ship_date",
    "postal_code",
    "sales",
    "quantity",
    "discount",
    "profit",
)

# Expected functional dependencies, as (determinant, dependent) column pairs.
DEPENDENCIES = (
    ("order_id", "customer_id"),
    ("order_id", "order_date"),
    ("customer_id", "customer_name"),
    ("customer_id", "segment"),
    ("product_id", "product_name"),
    ("product_id", "category"),
    ("postal_code", "state_province"),
    ("state_province", "region"),
)

DRIFT_COLUMNS = (
    "ship_mode",
    "segment",
    "region",
    "state_province",
    "category",
    "sub_category",
    "product_id",
    "discount",
)
DRIFT_THRESHOLD = 0.1


def cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into `(column_name, value)` rows, casting values to strings."""
    as_strings = df.select(*(col(name).cast("string") for name in columns))
    return as_strings.unpivot([], list(columns), "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct column value, including null, as `(column_name, value, lines)`."""
    return (
        cells(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("lines"))
    )


def most_frequent_value(
    value_column: str = "value", count_column: str = "lines"
) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value.

    The result is a struct with the fields `value` and `lines`, or null.
    """
    entry = struct(
        -col(count_column),
        col(value_column).alias("value"),
        col(count_column).alias("lines"),
    )
    return F.min(when(col(value_column).isNotNull(), entry))


def column_profile(df: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Profile each column's nulls, null markers, padding, cardinality, lengths and mode."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return integer_sum(when(condition, col("lines")))

    return (
        _with_placeholder_rows(value_counts(df, columns), columns)
        .groupBy("column_name")
        .agg(
            integer_sum("lines").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(is_missing_marker(value)).alias("marker_count"),
            count_rows_where(is_padded(value)).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent_value()["value"].alias("top_value"),
            most_frequent_value()["lines"].alias("top_count"),
        )
    )


def profile_formats(
    df: DataFrame, columns: Sequence[str] = FORMATTED_COLUMNS
) -> DataFrame:
    """Return the count, share and smallest example per column and pattern, such as `AA-99999`."""
    pattern_counts = (
        value_counts(df, columns)
        .where(col("value").isNotNull())
        .groupBy("column_name", value_shape(col("value")).alias("shape"))
        .agg(F.sum("lines").alias("row_count"), F.min("value").alias("example"))
    )
    count_exprs = {name: [count(name)] for name in columns}
    non_null_counts = df.agg(explode_named_rows(["column_name", "filled"], count_exprs))
    return pattern_counts.join(broadcast(non_null_counts), "column_name").select(
        "column_name",
        "shape",
        "row_count",
        percent(col("row_count"), col("filled")).alias("share_pct"),
        "example",
    )


def dependency_distribution(
    df: DataFrame, dependencies: Sequence[tuple[str, str]]
) -> DataFrame:
    """Summarize the distribution of dependent values for each column pair and key value.

    Rows where either value is missing are ignored.
    """
    pair_exprs = {
        index: [col(name).cast("string") for name in pair]
        for index, pair in enumerate(dependencies)
    }
    key_columns, dependent_columns = (
        lit(list(names)) for names in zip(*dependencies, strict=True)
    )
    return (
        df.select(explode_named_rows(["pair", "key_value", "value"], pair_exprs))
        .groupBy("pair", "key_value", "value")
        .agg(count("*").alias("lines"))
        .where(~is_missing_marker(col("key_value")) & ~is_missing_marker(col("value")))
        .groupBy("pair", "key_value")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("lines").alias("line_items"),
            most_frequent_value().alias("usual"),
        )
        .select(
            get(key_columns, "pair").alias("key_column"),
            get(dependent_columns, "pair").alias("dependent_column"),
            "key_value",
            "distinct_values",
            "line_items",
            col("usual.value").alias("usual_value"),
            (col("line_items") - col("usual.lines")).alias("deviating_lines"),
        )
    )


def dependency_violations(
    df: DataFrame, dependencies: Sequence[tuple[str, str]] = DEPENDENCIES
) -> DataFrame:
    """Find keys that violate a functional dependency by mapping to more than one value."""
    return dependency_distribution(df, dependencies).where(col("distinct_values") > 1)


def distribution_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute each column's population stability index (PSI) and new and removed value counts.

    Add-one smoothing avoids zero proportions. Each dataset's proportions sum to 1, so the totals
    cancel out of the PSI log term and do not need to be joined back.
    """
    combined = cells(baseline, columns).withColumn("is_current", lit(False))
    combined = combined.unionByName(
        cells(current, columns).withColumn("is_current", lit(True))
    )
    counts = combined.groupBy("column_name", "value").agg(
        count_if(~col("is_current")).alias("before"),
        count_if("is_current").alias("now"),
    )
    baseline_count = col("before")
    current_count = col("now")
    log_ratio = log((current_count + 1) / (baseline_count + 1))

    def mean_log_ratio(row_count: Column) -> Column:
        return F.sum((row_count + 1) * log_ratio) / F.sum(row_count + 1)

    psi = greatest(
        mean_log_ratio(current_count) - mean_log_ratio(baseline_count), lit(0.0)
    )
    return (
        _with_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(
            psi.alias("psi"),
            count_if(baseline_count == 0).alias("new_values"),
            count_if(current_count == 0).alias("vanished_values"),
        )
        .withColumn("drifted", col("psi") > DRIFT_THRESHOLD)
    )


def _with_placeholder_rows(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column, so that an empty table still gets a full report."""
    placeholders = counts.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)
