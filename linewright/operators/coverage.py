"""Measure how well data quality checks detect known defects and how well cleaning repairs them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from linewright.distributed.rows import repartition_if_small
from linewright.functions.logic import any_of, explode_named_rows
from linewright.functions.numbers import integer_sum
from linewright.operators import cleaning
from linewright.operators.checks import ROW_CHECKS, RowCheck
from linewright.operators.defects import INJECTED_MARKERS, STANDARD_DEFECTS, Defect
from linewright.schema import KEY, TYPED_SCHEMA, VALUE_COLUMNS


def measure_detection_coverage(
    typed_lines: DataFrame,
    defects: Sequence[Defect] = STANDARD_DEFECTS,
    checks: Mapping[str, RowCheck] = ROW_CHECKS,
) -> DataFrame:
    """Inject each defect in isolation into every eligible line and count the outcomes.

    A corrupted line is *detected* if it fails a check that the baseline line passes, and *restored*
    if cleaning gives the same result for both. A defect changes one cell, so identical cells are
    aggregated first and each distinct cell is corrupted, checked and cleaned only once.
    """
    counts = {defect.name: _outcome_counts(defect, checks) for defect in defects}
    output_columns = ["defect_type", "eligible_rows", "detected_rows", "restored_rows"]
    defect_columns = sorted({defect.column for defect in defects})
    return _count_baseline_cells(typed_lines, defect_columns, checks).agg(
        explode_named_rows(output_columns, counts)
    )


def _count_baseline_cells(
    typed_lines: DataFrame, columns: list[str], checks: Mapping[str, RowCheck]
) -> DataFrame:
    """Count cells by column, string value and the flags that determine a defect's outcome.

    The flags record whether cleaning keeps the line and which of the column's checks it already fails.
    """
    string_columns = {name: col(name).cast("string") for name in VALUE_COLUMNS}
    cells = {
        column: [
            lit("") if column == KEY else col(column),
            *(col(name) & (column in check.tests) for name, check in checks.items()),
        ]
        for column in columns
    }
    cell_columns = ["column_name", "text", *checks]
    return (
        repartition_if_small(typed_lines)
        .withColumns({"kept": cleaning.is_survivor(), **string_columns})
        .withColumns({name: check.met for name, check in checks.items()})
        .select("kept", explode_named_rows(cell_columns, cells))
        .groupBy("kept", *cell_columns)
        .count()
    )


def _outcome_counts(defect: Defect, checks: Mapping[str, RowCheck]) -> list[Column]:
    """Build aggregates over `_count_baseline_cells` for eligible, detected and restored lines."""
    baseline = col("text")
    value = baseline.try_cast(TYPED_SCHEMA[defect.column].dataType)
    # Duplicate lines are always detected by the key check and removed by deduplication.
    detected = restored = always_true = lit(True)
    if defect.damage:
        corrupted = defect.damage(value, lit(INJECTED_MARKERS.index("N/A")))
        new_failures = [
            ~col(name) & check.tests[defect.column](corrupted)
            for name, check in checks.items()
            if defect.column in check.tests
        ]
        detected = any_of([~always_true, *new_failures])
        convert = cleaning.CONVERTERS[defect.column]
        restored = ~col("kept") | convert(corrupted).eqNullSafe(convert(baseline))
    is_eligible = (col("column_name") == defect.column) & defect.eligible(value)
    return [
        integer_sum(when(is_eligible, when(outcome, col("count"))))
        for outcome in (always_true, detected, restored)
    ]


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    key: str = KEY,
    columns: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Count differing rows per column between two tables with unique keys, using null-safe equality."""
    joined = left.select(key, struct(*columns).alias("left")).join(
        right.select(key, struct(*columns).alias("right")), key, "full"
    )
    is_matched = col("left").isNotNull() & col("right").isNotNull()
    match_counts = (count_if(is_matched), count_if(~is_matched))
    counts = {
        name: (
            *match_counts,
            count_if(
                is_matched & ~col(f"left.{name}").eqNullSafe(col(f"right.{name}"))
            ),
        )
        for name in columns
    }
    output_columns = [
        "column_name",
        "rows_compared",
        "rows_unmatched",
        "rows_differing",
    ]
    return joined.agg(explode_named_rows(output_columns, counts))
