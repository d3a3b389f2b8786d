"""Reproducible defect injection for testing data quality checks and cleaning logic.

A defect is applied to a row if the row's random draw for that defect is at or below a threshold.
The threshold is either derived from a rate or calibrated to yield an exact count. Injection
itself is then a single pass over the table, with no join or shuffle.

Defects are sampled independently, so a row can have several. A cell has at most one: each defect
skips cells already modified by an earlier defect on the same column.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_format,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    lower,
    pmod,
    sequence,
    when,
)

from linewright.distributed.sampling import (
    DEFAULT_SEED,
    draw,
    sampling_threshold,
    exact_sampling_thresholds,
)
from linewright.functions.dates import MONTH_FIRST, YEAR_FIRST
from linewright.functions.logic import null_as_false, matching_names
from linewright.functions.numbers import format_currency
from linewright.schema import KEY, LINE_COLUMNS, VALUE_COLUMNS

# Null markers used to simulate missing values. None is an empty CSV field.
INJECTED_MARKERS = ("NULL", "N/A", None)

# For rate-based injection, a defect's count is per this many eligible rows.
RATE_BASE = 10_000

DEFECT_TYPES_COLUMN = "defect_types"


@dataclass(frozen=True)
class Defect:
    """A defect type and the number of rows it should affect.

    `eligible` takes the typed value. `damage` takes the typed value and a random integer, and
    returns the corrupted raw string. If `damage` is None, the defect duplicates the entire row.
    """

    name: str
    count: int
    column: str
    damage: Callable[[Column, Column], Column] | None
    eligible: Callable[[Column], Column] = lambda value: lit(True)

    @property
    def rate(self) -> Fraction:
        return Fraction(self.count, RATE_BASE)

    def can_hit(self) -> Column:
        """Check whether the original typed row is eligible for this defect."""
        return null_as_false(self.eligible(col(self.column)))


def negative_value_defect(name: str, count: int, column: str) -> Defect:
    """Create a defect that negates a positive number."""
    return Defect(
        name, count, column, lambda value, _: (-value).cast("string"), _is_positive
    )


def currency_format_defect(name: str, count: int, column: str) -> Defect:
    """Create a defect that formats a positive amount as `$1,234.50`, losing two decimal places."""
    return Defect(
        name, count, column, lambda value, _: format_currency(value), _is_positive
    )


def null_marker_defect(name: str, count: int, column: str) -> Defect:
    """Create a defect that replaces any value with a random null marker."""

    def corrupt(_: Column, random_int: Column) -> Column:
        markers = array(*map(lit, INJECTED_MARKERS))
        return get(markers, pmod(random_int, lit(len(INJECTED_MARKERS))).cast("int"))

    return Defect(name, count, column, corrupt)


def date_format_defect(name: str, count: int, column: str, pattern: str) -> Defect:
    """Create a defect that reformats a date using the given pattern."""
    return Defect(
        name, count, column, lambda value, _: date_format(value, pattern), isnotnull
    )


def whitespace_case_defect(name: str, count: int, column: str, spaces: int) -> Defect:
    """Create a defect that lowercases a string and pads both sides with spaces."""

    def corrupt(value: Column, _: Column) -> Column:
        return concat(lit(" " * spaces), lower(value), lit(" " * spaces))

    return Defect(name, count, column, corrupt, isnotnull)


def duplicate_row_defect(name: str, count: int) -> Defect:
    """Create a defect that duplicates a row, including its key and any other defects."""
    return Defect(name, count, KEY, None)


def _is_positive(value: Column) -> Column:
    return value > 0


# The standard defects: their manifest names and counts, in order of application.
NEGATIVE_VALUE_DEFECTS = (
    negative_value_defect("negative_sales", 60, "sales"),
    negative_value_defect("negative_quantity", 45, "quantity"),
    negative_value_defect("negative_discount", 30, "discount"),
)
CURRENCY_DEFECTS = (currency_format_defect("currency_formatted_sales", 50, "sales"),)
NULL_MARKER_DEFECTS = (
    null_marker_defect("null_markers_customer_name", 30, "customer_name"),
    null_marker_defect("null_markers_postal_code", 30, "postal_code"),
    null_marker_defect("null_markers_state/province", 25, "state_province"),
)
DATE_FORMAT_DEFECTS = (
    date_format_defect("mixed_order_date_formats", 50, "order_date", MONTH_FIRST),
    date_format_defect("mixed_ship_date_formats", 50, "ship_date", YEAR_FIRST),
)
LABEL_DEFECTS = (
    whitespace_case_defect("whitespace_and_case_ship mode", 50, "ship_mode", spaces=2),
    whitespace_case_defect("whitespace_and_case_category", 50, "category", spaces=2),
    whitespace_case_defect("whitespace_and_case_region", 50, "region", spaces=2),
)
ID_DEFECTS = (
    whitespace_case_defect("malformed_order_id", 40, "order_id", spaces=1),
    whitespace_case_defect("malformed_customer_id", 40, "customer_id", spaces=1),
    whitespace_case_defect("malformed_product_id", 40, "product_id", spaces=1),
)
DUPLICATE_DEFECTS = (duplicate_row_defect("duplicate_rows", 60),)
STANDARD_DEFECTS = (
    NEGATIVE_VALUE_DEFECTS
    + CURRENCY_DEFECTS
    + NULL_MARKER_DEFECTS
    + DATE_FORMAT_DEFECTS
    + LABEL_DEFECTS
    + ID_DEFECTS
    + DUPLICATE_DEFECTS
)


def inject_exact(
    typed: DataFrame,
    defects: Sequence[Defect] = STANDARD_DEFECTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject each defect into exactly `count` rows, or all eligible rows if there are fewer.

    Returns one raw row per input row, with `copies` (the number of times to write it) and
    `defect_types` (the defects applied). Keys must be unique. Intended for counts of up to about
    a million; to corrupt a fraction of a large table, use `inject_by_rate`.
    """
    defects_by_column = defaultdict(list)
    for defect in defects:
        defects_by_column[defect.column].append(defect)
    thresholds: dict[str, Column] = {}
    # Calibrate in batches: each threshold depends on those of earlier defects on the same column.
    for batch in zip_longest(*defects_by_column.values()):
        draws = _random_draws(defects, thresholds, seed)
        counts = {defect.name: defect.count for defect in batch if defect}
        thresholds |= exact_sampling_thresholds(
            typed, {name: draws[name] for name in counts}, counts
        )
    return _inject_defects(typed, defects, thresholds, seed)


def inject_by_rate(
    typed: DataFrame,
    defects: Sequence[Defect] = STANDARD_DEFECTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like `inject_exact`, but apply each defect to each eligible row with probability `rate`.

    Each row's result depends only on that row, so it remains stable as the table grows.
    """
    thresholds = {defect.name: sampling_threshold(defect.rate) for defect in defects}
    return _inject_defects(typed, defects, thresholds, seed)


def dirty_rows(injected: DataFrame) -> DataFrame:
    """Build the raw table from an injection result, repeating each row `copies` times."""
    copy_index = explode(sequence(lit(1), "copies"))
    return injected.withColumn("_copy", copy_index).select(*LINE_COLUMNS)


def build_defect_log(injected: DataFrame) -> DataFrame:
    """Return one row per key and injected defect."""
    return injected.select(
        KEY, explode_outer(DEFECT_TYPES_COLUMN).alias("defect_type")
    ).dropna()


def _random_draws(
    defects: Sequence[Defect], thresholds: Mapping[str, Column], seed: int
) -> dict[str, Column]:
    """Return each defect's random draw; null for ineligible rows or already corrupted cells."""
    draws = {}
    is_unmodified: dict[str, Column] = defaultdict(lambda: lit(True))
    for defect in defects:
        is_candidate = defect.can_hit() & is_unmodified[defect.column]
        draws[defect.name] = when(is_candidate, draw(seed, defect.name, KEY))
        if defect.name in thresholds:
            is_unmodified[defect.column] &= ~null_as_false(
                draws[defect.name] <= thresholds[defect.name]
            )
    return draws


def _inject_defects(
    typed: DataFrame,
    defects: Sequence[Defect],
    thresholds: Mapping[str, Column],
    seed: int,
) -> DataFrame:
    draws = _random_draws(defects, thresholds, seed)
    flag_exprs = {
        f"_hit_{name}": null_as_false(draws[name] <= thresholds[name]) for name in draws
    }
    flag_columns = {name: col(f"_hit_{name}") for name in draws}
    raw_columns = {name: col(name).cast("string") for name in VALUE_COLUMNS}
    copies = lit(1)
    for defect in defects:
        is_selected = flag_columns[defect.name]
        if defect.damage is None:
            copies += is_selected.cast("int")
        else:
            corrupted = defect.damage(
                col(defect.column), draw(seed, f"{defect.name} text", KEY)
            )
            raw_columns[defect.column] = when(is_selected, corrupted).otherwise(
                raw_columns[defect.column]
            )
    return typed.withColumns(flag_exprs).select(
        KEY,
        *(column.alias(name) for name, column in raw_columns.items()),
        copies.cast("long").alias("copies"),
        matching_names(flag_columns).alias(DEFECT_TYPES_COLUMN),
    )
