"""Table-driven data quality rules maintained by data stewards."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    octet_length,
    replace,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DecimalType

from linewright.distributed.lookup import Lookup
from linewright.functions.logic import first_matching_name, null_as_false
from linewright.functions.numbers import SIGNED_DECIMAL
from linewright.functions.text import is_missing, full_match, value_shape
from linewright.operators.profiling import value_counts
from linewright.schema import RULES_SCHEMA, VALUE_COLUMNS

RULE_KINDS = ("required", "allowed", "shape", "range", "length")

_OUT_OF_RANGE_SENTINEL = Decimal(10**19)


def check_rules(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate each rule against the distinct, trimmed values of its column in a single scan.

    A rule's status is `fail` if its violation rate exceeds `max_per_thousand`, `invalid` if it
    references an unknown column or rule kind, and `pass` otherwise.
    """
    rules = rules.select(*RULES_SCHEMA.names)
    is_valid = col("column_name").isin(*VALUE_COLUMNS) & col("rule_kind").isin(
        *RULE_KINDS
    )
    valid_rules = rules.where(is_valid)
    # Collect the names to enable column pruning. At most one per line column reaches the driver.
    checked_columns = (
        sorted(valid_rules.agg(collect_set("column_name")).first()[0])
        or VALUE_COLUMNS[:1]
    )
    counts = (
        Lookup(valid_rules, ["column_name"], stored=True)
        .join(value_counts(raw, checked_columns).withColumn("value", trim("value")))
        .groupBy("rule_id")
        .agg(
            F.sum("lines").alias("rows_checked"),
            F.sum(when(violates_rule(), col("lines"))).alias("violations"),
        )
    )
    threshold = col("max_per_thousand").cast(DecimalType(10, 0)) * col("rows_checked")
    status = first_matching_name(
        {
            "invalid": ~is_valid,
            "fail": col("violations") * 1000 > threshold,
            "pass": lit(True),
        }
    )
    return rules.join(counts, "rule_id", "left").select(
        "rule_id",
        "column_name",
        "rule_kind",
        *(
            when(is_valid, coalesce(name, lit(0))).alias(name)
            for name in ("rows_checked", "violations")
        ),
        status.alias("status"),
    )


def violates_rule() -> Column:
    """Check whether the trimmed `value` violates its row's rule. Nulls only violate `required`."""
    value, kind = col("value"), col("rule_kind")

    def is_disallowed(text: Column) -> Column:
        return ~null_as_false(array_contains("allowed_values", text))

    return (
        when(kind == "required", is_missing(value))
        .when(value.isNull(), False)
        .when(kind == "allowed", is_disallowed(value))
        .when(kind == "shape", is_disallowed(value_shape(value, keep_case=False)))
        .when(kind == "length", _out_of_bounds(length(value)))
        .when(
            full_match(value, SIGNED_DECIMAL),
            _out_of_bounds(_to_comparable_decimal(value)),
        )
        .otherwise(True)
    )


def _out_of_bounds(number: Column) -> Column:
    return null_as_false((col("min_value") > number) | (col("max_value") < number))


def _to_comparable_decimal(text: Column) -> Column:
    """Convert a numeric string to a decimal, preserving comparisons with any 64-bit integer.

    Short values are cast exactly. Casting a longer value could round it onto a bound, so only
    its integer part and whether it has a non-zero fraction are preserved.
    """
    digits = substring_index(replace(text, lit("-")), ".", 1)
    int_part = coalesce(
        digits.try_cast(DecimalType(19, 0)), lit(_OUT_OF_RANGE_SENTINEL)
    )
    magnitude = int_part + when(
        text.rlike(r"\.0*+[1-9]"), lit(Decimal("0.5"))
    ).otherwise(0)
    return (
        when(octet_length(text) <= 18, text.cast(DecimalType(38, 16)))
        .when(text.startswith("-"), -magnitude)
        .otherwise(magnitude)
    )
