"""Data quality checks and reports for raw order lines.

All checks are counted in a single scan. Each row counts once per check, including duplicates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    size,
    translate,
    trim,
)

from linewright.distributed.keys import find_duplicate_keys, sum_with_duplicate_count
from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import filter_without_pushdown
from linewright.distributed.sampling import DEFAULT_SEED, draw, sampling_threshold
from linewright.functions.dates import MONTH_FIRST, YEAR_FIRST, has_layout
from linewright.functions.logic import (
    any_of,
    null_as_false,
    explode_named_rows,
    matching_names,
)
from linewright.functions.numbers import UNSIGNED_DECIMAL, percent
from linewright.functions.text import is_missing, is_padded, full_match, normal_id
from linewright.operators.cleaning import ID_COLUMNS, to_raw_schema
from linewright.schema import KEY

# Regex patterns for well-formed identifiers.
ORDER_ID_PATTERN = r"[A-Z]{2}-[0-9]{4}-[0-9]+"
CUSTOMER_ID_PATTERN = r"[A-Z]{2}-[0-9]+"
PRODUCT_ID_PATTERN = r".{2,}-.{2}-[0-9]+"

DUPLICATE_ROWS = "duplicate_rows"

ColumnPredicate = Callable[[Column], Column]


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that flags a row if any column in `tests` matches its predicate."""

    tests: Mapping[str, ColumnPredicate]

    @cached_property
    def met(self) -> Column:
        """Whether this check flags a raw row."""
        return null_as_false(
            any_of(predicate(col(name)) for name, predicate in self.tests.items())
        )


def is_negative_amount(text: Column) -> Column:
    """Check for a number with a leading minus sign: matches `-$5`, but not `$-5`."""
    amount = trim(text)
    return amount.startswith("-") & full_match(
        translate(amount, "$,-", ""), UNSIGNED_DECIMAL
    )


def is_currency_text(text: Column) -> Column:
    """Check for a leading dollar sign followed by at least one character."""
    amount = trim(text)
    return amount.startswith("$") & (amount != "$")


def is_sloppy_label(text: Column) -> Column:
    """Check whether a label has leading or trailing spaces, or has no uppercase letters."""
    return is_padded(text) | (text == lower(text))


def is_sloppy_id(text: Column) -> Column:
    """Check whether an identifier has leading or trailing spaces, or has lowercase letters."""
    return text != normal_id(text)


def date_format_predicate(date_format: str) -> ColumnPredicate:
    """Build a predicate that matches dates in the given non-standard format."""
    return lambda text: has_layout(text, date_format)


def malformed_id_predicate(pattern: str) -> ColumnPredicate:
    """Build a predicate for identifiers that don't match `pattern` even after normalization."""
    return lambda text: ~full_match(normal_id(text), pattern)


ROW_CHECKS = {
    "negative_sales": RowCheck({"sales": is_negative_amount}),
    "currency_formatted_sales": RowCheck({"sales": is_currency_text}),
    "null_customer_name": RowCheck({"customer_name": is_missing}),
    "null_postal_code": RowCheck({"postal_code": is_missing}),
    "mixed_date_formats": RowCheck(
        {
            "order_date": date_format_predicate(MONTH_FIRST),
            "ship_date": date_format_predicate(YEAR_FIRST),
        }
    ),
    "whitespace_case_labels": RowCheck(
        dict.fromkeys(("ship_mode", "category", "region"), is_sloppy_label)
    ),
    "malformed_order_id": RowCheck(
        {"order_id": malformed_id_predicate(ORDER_ID_PATTERN)}
    ),
    "malformed_customer_id": RowCheck(
        {"customer_id": malformed_id_predicate(CUSTOMER_ID_PATTERN)}
    ),
    "malformed_product_id": RowCheck(
        {"product_id": malformed_id_predicate(PRODUCT_ID_PATTERN)}
    ),
}

# These cover the six injected defect types that the standard checks miss.
SUPPLEMENTAL_CHECKS = {
    "negative_quantity": RowCheck({"quantity": is_negative_amount}),
    "negative_discount": RowCheck({"discount": is_negative_amount}),
    "null_state_province": RowCheck({"state_province": is_missing}),
    **{
        f"whitespace_case_{name}": RowCheck({name: is_sloppy_id}) for name in ID_COLUMNS
    },
}


def count_issues(
    raw: DataFrame,
    checks: Mapping[str, RowCheck] = ROW_CHECKS,
    key: str | None = KEY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a count per check, plus a duplicate count if `key` is set."""
    if key is None:
        counts = (count_if(check.met).alias(name) for name, check in checks.items())
        return raw.groupBy(*by).agg(*counts)
    issue_flags = {name: check.met.cast("int") for name, check in checks.items()}
    return sum_with_duplicate_count(raw, key, DUPLICATE_ROWS, issue_flags, by)


def dq_summary(
    raw: DataFrame, checks: Mapping[str, RowCheck] = ROW_CHECKS, key: str | None = KEY
) -> DataFrame:
    """Return a data quality summary with one row per defect type, including zero counts."""
    counts = count_issues(raw, checks, key)
    rows = {name: (name, name) for name in counts.columns}
    return counts.select(
        explode_named_rows(["defect_type", "issue_count", "detected"], rows)
    )


def dq_before_after(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return each check's issue count before and after cleaning, and the percentage resolved."""
    before = dq_summary(raw).select(
        "defect_type", col("issue_count").alias("issues_before")
    )
    after = dq_summary(to_raw_schema(clean)).select(
        "defect_type", col("issue_count").alias("issues_after")
    )
    resolved = col("issues_before") - col("issues_after")
    return before.join(after, "defect_type").withColumn(
        "resolved_pct", percent(resolved, col("issues_before"))
    )


def flag_defective_rows(
    raw: DataFrame, checks: Mapping[str, RowCheck] = ROW_CHECKS
) -> DataFrame:
    """Return raw rows that fail any check, with the failed check names sorted in `defect_types`.

    Every row with a duplicate or null key is flagged as a duplicate, including the first occurrence.
    """
    duplicate_keys = Lookup(
        find_duplicate_keys(raw, KEY).withColumn("_repeated", lit(True)), [KEY]
    )
    conditions = {name: check.met for name, check in checks.items()}
    conditions[DUPLICATE_ROWS] = col(KEY).isNull() | col("_repeated")
    flagged = duplicate_keys.join(raw, "left").select(
        *raw.columns,
        matching_names(dict(sorted(conditions.items()))).alias("defect_types"),
    )
    return filter_without_pushdown(flagged, size("defect_types") > 0)


def estimate_issues(
    raw: DataFrame,
    identity_columns: Sequence[Column | str],
    sampling_factor: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate row-level issue counts from a `1 / sampling_factor` sample of the rows.

    `identity_columns` must distinguish exact duplicates (e.g. file name and row position);
    otherwise all copies of a row are sampled together.
    """
    sample = raw.where(
        draw(seed, "estimate", *identity_columns)
        <= sampling_threshold(1 / sampling_factor)
    )
    counts = {
        name: (count("*"), count_if(check.met)) for name, check in ROW_CHECKS.items()
    }
    return sample.agg(
        explode_named_rows(["defect_type", "sample_rows", "sample_issues"], counts)
    ).select(
        "defect_type",
        raw.agg(count("*")).scalar().alias("total_rows"),
        "sample_rows",
        "sample_issues",
        (col("sample_issues") * sampling_factor).alias("estimated_issues"),
    )
