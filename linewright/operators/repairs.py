"""Detect and repair errors that pass format checks and require comparison across lines."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    call_function,
    col,
    count,
    desc,
    lit,
    lower,
    struct,
    when,
)

from linewright.distributed.lookup import Lookup
from linewright.distributed.ordered import apply_to_ordered_groups
from linewright.distributed.rows import first_row_per_group
from linewright.distributed.similarity import explode_one_edit_patterns
from linewright.functions.logic import any_of, explode_named_rows
from linewright.functions.numbers import round_decimal, integer_sum
from linewright.functions.text import is_missing_marker, is_missing, null_if_missing
from linewright.operators.profiling import most_frequent_value, value_counts
from linewright.schema import KEY
from linewright.sources.scratch import pin

# For each imputable column, the join keys used to find donor lines.
IMPUTATION_KEYS = {
    "customer_name": ("customer_id",),
    "state_province": ("postal_code",),
    "postal_code": ("customer_id", "city"),
}

TYPO_CHECK_COLUMNS = (
    "ship_mode",
    "segment",
    "region",
    "category",
    "sub_category",
    "city",
    "state_province",
)

# Lines that match on all of these columns are treated as duplicates.
DUPLICATE_MATCH_COLUMNS = ("order_id", "product_id", "quantity", "discount", "sales")


def compute_imputations(
    lines: DataFrame, donor_keys: Mapping[str, Sequence[str]] = IMPUTATION_KEYS
) -> DataFrame:
    """Return one row per missing cell with the mode of its donors, if any, and donor counts."""
    max_keys = max(map(len, donor_keys.values()))
    key_columns = [f"shared_{i}" for i in range(max_keys)]
    group_columns = ["column_name", *key_columns]

    def build_cell_fields(name: str) -> list[Column]:
        keys = [null_if_missing(col(key)) for key in donor_keys[name]]
        return [*keys, *[lit("")] * (max_keys - len(keys)), null_if_missing(col(name))]

    cells = lines.select(
        KEY,
        explode_named_rows(
            [*group_columns, "value"],
            {name: build_cell_fields(name) for name in donor_keys},
        ),
    )
    value = col("value")
    donor_stats = (
        cells.dropna(subset=key_columns)
        .groupBy(*group_columns, "value")
        .agg(count("*").alias("lines"))
        .groupBy(*group_columns)
        .agg(
            most_frequent_value()["value"].alias("filled_value"),
            most_frequent_value()["lines"].alias("agreeing_lines"),
            integer_sum(when(value.isNotNull(), col("lines"))).alias("donor_lines"),
            bool_or(value.isNull()).alias("needed"),
        )
        .where("needed")
    )
    return (
        Lookup(donor_stats, group_columns)
        .join(cells.where(value.isNull()), "left")
        .select(KEY, "column_name", "filled_value", "donor_lines", "agreeing_lines")
        .fillna(0, ["donor_lines", "agreeing_lines"])
    )


def apply_imputations(
    lines: DataFrame,
    imputations: DataFrame,
    columns: Sequence[str] = tuple(IMPUTATION_KEYS),
) -> DataFrame:
    """Replace each missing value with its imputed value, or null if there is none.

    Only lines with missing values are joined; all others pass through without a shuffle.
    """
    missing_flags = {name: is_missing(col(name)) for name in columns}
    pivoted = (
        imputations.groupBy(KEY)
        .pivot("column_name", list(columns))
        .agg(F.max("filled_value"))
    )
    fill_exprs = {
        name: when(flag, col(f"fill.{name}")).otherwise(col(name))
        for name, flag in missing_flags.items()
    }
    imputed = (
        lines.where(any_of(missing_flags.values()))
        .join(pivoted.select(KEY, struct(*columns).alias("fill")), KEY, "left")
        .withColumns(fill_exprs)
        .drop("fill")
    )
    return lines.where(~any_of(missing_flags.values())).unionByName(imputed)


def find_label_typos(
    lines: DataFrame,
    columns: Sequence[str] = TYPO_CHECK_COLUMNS,
    min_freq_ratio: int = 20,
) -> DataFrame:
    """For each rare label, suggest a much more frequent one that differs by case or one edit.

    Values are joined on patterns that guarantee the edit distance, so only the most frequent
    value per pattern is needed: if it isn't `min_freq_ratio` times as frequent, no other is.
    """
    label_counts = pin(value_counts(lines, columns))
    label_counts = label_counts.where(~is_missing_marker(col("value"))).withColumn(
        "folded", lower("value")
    )
    patterns = explode_one_edit_patterns(
        label_counts.where(col("lines") >= min_freq_ratio), "folded", swaps=False
    )
    suggestions = patterns.groupBy("column_name", "pattern").agg(
        most_frequent_value()["value"].alias("suggested_value"),
        most_frequent_value()["lines"].alias("suggested_lines"),
    )
    candidates = (
        explode_one_edit_patterns(label_counts, "folded", swaps=True)
        .join(suggestions.hint("merge"), ["column_name", "pattern"])
        .where(col("suggested_lines") >= min_freq_ratio * col("lines"))
        .select(
            "column_name",
            "value",
            "suggested_value",
            (lower("suggested_value") != col("folded")).cast("int").alias("distance"),
            col("lines").alias("line_items"),
            "suggested_lines",
        )
    )
    sort_order = [asc("distance"), desc("suggested_lines"), asc("suggested_value")]
    return first_row_per_group(candidates, ["column_name", "value"], sort_order)


def find_rekeyed_duplicates(
    lines: DataFrame, match_columns: Sequence[str] = DUPLICATE_MATCH_COLUMNS
) -> DataFrame:
    """Return duplicates of each group's lowest-key line, with that key as `original_row_id`."""
    originals = (
        lines.groupBy(*match_columns)
        .agg(F.min(KEY).alias("original_row_id"), count("*").alias("group_lines"))
        .where(col("group_lines") > 1)
    )
    return (
        Lookup(originals, match_columns)
        .join(lines)
        .where(col(KEY) != col("original_row_id"))
    )


def list_price_cents() -> Column:
    """Return the unit price before discount, rounded to cents, or null if it is undefined.

    Scaling to integer ten-thousandths keeps the division exact and within 64 bits.
    """
    scaled_sales = (col("sales") * 10_000).cast("long")
    paid_units = col("quantity") * (10_000 - (col("discount") * 10_000).cast("long"))
    cents = call_function("div", 200 * scaled_sales + paid_units, 2 * paid_units)
    return when((col("quantity") > 0) & (col("discount") < 1), cents)


def find_price_outliers(
    lines: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Find list prices more than `factor` times above or below the product's exact median."""
    line_prices = lines.select(
        KEY, "product_id", list_price_cents().alias("cents")
    ).dropna()
    price_counts = pin(
        line_prices.groupBy("product_id", "cents").agg(count("*").alias("lines"))
    )
    ranked = apply_to_ordered_groups(
        price_counts,
        ["product_id"],
        ["cents"],
        lambda groups: groups.with_totals(lines=col("lines")),
    )
    running_count = col("running_lines")
    total = col("all_lines")
    is_lower_median = (2 * running_count >= total) & (
        2 * (running_count - col("lines")) < total
    )
    medians = ranked.where(is_lower_median & (total >= min_lines)).select(
        "product_id", col("cents").alias("median_cents"), total.alias("product_lines")
    )
    cents = col("cents")
    median = col("median_cents")
    direction = when(cents > factor * median, "high").when(
        factor * cents < median, "low"
    )
    return (
        Lookup(medians, ["product_id"])
        .join(line_prices)
        .select(
            KEY,
            "product_id",
            round_decimal(cents * Decimal("0.01")).alias("list_price"),
            round_decimal(median * Decimal("0.01")).alias("median_price"),
            "product_lines",
            direction.alias("direction"),
        )
        .where(col("direction").isNotNull())
    )
