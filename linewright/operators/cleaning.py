"""Convert, validate and deduplicate raw order lines.

Conversion trims, normalizes and casts each value, returning null if it can't be parsed. A
converted row is valid (see `is_survivor`) if its key, numbers and dates are valid. `clean_orders`
keeps one valid row per key. The individual steps are also exposed for tables with other schemas.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, trim
from pyspark.sql.types import IntegerType

from linewright.distributed.keys import find_candidate_duplicate_keys
from linewright.distributed.lookup import apply_to_matching_keys
from linewright.distributed.rows import (
    ascending,
    filter_without_pushdown,
    first_row_per_group,
    is_small,
    repartition_if_small,
)
from linewright.functions.dates import (
    ISO_DATE,
    MONTH_FIRST,
    YEAR_FIRST,
    has_layout,
    parse_date,
)
from linewright.functions.logic import (
    all_of,
    any_of,
    first_matching_name,
    null_as_false,
)
from linewright.functions.numbers import NumberFormat
from linewright.functions.text import normal_id, normal_label, normal_postal_code
from linewright.schema import (
    AMOUNT_TYPE,
    FRACTION_TYPE,
    KEY,
    LINE_COLUMNS,
    VALUE_COLUMNS,
)

ID_COLUMNS = ("order_id", "customer_id", "product_id")
LABEL_COLUMNS = ("ship_mode", "segment", "region", "category")
TEXT_COLUMNS = (
    "customer_name",
    "country_region",
    "city",
    "state_province",
    "sub_category",
    "product_name",
)
DATE_FORMATS = {
    "order_date": (ISO_DATE, MONTH_FIRST),
    "ship_date": (ISO_DATE, YEAR_FIRST),
}
NUMBER_FORMATS = {
    "sales": NumberFormat(AMOUNT_TYPE, currency=True),
    "quantity": NumberFormat(IntegerType()),
    "discount": NumberFormat(FRACTION_TYPE),
    "profit": NumberFormat(AMOUNT_TYPE, currency=True),
}
# A negative value in these columns is a data entry error. Negative profit is a legitimate loss.
UNSIGNED_COLUMNS = ("sales", "quantity", "discount")

CONVERTERS: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys(ID_COLUMNS, normal_id),
    **dict.fromkeys(LABEL_COLUMNS, normal_label),
    **dict.fromkeys(TEXT_COLUMNS, trim),
    "postal_code": normal_postal_code,
    **{
        name: partial(parse_date, layouts=layouts)
        for name, layouts in DATE_FORMATS.items()
    },
    **{
        name: (
            number_format.magnitude if name in UNSIGNED_COLUMNS else number_format.parse
        )
        for name, number_format in NUMBER_FORMATS.items()
    },
}


@cache
def converted(name: str) -> Column:
    """Return the conversion expression for the raw column `name`."""
    return CONVERTERS[name](col(name))


def convert_lines(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Convert all rows without filtering. With `keep_raw`, keep the originals in a `raw` struct."""
    columns = {name: converted(name) for name in VALUE_COLUMNS}
    if keep_raw:
        columns["raw"] = struct(*VALUE_COLUMNS)
    return raw.withColumns(columns)


def rejection_conditions() -> dict[str, Column]:
    """Return the named conditions that reject a converted row, in priority order."""
    return {
        "bad_row_id": ~null_as_false(col(KEY) >= 0),
        **{f"bad_{name}": isnull(name) for name in [*NUMBER_FORMATS, *DATE_FORMATS]},
        "ship_before_order": col("ship_date") < col("order_date"),
    }


@cache
def is_survivor() -> Column:
    """Check whether a converted row is valid, i.e. matches no rejection condition."""
    return ~any_of(rejection_conditions().values())


@cache
def rejection_reason() -> Column:
    """Return the first rejection reason for a converted row, or null if the row is valid."""
    return first_matching_name(rejection_conditions())


@cache
def is_unconvertible() -> Column:
    """Check whether a raw row looks parseable but has a numeric overflow or a nonexistent date.

    Such a row indicates an error in the source system rather than noise, so it blocks publishing.
    """
    overflows = [converted(name).isNull() for name in NUMBER_FORMATS]
    invalid_dates = [
        converted(name).isNull() & has_layout(col(name), *layouts)
        for name, layouts in DATE_FORMATS.items()
    ]
    return any_of(overflows + invalid_dates) & _is_parseable(KEY, NUMBER_FORMATS)


def survivors(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Convert raw rows and return the valid ones, without deduplicating."""
    return filter_without_pushdown(
        convert_lines(raw.where(col(KEY) >= 0), keep_raw), is_survivor()
    )


def clean_orders(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Clean and deduplicate lines, keeping the first valid row per key, sorted by all other columns.

    `within` names the columns that split `raw` into extracts, which are cleaned independently.

    Most keys are unique and need no deduplication. Where possible, their rows skip the shuffle
    and only the columns used downstream are converted.
    """
    keys = [*within, KEY]
    lines = raw.select(*within, *LINE_COLUMNS)

    def clean_and_deduplicate(df: DataFrame) -> DataFrame:
        return _deduplicate(survivors(df), keys)

    if is_small(lines):
        return clean_and_deduplicate(repartition_if_small(lines, *keys))
    return apply_to_matching_keys(
        lines,
        find_candidate_duplicate_keys(lines, KEY, within),
        clean_and_deduplicate,
        survivors,
    )


def to_raw_schema(typed_lines: DataFrame) -> DataFrame:
    """Cast typed lines to the raw schema, using ISO dates and preserving decimal scale and nulls."""
    return typed_lines.select(
        KEY, *(col(name).cast("string") for name in VALUE_COLUMNS)
    )


def filter_parseable(
    raw: DataFrame, key: str = KEY, formats: Mapping[str, NumberFormat] = NUMBER_FORMATS
) -> DataFrame:
    """Keep raw rows whose key is non-negative and whose numeric values are all well-formed."""
    return raw.where(_is_parseable(key, formats))


def normalize_ids(df: DataFrame, columns: Iterable[str] = ID_COLUMNS) -> DataFrame:
    """Trim and uppercase identifiers. Values that are still malformed are kept."""
    return _rewrite(df, columns, normal_id)


def normalize_labels(
    df: DataFrame, columns: Iterable[str] = LABEL_COLUMNS
) -> DataFrame:
    """Trim and title-case labels."""
    return _rewrite(df, columns, normal_label)


def trim_text(df: DataFrame, columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim free-text columns. Missing-value placeholders such as `N/A` are preserved."""
    return _rewrite(df, columns, trim)


def normalize_postal_code(df: DataFrame, column: str = "postal_code") -> DataFrame:
    """Trim postal codes and remove one trailing `.0`, keeping them as strings."""
    return _rewrite(df, [column], normal_postal_code)


def parse_dates(
    df: DataFrame, layouts: Mapping[str, Sequence[str]] = DATE_FORMATS
) -> DataFrame:
    """Parse dates using each column's accepted formats. Unparseable values become null."""
    return df.withColumns(
        {name: parse_date(col(name), layouts[name]) for name in layouts}
    )


def parse_numbers(
    df: DataFrame, formats: Mapping[str, NumberFormat] = NUMBER_FORMATS
) -> DataFrame:
    """Parse strings as signed numbers. Malformed or out-of-range values become null."""
    return df.withColumns({name: formats[name].parse(col(name)) for name in formats})


def repair_signs(df: DataFrame, columns: Iterable[str] = UNSIGNED_COLUMNS) -> DataFrame:
    """Take the absolute value of columns that must be non-negative."""
    return _rewrite(df, columns, F.abs)


def filter_valid_dates(
    df: DataFrame, ordered: str = "order_date", shipped: str = "ship_date"
) -> DataFrame:
    """Keep rows where both dates are non-null and the ship date is on or after the order date."""
    return filter_without_pushdown(df, col(shipped) >= col(ordered))


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str] = (KEY,), order: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first row per key, sorted by `order` (default: all other columns ascending).

    The result is independent of input order and partitioning. All rows with a null in the key
    are kept, since they can't be identified as duplicates.
    """
    has_key = all_of(isnotnull(name) for name in keys)
    return _deduplicate(df.where(has_key), keys, order).unionByName(df.where(~has_key))


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in keys]
    return first_row_per_group(df, keys, order or ascending(*(non_key_columns or keys)))


def _is_parseable(key: str, formats: Mapping[str, NumberFormat]) -> Column:
    return all_of(
        [col(key) >= 0, *(formats[name].accepts(col(name)) for name in formats)]
    )


def _rewrite(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(col(name)) for name in columns})
