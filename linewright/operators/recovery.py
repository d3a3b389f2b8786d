"""Recover lines that cleaning rejects only because of number or date formatting.

Unambiguous values are losslessly normalized to the standard format and then go through the
regular cleaning logic. Ambiguous values are never inferred.
"""

from datetime import date
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    date_add,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    translate,
    when,
)

from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import filter_without_pushdown, repartition_if_small
from linewright.functions.dates import ISO_DATE, MONTH_FIRST, YEAR_FIRST, parse_date
from linewright.functions.numbers import strip_currency
from linewright.functions.text import full_match
from linewright.operators import cleaning
from linewright.operators.feed import is_usable
from linewright.schema import KEY
from linewright.sources.scratch import pin

DAY_FIRST = "dd.MM.yyyy"
# Epoch for spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)
FULL_WIDTH_DIGITS = "０１２３４５６７８９"

_UNSIGNED_NUMBER_PATTERN = (
    r"(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]{1,2}))?"
)


def find_dropped_key_rows(raw: DataFrame) -> DataFrame:
    """Materialize and return the raw rows whose key is absent from the cleaned output."""
    converted = cleaning.convert_lines(repartition_if_small(raw), keep_raw=True)
    rejected = pin(
        filter_without_pushdown(converted, ~cleaning.is_survivor()).select(KEY, "raw.*")
    )
    same_key_rows = Lookup(rejected.select(KEY).distinct(), [KEY]).join(raw, "semi")
    clean_keys = Lookup(cleaning.survivors(same_key_rows).select(KEY).distinct(), [KEY])
    return pin(clean_keys.join(rejected, "anti"))


def recover_lines(dropped_rows: DataFrame) -> DataFrame:
    """Normalize dropped rows, keep those that pass all constraints, and deduplicate by key."""
    text_exprs = {name: _normalize_text(col(name)) for name in cleaning.DATE_FORMATS}
    for name, fmt in cleaning.NUMBER_FORMATS.items():
        text_exprs[name] = _normalize_text(
            strip_currency(col(name)) if fmt.currency else col(name)
        )
    normalized = dropped_rows.withColumns(text_exprs).withColumns(
        {
            **{name: _normalize_date(col(name)) for name in cleaning.DATE_FORMATS},
            "sales": _normalize_number(col("sales")),
            "profit": _normalize_number(col("profit")),
            "discount": _normalize_number(col("discount"), allow_percent=True),
            "quantity": regexp_replace(
                _normalize_number(col("quantity")), r"\.0*\z", ""
            ),
        }
    )
    usable = filter_without_pushdown(cleaning.convert_lines(normalized), is_usable())
    return cleaning.dedupe_by_key(pin(usable))


def _normalize_text(text: Column) -> Column:
    return translate(btrim(text, lit(" \t\r\n")), FULL_WIDTH_DIGITS, digits)


def _normalize_number(text: Column, allow_percent: bool = False) -> Column:
    """Convert to plain decimal notation, using string operations to avoid precision loss."""
    percent = "%?" if allow_percent else ""
    is_number = full_match(
        text,
        rf"[+-]?{_UNSIGNED_NUMBER_PATTERN}{percent}|\({_UNSIGNED_NUMBER_PATTERN}\)",
    )
    int_part, frac_part, exponent = (
        regexp_extract(text, _UNSIGNED_NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    shift = coalesce(exponent.try_cast("int"), lit(0)) - 2 * text.endswith("%").cast(
        "int"
    )
    padding = repeat(lit("0"), F.abs(shift) + 1)
    decimal_pos = F.abs(shift) + 1 + length(int_part) + shift
    unsigned = overlay(
        concat(padding, int_part, frac_part, padding), lit("."), decimal_pos + 1, 0
    )
    return when(
        is_number, concat(when(text.rlike("^[-(]"), "-").otherwise(""), unsigned)
    )


def _normalize_date(text: Column) -> Column:
    lenient_iso_pattern = r"\A([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?: 00:00:00)?\z"
    padded = regexp_replace(
        regexp_extract(text, lenient_iso_pattern, 1), r"-([0-9])\b", "-0$1"
    )
    serial_days = when(full_match(text, "[0-9]{5}"), text.try_cast("int"))
    return coalesce(
        parse_date(padded, [ISO_DATE]),
        parse_date(text, [YEAR_FIRST, MONTH_FIRST, DAY_FIRST]),
        date_add(lit(SERIAL_EPOCH), serial_days),
    ).cast("string")
