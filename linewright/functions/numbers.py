"""Number parsing and exact decimal arithmetic. Rounding is always half away from zero."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    trim,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegerType

from linewright.functions.text import full_match
from linewright.schema import EXACT_TOTAL_TYPE

# Accepted number formats. Stricter than Spark's cast, which also accepts `1e3`, `.5` and `+5`.
UNSIGNED_DECIMAL = r"[0-9]+\.?[0-9]*"
SIGNED_DECIMAL = r"-?[0-9]+\.?[0-9]*"
SIGNED_INTEGER = r"-?[0-9]+"

_ROUNDED_PRECISION = 23


def strip_currency(text: Column) -> Column:
    """Remove dollar signs and thousands separators from `text`."""
    return replace(replace(text, lit("$")), lit(","))


@dataclass(frozen=True)
class NumberFormat:
    """The format of a raw numeric string and its target data type."""

    data_type: DataType
    currency: bool = False

    def accepts(self, text: Column) -> Column:
        """Check whether `text` matches this format, without checking for overflow."""
        pattern = SIGNED_INTEGER if self.data_type == IntegerType() else SIGNED_DECIMAL
        return full_match(self._bare(text), pattern)

    def parse(self, text: Column) -> Column:
        """Parse the signed value, or return null if `text` is malformed or overflows the type."""
        if self.data_type == IntegerType():
            # Parsing via the magnitude rejects the minimum integer, whose absolute value overflows.
            return self.magnitude(text) * when(text.contains("-"), -1).otherwise(1)
        return when(self.accepts(text), self._bare(text).try_cast(self.data_type))

    def magnitude(self, text: Column) -> Column:
        """Parse the absolute value, or return null wherever `parse` does."""
        unsigned = replace(self._bare(text), lit("-"))
        return when(self.accepts(text), unsigned.try_cast(self.data_type))

    def _bare(self, text: Column) -> Column:
        return trim(strip_currency(text) if self.currency else text)


def round_decimal(value: Column | str, scale: int = 2) -> Column:
    """Round a decimal to `scale` places for reporting."""
    return F.round(value, scale).cast(DecimalType(_ROUNDED_PRECISION, scale))


def exact_sum(value: Column | str) -> Column:
    """Sum a column without rounding, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0)).cast(EXACT_TOTAL_TYPE)


def integer_sum(value: Column | str) -> Column:
    """Sum an integer column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def ratio(dividend: Column, divisor: Column, scale: int = 2, factor: int = 1) -> Column:
    """Return `factor * dividend / divisor`, correctly rounded, or null if the divisor is 0.

    Plain decimal division rounds to a scale chosen by Spark, and double rounding can be off by
    one in the last place. The quotient is instead truncated exactly one digit past `scale`,
    which is all the precision the final rounding needs.
    """
    scaled = dividend.cast(EXACT_TOTAL_TYPE) * (factor * 10 ** (scale + 1))
    divisor = divisor.cast(EXACT_TOTAL_TYPE)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        DecimalType(30, 0)
    )
    return round_decimal(truncated * lit(Decimal(1).scaleb(-scale - 1)), scale)


def percent(part: Column, total: Column, scale: int = 2) -> Column:
    """Return `part` as a correctly rounded percentage of `total`, or null if `total` is 0."""
    return ratio(part, total, scale, factor=100)


def format_currency(amount: Column) -> Column:
    """Format an amount as currency, e.g. `$1,234.50`."""
    return concat(lit("$"), format_number(F.round(amount, 2), 2))
