"""Exact sums of numeric strings with arbitrary precision and exponent.

Numbers of typical length take a fast path and are summed as decimals. The rare longer ones are
split into nine-digit groups, which are summed by position before one pass propagates the carries.
"""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    count_if,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    when,
)
from pyspark.sql.types import DecimalType

from linewright.functions.dates import floor_divide
from linewright.functions.text import full_match

# A finite ASCII decimal number. Captures the sign, integer digits, fraction digits and exponent.
_NUMBER = r"\s*([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\s*"
# Formats guaranteed to fit `_FAST_PATH_TYPE` without loss of precision.
_FAST_PATH_NUMBER = (
    r"\s*+[+-]?(?=\.?[0-9])"
    r"(?:[0-9]{0,11}+(?:\.[0-9]{0,15}+)?|[0-9]{0,2}+(?:\.[0-9]{0,6}+)?[eE][+-]?[0-9])\s*+"
)
_FAST_PATH_TYPE = DecimalType(28, 15)
_GROUP_DIGITS = 9
_GROUP_BASE = 10**_GROUP_DIGITS
# No group sum carries across this many positions, so all wider gaps are equivalent.
_MAX_GROUP_GAP = 8
_MAX_EXPONENT = 10**18


def rounded_sum(df: DataFrame, result_type: DecimalType = DecimalType(23, 2)) -> Column:
    """Sum the numeric strings in a single-column DataFrame, rounding half away from zero.

    Non-numeric values are skipped. Returns a literal, null on overflow or if there are no numbers.
    """
    text = col(df.columns[0])
    is_fast_path = full_match(text, _FAST_PATH_NUMBER)
    is_slow_path = ~is_fast_path & full_match(text, _NUMBER)
    amount = when(is_fast_path, text.cast(_FAST_PATH_TYPE))
    subtotal, slow_path_count = df.agg(F.sum(amount), count_if(is_slow_path)).first()
    group_sums = (
        [] if subtotal is None else [(-2, int(Fraction(subtotal) * _GROUP_BASE**2))]
    )
    if slow_path_count:
        groups = _split_digit_groups(df.where(is_slow_path).toDF("number"))
        # Collects one row per position in use, which depends on the digits, not the row count.
        group_sums += groups.groupBy("place").agg(F.sum("amount")).collect()
    unscaled = _sum_with_carry(sorted(group_sums, reverse=True), result_type.scale)
    fits = bool(group_sums) and abs(unscaled) < 10**result_type.precision
    return lit(Decimal(f"{unscaled}e-{result_type.scale}") if fits else None).cast(
        result_type
    )


def _split_digit_groups(numbers: DataFrame) -> DataFrame:
    """Split each number into rows whose `amount * 10 ** (9 * place)` sum to its value."""
    sign, integer, fraction, exp_text = (
        regexp_extract("number", _NUMBER, n) for n in range(1, 5)
    )
    exp_digits = concat(lit("0"), btrim(exp_text, lit("+-")))
    abs_exp = least(exp_digits.try_cast("long"), lit(_MAX_EXPONENT))
    exponent = when(exp_text.startswith("-"), -abs_exp).otherwise(abs_exp) - length(
        fraction
    )
    digits = concat(integer, fraction, repeat(lit("0"), pmod(exponent, _GROUP_DIGITS)))
    reversed_groups = regexp_extract_all(
        reverse(digits), lit(f"(.{{1,{_GROUP_DIGITS}}})")
    )
    return numbers.select(
        when(sign == "-", -1).otherwise(1).alias("factor"),
        floor_divide(exponent, _GROUP_DIGITS).alias("lowest"),
        posexplode(reversed_groups).alias("step", "group"),
    ).select(
        (col("lowest") + col("step")).alias("place"),
        (reverse("group").cast(DecimalType(_GROUP_DIGITS)) * col("factor")).alias(
            "amount"
        ),
    )


def _sum_with_carry(group_sums: Sequence[tuple[int, Decimal]], scale: int) -> int:
    """Return the total as an unscaled integer, rounded to `scale` decimal places.

    `group_sums` must be sorted by descending position. For a very large total, the result only
    indicates overflow and may not be exact.
    """
    integer_groups = [(pos, int(amount)) for pos, amount in group_sums if pos >= 0]
    fraction_groups = [
        (pos, int(amount)) for pos, amount in reversed(group_sums) if pos < 0
    ]
    int_sum, frac_sum, is_inexact = 0, 0, False
    for (pos, amount), (next_pos, _) in pairwise([*integer_groups, (-1, 0)]):
        int_sum = (int_sum + amount) * _GROUP_BASE ** min(
            pos - next_pos, _MAX_GROUP_GAP
        )
    for (pos, amount), (next_pos, _) in pairwise([*fraction_groups, (-1, 0)]):
        frac_sum, remainder = divmod(
            frac_sum + amount, _GROUP_BASE ** min(next_pos - pos, _MAX_GROUP_GAP)
        )
        is_inexact |= remainder != 0
    # Both sums are in units of 1e-9. If digits were truncated, the true total is slightly greater.
    total = int_sum + frac_sum
    unit = _GROUP_BASE // 10**scale
    if total < 0:
        return -((-total - is_inexact + unit // 2) // unit)
    return (total + unit // 2) // unit
