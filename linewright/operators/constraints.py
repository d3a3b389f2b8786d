"""Table constraints as jobs, since Parquet enforces none."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, isnull

from linewright.distributed.keys import sum_with_duplicate_count
from linewright.distributed.rows import union_all
from linewright.functions.logic import explode_named_rows
from linewright.functions.numbers import integer_sum
from linewright.operators import cleaning
from linewright.schema import KEY

PRIMARY_KEY = "primary_key"
UNCONVERTIBLE = "unconvertible_value"


@dataclass(frozen=True)
class Constraints:
    """A unique key, columns that must be filled, and named SQL conditions on each row."""

    key: str | None = None
    not_null: Sequence[str] = ()
    rules: Mapping[str, str] = field(default_factory=dict)

    def breaches(self) -> dict[str, Column]:
        """For each constraint but the key, whether a row breaks it. Null passes a rule."""
        return {
            **{f"not_null_{name}": isnull(name) for name in self.not_null},
            **{name: ~expr(rule) for name, rule in self.rules.items()},
        }


LINE_CONSTRAINTS = Constraints(
    key=KEY,
    not_null=(
        "order_id",
        "order_date",
        "ship_date",
        "customer_id",
        "sales",
        "quantity",
        "discount",
        "profit",
    ),
    rules={
        "chk_sales_non_negative": "sales >= 0",
        "chk_quantity_positive": "quantity > 0",
        "chk_discount_range": "discount BETWEEN 0 AND 1",
        "chk_ship_after_order": "ship_date >= order_date",
    },
)


class ConstraintError(ValueError):
    """A table breaks its constraints. `violations` has the count for each broken one."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = dict(violations)
        super().__init__(
            ", ".join(f"{name}: {count}" for name, count in violations.items())
        )


def count_violations(
    df: DataFrame, constraints: Constraints = LINE_CONSTRAINTS, by: Sequence[str] = ()
) -> DataFrame:
    """One row per group with a count per constraint, from a single scan."""
    breaches = constraints.breaches()
    if constraints.key is None:
        return df.groupBy(*by).agg(
            *(count_if(breaches[name]).alias(name) for name in breaches)
        )
    values = {name: broken.cast("int") for name, broken in breaches.items()}
    return sum_with_duplicate_count(df, constraints.key, PRIMARY_KEY, values, by)


def unpivot_violation_counts(counts: DataFrame) -> DataFrame:
    """Turn one row of counts into `(constraint_name, violations)` rows."""
    rows = {name: [name] for name in counts.columns}
    return counts.select(explode_named_rows(["constraint_name", "violations"], rows))


def check_constraints(
    df: DataFrame, constraints: Constraints = LINE_CONSTRAINTS
) -> DataFrame:
    """`(constraint_name, violations)` for every constraint, zeros included."""
    return unpivot_violation_counts(count_violations(df, constraints))


def check_primary_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """The number of rows whose key is null or repeats another."""
    return check_constraints(df, Constraints(key=key))


def check_not_null(
    df: DataFrame, columns: Sequence[str] = LINE_CONSTRAINTS.not_null
) -> DataFrame:
    """The number of nulls in each required column."""
    return check_constraints(df, Constraints(not_null=columns))


def check_row_rules(
    df: DataFrame, rules: Mapping[str, str] = LINE_CONSTRAINTS.rules
) -> DataFrame:
    """The number of rows for which each named SQL condition is false."""
    return check_constraints(df, Constraints(rules=rules))


def raise_if_violated(counts: Mapping[str, int]) -> None:
    """Raise `ConstraintError` unless every count is 0."""
    broken = {name: count for name, count in counts.items() if count}
    if broken:
        raise ConstraintError(broken)


def enforce_constraints(
    df: DataFrame, constraints: Constraints = LINE_CONSTRAINTS
) -> DataFrame:
    """`df` itself if every constraint holds. A single violation raises `ConstraintError`."""
    raise_if_violated(count_violations(df, constraints).first().asDict())
    return df


def count_blocking_violations(
    raw: DataFrame, clean: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """All that blocks publishing `clean`: its violations, and unconvertible rows in `raw`."""
    unconvertible = count_if(cleaning.is_unconvertible()).alias(UNCONVERTIBLE)
    both = union_all(
        [count_violations(clean, by=by), raw.groupBy(*by).agg(unconvertible)]
    )
    names = [name for name in both.columns if name not in by]
    return both.groupBy(*by).agg(*(integer_sum(name).alias(name) for name in names))


def cast_without_repair(raw: DataFrame) -> DataFrame:
    """Raw lines with typed numbers and dates, but with every row and every sign still there."""
    return raw.transform(cleaning.parse_numbers).transform(cleaning.parse_dates)
