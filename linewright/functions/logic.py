"""Helpers for combining conditions and unpivoting named values into rows."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, col, lit, stack, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def sum_of(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, map(col, columns))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    names = array(
        *(when(cond, name).otherwise("") for name, cond in conditions.items())
    )
    return array_remove(names, "")


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if there is none."""
    return coalesce(*(when(cond, name) for name, cond in conditions.items()))


def explode_named_rows(
    columns: Iterable[str], rows: Mapping[object, Iterable[Column | str]]
) -> Column:
    """Build a `stack` expression that emits one `(key, *values)` row per entry of `rows`.

    `columns` lists the output column names, starting with the key column.
    """
    exprs = [expr for key, values in rows.items() for expr in (lit(key), *values)]
    return stack(lit(len(rows)), *exprs).alias(*columns)
