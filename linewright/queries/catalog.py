"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linewright.queries import (
    analysis,
    cleaning,
    defects,
    feed,
    learning,
    master_data,
    quality,
    reports,
    runs,
)

_QUERY_MODULES = (
    runs,
    quality,
    cleaning,
    reports,
    defects,
    master_data,
    feed,
    analysis,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def stores_outputs(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query takes an `output_dir`, meaning it publishes to a warehouse."""
    return "output_dir" in inspect.signature(query).parameters
