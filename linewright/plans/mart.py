"""Build a star schema from the clean lines of multiple sales channels.

Surrogate keys are hashes of the dimension attributes, so fact rows compute their foreign keys
without a shuffle. Only the rare hash collisions get a different key, resolved through a lookup.
"""

from collections.abc import Mapping
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    xxhash64,
)

from linewright.distributed.concurrent import run_concurrently
from linewright.distributed.keys import find_duplicate_keys
from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import union_all
from linewright.functions.logic import explode_named_rows
from linewright.operators.constraints import raise_if_violated
from linewright.schema import KEY, LINE_COLUMNS
from linewright.sources.scratch import pin
from linewright.sources.warehouse import Snapshot, Warehouse

FACTS = "sales_facts"
DIMENSIONS = {
    "customer": ("customer_id", "customer_name", "segment"),
    "product": ("product_id", "category", "sub_category", "product_name"),
    "place": ("country_region", "city", "state_province", "postal_code", "region"),
}


def table_of(dimension: str) -> str:
    """Return the table name for a dimension."""
    return f"{dimension}_dimension"


def key_of(dimension: str) -> str:
    """Return the name of the join key between the fact table and a dimension."""
    return f"{dimension}_key"


def publish_mart(sources: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Publish fact and dimension tables from the sources' typed lines, and return the fact table.

    All four tables are replaced atomically. If any foreign key does not match exactly one
    dimension row, `ConstraintError` is raised and nothing is published.
    """
    tagged_dfs = (
        lines.select(lit(n).alias("source"), *LINE_COLUMNS)
        for n, lines in sources.items()
    )
    lines = pin(union_all(tagged_dfs))
    tables = run_concurrently(
        warehouse.spark, [partial(_dimension, lines, d) for d in DIMENSIONS]
    )
    for dimension, table in zip(DIMENSIONS, tables, strict=True):
        key = key_of(dimension)
        default_key = _hash(dimension, attempt=0)
        key_overrides = Lookup(
            table.where(col(key) != default_key), DIMENSIONS[dimension]
        )
        lines = key_overrides.join(lines, "left").withColumn(
            key, coalesce(key, default_key)
        )
    facts = lines.select(
        *("source", KEY, "order_id", "order_date", "ship_date", "ship_mode"),
        *map(key_of, DIMENSIONS),
        *("sales", "quantity", "discount", "profit"),
    )
    with warehouse.release() as release:
        release.write_all(
            {FACTS: facts, **dict(zip(map(table_of, DIMENSIONS), tables))}
        )
        raise_if_violated(count_foreign_key_violations(release))
    return release.read(FACTS)


def count_foreign_key_violations(mart: Snapshot) -> dict[str, int]:
    """Count the distinct values of each foreign key that do not match exactly one dimension row.

    Columns with no violations are omitted.
    """
    keys = explode_named_rows(
        ["column", "key"], {key: [key] for key in map(key_of, DIMENSIONS)}
    )
    fact_keys = mart.read(FACTS).select(keys, lit(True).alias("is_fact"))
    dimension_keys = (
        mart.read(table_of(name)).select(lit(key_of(name)), key_of(name), lit(False))
        for name in DIMENSIONS
    )
    is_violation = bool_or("is_fact") & (count_if(~col("is_fact")) != 1)
    return dict(
        union_all([fact_keys, *(df.toDF(*fact_keys.columns) for df in dimension_keys)])
        .groupBy("column", "key")
        .agg(is_violation.alias("is_broken"))
        .where("is_broken")
        .groupBy("column")
        .count()
        .collect()
    )


def _dimension(lines: DataFrame, dimension: str) -> DataFrame:
    """Build a deduplicated dimension table with unique surrogate keys, rehashing on collision."""
    key = key_of(dimension)
    columns = DIMENSIONS[dimension]
    table = pin(
        lines.select(*columns)
        .distinct()
        .select(_hash(dimension, 0).alias(key), *columns)
    )
    for attempt in count(1):
        collisions = Lookup(find_duplicate_keys(table, key), [key])
        if collisions.is_empty:
            return table
        rehashed = collisions.join(table, "semi").withColumn(
            key, _hash(dimension, attempt)
        )
        table = pin(collisions.join(table, "anti").unionByName(rehashed))


def _hash(dimension: str, attempt: int) -> Column:
    """Hash the dimension attributes, including null indicators because `xxhash64` skips nulls."""
    columns = DIMENSIONS[dimension]
    return xxhash64(lit(attempt), *columns, *map(isnull, columns))
