"""Common DataFrame operations, written to produce efficient Spark query plans."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, explode

SMALL_INPUT_BYTES = 12 << 20
SMALL_INPUT_TASKS = 16
ROW_GROUP_BYTES = 128 << 20
LONG_TASK_BYTES = 1 << 30

# The planner's estimate for a table of unknown size is so large that the task count would overflow.
_MAX_TASKS = 1 << 31


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ascending(*names: str) -> list[Column]:
    """Return the sort order for all tie-breaks: ascending, strings by code point, nulls last."""
    return [asc_nulls_last(name) for name in names]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in the column `rank`.

    Spark also applies this window group limit before the shuffle, so a group of any size
    shuffles at most `count` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(col(rank) <= count)


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without evaluating them twice.

    Predicate pushdown moves a plain filter below the projection and duplicates the expressions.
    Spark can't push down a filter on a generator's output.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).where("_keep").drop("_keep")
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input evenly across several tasks; return other inputs unchanged.

    A few megabytes of Parquet are read by one task, which would also do all the parsing.
    Partitioning by the `keys` of a downstream aggregation avoids a second shuffle.
    """
    if not is_small(df):
        return df
    return df.repartition(min(_default_parallelism(df), SMALL_INPUT_TASKS), *keys)


def coalesce_if_small(stored: DataFrame) -> DataFrame:
    """Coalesce a table to one partition if it is small, so aggregating it needs no shuffle."""
    return stored.coalesce(1) if is_small(stored) else stored


def ensure_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition across all cores, for work so expensive that idle cores justify a shuffle.

    Like `repartition_if_small`, but applies until the input is large enough to give every core a
    Parquet row group, the smallest unit that a task can read.
    """
    if _estimate_bytes(df) >= _default_parallelism(df) * ROW_GROUP_BYTES:
        return df
    return df.repartition(_default_parallelism(df), *unique_key)


def coalesce_input_splits(df: DataFrame) -> DataFrame:
    """Merge input splits without a shuffle, for work with high per-task overhead.

    Each task then reads about `LONG_TASK_BYTES`, but enough tasks remain to use every core.
    """
    num_tasks = max(_default_parallelism(df), _estimate_bytes(df) // LONG_TASK_BYTES)
    return df.coalesce(num_tasks) if num_tasks < _MAX_TASKS else df


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is so small that starting a job costs more than shuffling all of it."""
    return not df.isStreaming and _estimate_bytes(df) <= SMALL_INPUT_BYTES


def _estimate_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for `df`; for a plain scan, the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
