"""Ranks, running totals and lag/lead over groups that are too large for one task.

A window puts a whole group, or the whole table if unpartitioned, into one task. Here the rows are
range-partitioned into evenly sized, sorted *slices* instead. Each slice is windowed independently,
and values that cross a slice boundary are broadcast in a table with at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from linewright.distributed.lookup import Lookup, null_safe_join
from linewright.sources.scratch import pin

CROWDED_ROWS = 50_000

_SLICE = "_slice"
_POSITION = "_place"
_WHOLE = "_whole"


@dataclass(frozen=True)
class SortedGroups:
    """Rows in a fixed order within their groups. Create instances with `SortedGroups.of`."""

    sliced: DataFrame
    groups: tuple[str, ...]
    one_slice_per_task: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
    ) -> SortedGroups:
        """Range-partition and sort `df`. With no `group_cols`, the whole table is one group.

        The slices are materialized because Spark resamples range boundaries on every evaluation.
        """
        sorted_df = (
            df.repartitionByRange(*group_cols, *order_by)
            .sortWithinPartitions(*group_cols, *order_by)
            .withColumns(
                {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
            )
        )
        if group_cols:
            return cls(pin(sorted_df), tuple(group_cols))
        return cls(pin(sorted_df.withColumn(_WHOLE, lit(0))), (_WHOLE,))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding internal helper columns."""
        return self.sliced.drop(_SLICE, _POSITION, _WHOLE)

    def where(self, condition: Column, drop: Sequence[str] = ()) -> SortedGroups:
        """Filter the rows, preserving their order."""
        return SortedGroups(pin(self.sliced.where(condition).drop(*drop)), self.groups)

    def with_totals(self, **values: Column) -> SortedGroups:
        """Add the inclusive running total `running_<name>` and the group total `all_<name>`.

        The values must not be null.
        """
        group_window = Window.partitionBy(*self.groups)
        preceding = group_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        following = group_window.orderBy(desc(_SLICE)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        boundaries = (
            self.sliced.groupBy(_SLICE, *self.groups)
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .select(
                _SLICE,
                *self.groups,
                count("*").over(group_window).alias("_slices"),
                *(
                    F.sum(name).over(preceding).alias(f"_before_{name}")
                    for name in values
                ),
                *(
                    F.sum(name).over(following).alias(f"_after_{name}")
                    for name in values
                ),
            )
            .where(col("_slices") > 1)
        )
        running_frame = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = running_frame.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_columns = {}
        for name, value in values.items():
            sum_before = coalesce(f"_before_{name}", lit(0))
            sum_after = coalesce(f"_after_{name}", lit(0))
            new_columns[f"running_{name}"] = sum_before + F.sum(value).over(
                running_frame
            )
            new_columns[f"all_{name}"] = (
                sum_before + F.sum(value).over(full_frame) + sum_after
            )
        return self._extend(boundaries, new_columns)

    def with_previous(self, name: str, value: Column) -> SortedGroups:
        """Add `value` from the previous row in the group (lag); null for the first row."""
        return self._with_neighbour(name, value, 1)

    def with_next(self, name: str, value: Column) -> SortedGroups:
        """Add `value` from the next row in the group (lead); null for the last row."""
        return self._with_neighbour(name, value, -1)

    def _with_neighbour(self, name: str, value: Column, offset: int) -> SortedGroups:
        # The struct distinguishes "no adjacent row in this slice" from an adjacent null value.
        wrapped = struct(value.alias("value"))
        edge_row = max_by(
            struct(*self.groups, wrapped.alias("_across")), col(_POSITION) * offset
        )
        boundaries = (
            self.sliced.groupBy(_SLICE)
            .agg(edge_row.alias("edge"))
            .select(
                _SLICE, lag("edge", offset).over(Window.orderBy(_SLICE)).alias("edge")
            )
            .select(_SLICE, "edge.*")
        )
        neighbour = coalesce(
            lag(wrapped, offset).over(self._in_slice()), col("_across")
        )
        return self._extend(boundaries, {name: neighbour["value"]})

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.groups).orderBy(_POSITION)

    def _extend(
        self, boundaries: DataFrame, new_columns: dict[str, Column]
    ) -> SortedGroups:
        df = self.sliced
        if not self.one_slice_per_task:
            num_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            df = df.repartitionById(num_partitions, _SLICE)
        joined = null_safe_join(
            df, broadcast(boundaries), [_SLICE, *self.groups], "left"
        )
        columns = (column.alias(name) for name, column in new_columns.items())
        return replace(
            self, sliced=joined.select(*df.columns, *columns), one_slice_per_task=True
        )


@dataclass(frozen=True)
class SmallGroups:
    """The `SortedGroups` interface using standard windows, for groups known to be small."""

    rows: DataFrame
    window: WindowSpec

    def where(self, condition: Column, drop: Sequence[str] = ()) -> SmallGroups:
        return replace(self, rows=self.rows.where(condition).drop(*drop))

    def with_totals(self, **values: Column) -> SmallGroups:
        running_frame = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_columns = {
            f"{prefix}_{name}": F.sum(value).over(frame)
            for name, value in values.items()
            for prefix, frame in (("running", running_frame), ("all", full_frame))
        }
        return replace(self, rows=self.rows.withColumns(new_columns))

    def with_previous(self, name: str, value: Column) -> SmallGroups:
        return replace(
            self, rows=self.rows.withColumn(name, lag(value).over(self.window))
        )

    def with_next(self, name: str, value: Column) -> SmallGroups:
        return replace(
            self, rows=self.rows.withColumn(name, lead(value).over(self.window))
        )


Groups = SortedGroups | SmallGroups


def apply_to_ordered_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    transform: Callable[[Groups], Groups],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` to ordered groups, using slices for large groups and windows for the rest.

    `sized_by` is an optional, cheaper table with about as many rows per group as `df`.
    """
    sizes = (df if sized_by is None else sized_by).groupBy(*group_cols).count()
    hot_keys = Lookup(
        sizes.where(col("count") > CROWDED_ROWS).select(*group_cols), group_cols
    )
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    if hot_keys.is_empty:
        return transform(SmallGroups(df, window)).rows
    small_groups = transform(SmallGroups(hot_keys.join(df, "anti"), window))
    large_groups = transform(
        SortedGroups.of(pin(hot_keys.join(df, "semi")), group_cols, order_by)
    )
    return small_groups.rows.unionByName(large_groups.rows)
