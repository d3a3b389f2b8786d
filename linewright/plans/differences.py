"""Incrementally maintain a report by applying deltas when lines are replaced.

A new version of a line adds its own measures and retracts those of the old version. An order
counts toward a group only while its line count in that group is above zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linewright.distributed.lookup import null_safe_join
from linewright.distributed.rows import union_all
from linewright.functions.numbers import exact_sum
from linewright.sources.keyed import KeyedTable
from linewright.sources.scratch import pin
from linewright.sources.warehouse import Release


class OrderLineCounts:
    """State table of line counts per order and report group."""

    def __init__(self, name: str, group_column: str) -> None:
        self._keys = ("order_id", group_column)
        self._table = KeyedTable(name, self._keys)

    def start(self, release: Release, lines: DataFrame) -> DataFrame:
        """Initialize the counts and return per-order deltas in the same format as `differences`."""
        order_totals = pin(self._per_order(lines.withColumn("sign", lit(1))))
        self._table.create(release, order_totals.select(*self._keys, "line_items"))
        return order_totals.withColumn("orders", lit(1))

    def differences(
        self, release: Release, old_lines: DataFrame, new_lines: DataFrame
    ) -> DataFrame:
        """Update the counts by retracting `old_lines` and adding `new_lines`.

        Returns the deltas in `orders`, `line_items`, `sales` and `profit` per order and group.
        """
        signed_lines = [
            old_lines.withColumn("sign", lit(-1)),
            new_lines.withColumn("sign", lit(1)),
        ]
        deltas = pin(self._per_order(union_all(signed_lines)))
        count_changed = col("line_items") != 0
        affected_state = self._table.excerpt(
            release, deltas.where(count_changed), self._keys
        )
        previous_counts = affected_state.matching.withColumnRenamed(
            "line_items", "before"
        )
        deltas = pin(null_safe_join(deltas, previous_counts, self._keys, "left"))

        old_count = coalesce("before", lit(0))
        new_count = old_count + col("line_items")
        upserts = deltas.where(count_changed & (new_count > 0))
        affected_state.replace(
            upserts.select(*self._keys, new_count.alias("line_items"))
        )
        order_delta = (new_count > 0).cast("int") - (old_count > 0).cast("int")
        return deltas.withColumn("orders", order_delta).drop("before")

    def _per_order(self, signed_lines: DataFrame) -> DataFrame:
        sign = col("sign")
        amounts = (
            exact_sum(sign * col(name)).alias(name) for name in ("sales", "profit")
        )
        return signed_lines.groupBy(*self._keys).agg(
            F.sum(sign).alias("line_items"), *amounts
        )
