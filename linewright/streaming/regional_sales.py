"""Incremental maintenance of the regional sales report as order lines are inserted and updated.

The report is updated with deltas against the stored line versions that it aggregates. Each
micro-batch reads and rewrites only the files covering its line and order keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linewright.distributed.rows import union_all
from linewright.functions.numbers import exact_sum, percent, round_decimal
from linewright.operators.feed import (
    VERSION_COLUMNS,
    get_latest_versions,
    init_ledger,
    get_valid_versions,
)
from linewright.plans.differences import OrderLineCounts
from linewright.schema import KEY
from linewright.sources.keyed import KeyedTable
from linewright.sources.scratch import pin, scratch_scope
from linewright.sources.warehouse import Release, Snapshot, Warehouse
from linewright.streaming.runner import StreamJob

REPORT_TABLE = "live_sales_by_region"

_VERSIONS_TABLE = KeyedTable("counted_versions", (KEY,))
_ORDER_COUNTS = OrderLineCounts("region_orders", "region")
_VERSION_COLUMNS = (KEY, *VERSION_COLUMNS, "region", "order_id", "sales", "profit")


def initialize_report(lines: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the report from the ledger's lines, unless it already exists in the warehouse."""
    if REPORT_TABLE in warehouse.snapshot():
        return
    with scratch_scope(warehouse.spark), warehouse.release() as release:
        _VERSIONS_TABLE.create(release, init_ledger(lines).select(*_VERSION_COLUMNS))
        release.write(
            REPORT_TABLE, _aggregate_by_region(_ORDER_COUNTS.start(release, lines))
        )


def regional_sales(feed: DataFrame) -> StreamJob:
    """Apply each micro-batch of the feed to a report created by `initialize_report`."""
    return StreamJob("regional_sales", feed, _apply_batch)


def read_current_report(snapshot: Snapshot) -> DataFrame:
    """Read the report, dropping the unrounded sums that are stored for incremental updates."""
    return snapshot.read(REPORT_TABLE).drop("sales", "profit")


def _apply_batch(release: Release, rows: DataFrame) -> None:
    incoming_versions = pin(
        get_latest_versions(get_valid_versions(rows).select(*_VERSION_COLUMNS))
    )
    versions_slice = _VERSIONS_TABLE.excerpt(release, incoming_versions, [KEY])
    latest_versions = pin(
        get_latest_versions(versions_slice.matching.unionByName(incoming_versions))
    )
    versions_slice.replace(latest_versions)
    deltas = _ORDER_COUNTS.differences(
        release, versions_slice.matching, latest_versions
    )
    release.write(
        REPORT_TABLE,
        _aggregate_by_region(union_all([release.read(REPORT_TABLE), deltas])),
    )


def _aggregate_by_region(partial_aggregates: DataFrame) -> DataFrame:
    return (
        partial_aggregates.groupBy("region")
        .agg(
            *(F.sum(name).alias(name) for name in ("orders", "line_items")),
            *(exact_sum(name).alias(name) for name in ("sales", "profit")),
        )
        .where(col("line_items") > 0)
        .withColumns(
            {
                "total_sales": round_decimal("sales"),
                "total_profit": round_decimal("profit"),
                "profit_margin_pct": percent(col("profit"), col("sales")),
            }
        )
    )
