"""Jobs that incrementally update the stored ledger and its monthly trend from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import union_all
from linewright.functions.dates import month_label, month_start, utc_day
from linewright.functions.numbers import exact_sum, round_decimal, integer_sum
from linewright.operators import feed as versions
from linewright.operators.cleaning import clean_orders
from linewright.operators.closes import CLOSE_DATE_COLUMN, compute_daily_closes
from linewright.plans.differences import OrderLineCounts
from linewright.schema import KEY
from linewright.sources.keyed import KeyedTable
from linewright.sources.scratch import pin, scratch_scope
from linewright.sources.warehouse import Release, Warehouse

LEDGER = KeyedTable("ledger", (KEY,))
FEED_QUARANTINE = KeyedTable("feed_quarantine", ("feed_id",))
BATCH_VALIDATION_RESULTS = "batch_verdicts"
ACCEPTED_LINES = "accepted_lines"
REJECTED_BATCH_ROWS = "refused_batch_rows"
DAILY_CLOSES = "daily_closes"
MONTHLY_TREND = "ledger_monthly_trend"

# The trend maintains a separate ledger containing exactly the versions it has aggregated.
_TREND_LEDGER = KeyedTable("trend_ledger", (KEY,))
_TREND_ORDERS = OrderLineCounts("trend_orders", "month")


def open_ledger(lines: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the ledger from typed lines if it does not already exist."""
    if LEDGER.name not in warehouse.snapshot():
        with warehouse.release() as release:
            LEDGER.create(release, versions.init_ledger(lines))


def merge_feed(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert feed rows into the stored ledger and quarantine invalid rows in a single release.

    Rows may be split across merges, arrive out of order or be replayed. Only the ledger files
    covering their keys are read and rewritten. Returns the updated ledger.
    """
    with scratch_scope(warehouse.spark), warehouse.release() as release:
        invalid_rows = pin(versions.get_invalid_rows(feed))
        FEED_QUARANTINE.excerpt(release, invalid_rows, ["feed_id"]).replace(
            invalid_rows
        )
        _merge_into(release, LEDGER, feed)
    return release.read(LEDGER.name)


def validate_and_publish_batches(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the clean lines of valid batches and quarantine invalid batches in full.

    A rerun overwrites all three tables, so no batch is duplicated. Returns the validation results.
    """
    clean = pin(clean_orders(feed, within=["batch_id"]))
    with warehouse.release() as release:
        results = release.write(
            BATCH_VALIDATION_RESULTS, versions.validate_batches(feed, clean)
        )
        rejected_ids = results.where(~col("accepted")).select("batch_id")
        rejected_lookup = Lookup(rejected_ids, ["batch_id"], stored=True)
        release.write_all(
            {
                ACCEPTED_LINES: rejected_lookup.join(clean, "anti"),
                REJECTED_BATCH_ROWS: rejected_lookup.join(feed, "semi"),
            }
        )
    return results


def store_daily_closes(
    lines: DataFrame, feed: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append a daily close for each feed date that lacks one, and return all closes.

    `lines` is the opening ledger and `feed` is every row received since. Stored closes are
    immutable.
    """
    close_dates = feed.select(
        utc_day("received_at").alias(CLOSE_DATE_COLUMN)
    ).distinct()
    if DAILY_CLOSES in (snapshot := warehouse.snapshot()):
        close_dates = close_dates.join(
            snapshot.read(DAILY_CLOSES), CLOSE_DATE_COLUMN, "anti"
        )
        if close_dates.isEmpty():
            return snapshot.read(DAILY_CLOSES)
    with scratch_scope(warehouse.spark), warehouse.release() as release:
        release.append(
            DAILY_CLOSES,
            compute_daily_closes(lines, feed).join(
                close_dates, CLOSE_DATE_COLUMN, "semi"
            ),
        )
    return release.read(DAILY_CLOSES)


def refresh_trend(lines: DataFrame, feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the stored trend, updating only the months affected by the feed.

    The first call initializes the trend from `lines`, the opening ledger; later calls ignore it.
    `feed` may contain only new rows or include replayed ones. The cost depends only on the affected
    lines. Returns every month with its change relative to the opening trend.
    """
    if MONTHLY_TREND not in warehouse.snapshot():
        with scratch_scope(warehouse.spark), warehouse.release() as release:
            _TREND_LEDGER.create(release, versions.init_ledger(lines))
            opening = _TREND_ORDERS.start(release, _with_month(lines))
            baseline_columns = {
                f"opening_{name}": col(name) for name in ("line_items", "sales")
            }
            release.write(
                MONTHLY_TREND,
                _aggregate_by_month(
                    opening.withColumns({**baseline_columns, "changes": lit(0)})
                ),
            )

    with scratch_scope(warehouse.spark), warehouse.release() as release:
        before, after = map(_with_month, _merge_into(release, _TREND_LEDGER, feed))
        trend_and_deltas = [
            release.read(MONTHLY_TREND),
            _TREND_ORDERS.differences(release, before, after),
            _affected_months(before).withColumn("changes", lit(-1)),
            _affected_months(after).withColumn("changes", lit(1)),
        ]
        trend = release.write(
            MONTHLY_TREND, _aggregate_by_month(union_all(trend_and_deltas))
        )
    return trend.select(
        month_label("month").alias("month"),
        "orders",
        "line_items",
        round_decimal("sales").alias("total_sales"),
        round_decimal("profit").alias("total_profit"),
        (col("line_items") - col("opening_line_items")).alias("line_items_change"),
        round_decimal(col("sales") - col("opening_sales")).alias("sales_change"),
        (col("changes") > 0).alias("touched"),
    )


def _merge_into(
    release: Release, ledger: KeyedTable, feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the feed and return the ledger rows matching its keys, before and after the merge."""
    latest = pin(versions.get_latest_versions(versions.get_valid_versions(feed)))
    excerpt = ledger.excerpt(release, latest, [KEY])
    after = pin(versions.upsert_versions(excerpt.matching, latest))
    excerpt.replace(after)
    return excerpt.matching, after


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", month_start("order_date"))


def _affected_months(lines: DataFrame) -> DataFrame:
    """Return the current and original month of each line that differs from the opening ledger."""
    months = explode(array("month", month_start("opening.order_date"))).alias("month")
    return lines.where(col("action") != "unchanged").select(months).dropna()


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    count_columns = ("orders", "line_items", "opening_line_items", "changes")
    amount_columns = ("sales", "profit", "opening_sales")
    return (
        df.groupBy("month")
        .agg(
            *(integer_sum(name).alias(name) for name in count_columns),
            *(exact_sum(name).alias(name) for name in amount_columns),
        )
        .where(col("line_items") + col("opening_line_items") > 0)
    )
