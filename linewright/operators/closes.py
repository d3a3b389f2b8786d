"""Point-in-time ledger metrics as of the end of each day on which feed rows arrived.

Daily snapshots are never materialized. Each line's version history is converted to signed deltas,
and running sums over the days produce every close at once. Every window partition has at most one
row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import first_row_per_group, union_all
from linewright.functions.dates import utc_day
from linewright.functions.logic import null_as_false, explode_named_rows
from linewright.functions.numbers import (
    exact_sum,
    percent,
    ratio,
    round_decimal,
    integer_sum,
)
from linewright.operators import measures
from linewright.operators.feed import VERSION_COLUMNS, get_valid_versions
from linewright.schema import KEY, LINE_COLUMNS, VALUE_COLUMNS
from linewright.sources.scratch import pin

CLOSE_DATE_COLUMN = "close_date"

_DISTINCT_COUNT_COLUMNS = {
    "total_orders": "order_id",
    "unique_customers": "customer_id",
}
_RUNNING_COUNTS = ("line_items", "units", "days_to_ship", *_DISTINCT_COUNT_COLUMNS)
_DAILY_COUNTS = ("received_rows", "usable_rows", "inserted_lines", "updated_lines")
_AMOUNT_COLUMNS = ("sales", "profit")


def compute_daily_closes(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Return feed row counts, insert and update counts, and closing KPIs per UTC arrival date.

    `lines` is the opening ledger. A correction takes effect on its arrival date, and a
    late-arriving older version does not change the ledger.
    """
    arrival_date = utc_day("received_at").alias(CLOSE_DATE_COLUMN)
    valid_versions = pin(get_valid_versions(feed, arrival_date))
    changes = pin(_daily_line_changes(lines, valid_versions))
    signed_changes = changes.select(
        CLOSE_DATE_COLUMN,
        explode_named_rows(["sign", "line"], {1: ["new"], -1: ["old"]}),
    )
    # Opening lines have a null close date, so they sort before every other entry.
    entries = union_all(
        [
            signed_changes.dropna().select(CLOSE_DATE_COLUMN, "sign", "line.*"),
            lines.withColumn("sign", lit(1)),
        ]
    )
    daily_aggregates = [
        feed.groupBy(arrival_date).agg(count("*").alias("received_rows")),
        valid_versions.groupBy(CLOSE_DATE_COLUMN).agg(count("*").alias("usable_rows")),
        changes.groupBy(CLOSE_DATE_COLUMN).agg(
            count_if(isnull("old")).alias("inserted_lines"),
            count("old").alias("updated_lines"),
        ),
        _daily_deltas(entries),
        _distinct_count_deltas(entries),
    ]
    running_window = Window.orderBy(asc_nulls_first(CLOSE_DATE_COLUMN))
    daily_totals = (
        union_all(daily_aggregates)
        .groupBy(CLOSE_DATE_COLUMN)
        .agg(
            *(
                integer_sum(name).alias(name)
                for name in (*_DAILY_COUNTS, *_RUNNING_COUNTS)
            ),
            *(exact_sum(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in (*_RUNNING_COUNTS, *_AMOUNT_COLUMNS)
            }
        )
    )
    sales = col("sales")
    line_items = col("line_items")
    return daily_totals.where(col(CLOSE_DATE_COLUMN).isNotNull()).select(
        CLOSE_DATE_COLUMN,
        "received_rows",
        (col("received_rows") - col("usable_rows")).alias("unusable_rows"),
        "inserted_lines",
        "updated_lines",
        "line_items",
        *_DISTINCT_COUNT_COLUMNS,
        *(
            when(line_items > 0, round_decimal(name)).alias(f"total_{name}")
            for name in _AMOUNT_COLUMNS
        ),
        percent(col("profit"), sales).alias("profit_margin_pct"),
        ratio(sales, col("total_orders")).alias("average_order_value"),
        when(line_items > 0, col("units")).alias("total_units_sold"),
        ratio(col("days_to_ship"), line_items, 1).alias("avg_fulfillment_days"),
    )


def _daily_line_changes(lines: DataFrame, valid_versions: DataFrame) -> DataFrame:
    """Return each line's net change per day as `new` and `old` values (`old` is null for inserts)."""
    daily_latest = first_row_per_group(
        valid_versions,
        [KEY, CLOSE_DATE_COLUMN],
        [desc(name) for name in VERSION_COLUMNS],
    )
    opening_lines = Lookup(valid_versions.select(KEY).distinct(), [KEY]).join(
        lines.select(*LINE_COLUMNS), "semi"
    )
    arrival_window = Window.partitionBy(KEY).orderBy(asc_nulls_first(CLOSE_DATE_COLUMN))
    version = struct(*VERSION_COLUMNS)
    values = struct(*VALUE_COLUMNS)
    return (
        union_all([daily_latest, opening_lines])
        .withColumn("wins", version == F.max(version).over(arrival_window))
        .where("wins")
        .select(
            CLOSE_DATE_COLUMN,
            values.alias("new"),
            lag(values).over(arrival_window).alias("old"),
        )
        .where(
            col(CLOSE_DATE_COLUMN).isNotNull()
            & ~null_as_false(col("new") == col("old"))
        )
    )


def _daily_deltas(entries: DataFrame) -> DataFrame:
    sign = col("sign")
    return entries.groupBy(CLOSE_DATE_COLUMN).agg(
        F.sum(sign).alias("line_items"),
        F.sum(sign * col("quantity")).alias("units"),
        F.sum(sign * measures.days_to_ship()).alias("days_to_ship"),
        *(exact_sum(sign * col(name)).alias(name) for name in _AMOUNT_COLUMNS),
    )


def _distinct_count_deltas(entries: DataFrame) -> DataFrame:
    """Return the daily net change in distinct order and customer counts.

    An ID contributes +1 when it gains its first line and -1 when it loses its last.
    """
    ids = explode_named_rows(
        ["measure", "id"],
        {name: [column] for name, column in _DISTINCT_COUNT_COLUMNS.items()},
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("measure", "id").orderBy(asc_nulls_first(CLOSE_DATE_COLUMN))
    )
    return (
        entries.select(CLOSE_DATE_COLUMN, "sign", ids)
        .groupBy("measure", "id", CLOSE_DATE_COLUMN)
        .agg(F.sum("sign").alias("lines"))
        .withColumn(
            "step",
            (running_count > 0).cast("int")
            - (running_count > col("lines")).cast("int"),
        )
        .groupBy(CLOSE_DATE_COLUMN)
        .pivot("measure", list(_DISTINCT_COUNT_COLUMNS))
        .agg(F.sum("step"))
    )
