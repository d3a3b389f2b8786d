"""Apply a change feed of inserts and updates to the ledger.

Each feed row is a complete *version* of one line item. Versions are ordered by `changed_at`, then
`feed_id`, never by arrival, so results do not depend on how the feed is batched or ordered.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from linewright.distributed.lookup import apply_to_matching_keys
from linewright.distributed.ordered import Groups, apply_to_ordered_groups
from linewright.distributed.rows import (
    filter_without_pushdown,
    first_row_per_group,
    repartition_if_small,
    union_all,
)
from linewright.functions.logic import any_of, first_matching_name, sum_of
from linewright.functions.numbers import exact_sum, integer_sum
from linewright.operators import cleaning
from linewright.operators.checks import count_issues
from linewright.operators.constraints import LINE_CONSTRAINTS, count_blocking_violations
from linewright.schema import EXACT_TOTAL_TYPE, KEY, LINE_COLUMNS, VALUE_COLUMNS

VERSION_COLUMNS = ("changed_at", "feed_id")


@cache
def is_usable() -> Column:
    """Check whether a converted feed row passes cleaning and satisfies the ledger constraints."""
    return cleaning.is_survivor() & ~any_of(LINE_CONSTRAINTS.breaches().values())


@cache
def refusal_reason() -> Column:
    """Return a converted feed row's first cleaning error or constraint violation; null if valid."""
    return coalesce(
        cleaning.rejection_reason(), first_matching_name(LINE_CONSTRAINTS.breaches())
    )


def get_valid_versions(feed: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the valid feed rows, cleaned, with their version columns and any `extra_columns`."""
    converted = cleaning.convert_lines(repartition_if_small(feed))
    return filter_without_pushdown(converted, is_usable()).select(
        *LINE_COLUMNS, *VERSION_COLUMNS, *extra_columns
    )


def get_invalid_rows(feed: DataFrame) -> DataFrame:
    """Return the invalid feed rows with their raw values and rejection `reason`."""
    passthrough_columns = [name for name in feed.columns if name not in VALUE_COLUMNS]
    validated = cleaning.convert_lines(feed, keep_raw=True).select(
        *passthrough_columns, "raw.*", refusal_reason().alias("reason")
    )
    return filter_without_pushdown(validated, col("reason").isNotNull())


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each key. Rows with null version columns rank as oldest."""
    return first_row_per_group(
        versions, [KEY], [desc_nulls_last(name) for name in VERSION_COLUMNS]
    )


def init_ledger(lines: DataFrame) -> DataFrame:
    """Initialize a ledger from typed line items, using the schema that `merge_feed` maintains.

    Each row also stores its current version columns and, once updated, its original values in
    `opening`. The version columns prevent a late-arriving older version from overwriting a newer
    one, and `action` is always computed against the original values.
    """
    return lines.select(
        *LINE_COLUMNS,
        lit("unchanged").alias("action"),
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("long").alias("feed_id"),
        when(lit(False), struct(*VALUE_COLUMNS)).alias("opening"),
    )


def merge_feed(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid version of each line item into an initialized ledger."""
    latest = get_latest_versions(get_valid_versions(feed))
    return apply_to_matching_keys(
        ledger, _distinct_keys(feed), lambda matched: upsert_versions(matched, latest)
    )


def _distinct_keys(feed: DataFrame) -> DataFrame:
    return feed.select(KEY).distinct()


def upsert_versions(ledger: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert one version per key into an initialized ledger, replacing only older versions."""
    incoming = latest.select(
        KEY, struct(*VALUE_COLUMNS, *VERSION_COLUMNS).alias("offer")
    )
    incoming_version = struct(*(col(f"offer.{name}") for name in VERSION_COLUMNS))
    is_initial_row = col("action").isNotNull() & col("feed_id").isNull()
    is_newer = col("wins")
    initial_values = col("opening")
    values = struct(*VALUE_COLUMNS)
    merged_columns = {
        name: when(is_newer, col(f"offer.{name}")).otherwise(col(name))
        for name in (*VALUE_COLUMNS, *VERSION_COLUMNS)
    }
    action = (
        when(col("feed_id").isNull() | (initial_values == values), "unchanged")
        .when(initial_values.isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        ledger.join(incoming, KEY, "full")
        .withColumn("wins", incoming_version > struct(*VERSION_COLUMNS))
        .withColumn(
            "opening", when(is_newer & is_initial_row, values).otherwise(initial_values)
        )
        .withColumns(merged_columns)
        .withColumn("action", action)
        .select(*ledger.columns)
    )


def build_version_history(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each line item, dropping consecutive duplicate versions.

    An existing ledger row is the first version for its key, with a null (unbounded) `valid_from`.
    """
    values = struct(*VALUE_COLUMNS)

    def sequence_versions(versions: Groups) -> Groups:
        return (
            versions.with_previous("before", values)
            .where(~col("before").eqNullSafe(values), drop=["before"])
            .with_totals(versions=lit(1))
            .with_next("valid_to", col("changed_at"))
        )

    def build_matched_history(matched: DataFrame) -> DataFrame:
        versions = matched.unionByName(get_valid_versions(feed))
        return apply_to_ordered_groups(
            versions, [KEY], VERSION_COLUMNS, sequence_versions, sized_by=feed
        )

    def build_unmatched_history(unmatched: DataFrame) -> DataFrame:
        return unmatched.withColumns(
            {"running_versions": lit(1), "all_versions": lit(1), "valid_to": lit(None)}
        )

    initial_versions = init_ledger(lines).select(*LINE_COLUMNS, *VERSION_COLUMNS)
    return apply_to_matching_keys(
        initial_versions,
        _distinct_keys(feed),
        build_matched_history,
        build_unmatched_history,
    ).select(
        KEY,
        col("running_versions").cast("int").alias("version_no"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *VALUE_COLUMNS,
    )


def lines_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of a version history, for reproducing past reports."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    has_not_ended = col("is_current") | (col("valid_to") > as_of)
    return history.where(has_started & has_not_ended).select(*LINE_COLUMNS)


def validate_batches(feed: DataFrame, clean: DataFrame) -> DataFrame:
    """Return one validation result per batch. `clean` is the feed, cleaned per `batch_id`."""
    batch_key = ["batch_id"]

    def sum_counts(counts: DataFrame, name: str) -> DataFrame:
        return counts.select(
            *batch_key, sum_of(counts.drop(*batch_key).columns).alias(name)
        )

    metrics = union_all(
        [
            feed.groupBy(*batch_key).agg(count("*").alias("received_rows")),
            sum_counts(count_issues(feed, by=batch_key), "dq_found"),
            clean.groupBy(*batch_key).agg(
                count("*").alias("clean_rows"), F.sum("sales").alias("sales")
            ),
            sum_counts(count_blocking_violations(feed, clean, batch_key), "violations"),
        ]
    )
    is_accepted = integer_sum("violations") == 0
    published_sales = (
        when(is_accepted, exact_sum("sales")).otherwise(0).cast(EXACT_TOTAL_TYPE)
    )
    count_columns = ("received_rows", "dq_found", "clean_rows", "violations")
    return metrics.groupBy(*batch_key).agg(
        *(integer_sum(name).alias(name) for name in count_columns),
        is_accepted.alias("accepted"),
        published_sales.alias("published_sales"),
    )
