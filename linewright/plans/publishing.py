"""Validate and publish the clean table, and build its downstream reports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from linewright.distributed.concurrent import run_concurrently
from linewright.distributed.rows import union_all
from linewright.operators.cleaning import clean_orders
from linewright.operators.constraints import (
    unpivot_violation_counts,
    count_blocking_violations,
)
from linewright.operators.reconciliation import business_summary
from linewright.operators.reports import (
    LINE_REPORTS,
    get_top_product_lines,
    top_products,
)
from linewright.plans import outputs
from linewright.schema import EXACT_TOTAL_TYPE
from linewright.sources.warehouse import Release, Snapshot, Warehouse


def store_clean_orders(release: Release, raw: DataFrame) -> bool:
    """Write and audit the clean table, publishing it only if there are no blocking violations.

    The audit is always stored. On failure, any previous version of the clean table is also
    unpublished so that stale data is not mistaken for current. Returns whether the audit passed.
    """
    clean = release.write(outputs.CLEAN, clean_orders(raw))
    audit = release.write(
        outputs.VIOLATIONS,
        unpivot_violation_counts(count_blocking_violations(raw, clean)),
    )
    passed = audit.where(col("violations") > 0).isEmpty()
    if not passed:
        release.withdraw(outputs.CLEAN)
    return passed


def publish_extracts(
    warehouse: Warehouse, extracts: Mapping[str, DataFrame]
) -> DataFrame:
    """Clean, validate and publish each extract to a separate warehouse under the given one.

    Returns each extract's audit results, publication status and published row count.
    """

    def publish(source: str) -> DataFrame:
        with Warehouse(
            warehouse.spark, (warehouse.root / source).path
        ).release() as release:
            passed = store_clean_orders(release, extracts[source])
        row_count = release.read(outputs.CLEAN).count() if passed else None
        return release.read(outputs.VIOLATIONS).select(
            lit(source).alias("source"),
            "*",
            lit(passed).alias("published"),
            lit(row_count).cast("long").alias("published_rows"),
        )

    return union_all(
        run_concurrently(warehouse.spark, [partial(publish, name) for name in extracts])
    )


def store_reports(release: Release, raw: DataFrame, clean: DataFrame) -> None:
    """Write the seven business reports from a stored clean table."""
    reports = {
        name: build(get_top_product_lines(clean) if build is top_products else clean)
        for name, build in LINE_REPORTS.items()
    }
    release.write_all({**reports, outputs.RECONCILIATION: business_summary(raw, clean)})


def store_without_validation(
    release: Release,
    raw: DataFrame,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the clean table without checking constraints, then write the reports.

    Any `extra_tables` are written concurrently with the clean table.
    """
    clean, *_ = release.write_all(
        {outputs.CLEAN: clean_orders(raw), **(extra_tables or {})}
    )
    store_reports(release, raw, clean)


def describe_reports(snapshot: Snapshot) -> DataFrame:
    """Return the row count, total sales and total profit of each stored report."""

    def summarize_report(report: str) -> DataFrame:
        def get_metric(name: str) -> Column:
            if report == outputs.RECONCILIATION:
                return when(col("metric_name") == name, col("clean_value"))
            return col(name)

        return snapshot.read(report).agg(
            lit(report).alias("report_name"),
            count("*").alias("row_count"),
            F.sum(get_metric("total_sales")).cast(EXACT_TOTAL_TYPE).alias("sales_sum"),
            F.sum(get_metric("total_profit"))
            .cast(EXACT_TOTAL_TYPE)
            .alias("profit_sum"),
        )

    return union_all(map(summarize_report, outputs.REPORTS))
