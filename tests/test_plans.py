"""Tests for the physical plan properties that keep core jobs efficient on large tables."""

import re

import pytest
from pyspark.sql.functions import lit

from linewright.distributed import lookup, rows
from linewright.distributed.keys import find_candidate_duplicate_keys
from linewright.operators import checks, constraints, coverage, defects, reports
from linewright.operators.baskets import find_frequent_pairs
from linewright.operators.cleaning import clean_orders
from linewright.sources.tables import LEDGER, RAW_LINES


@pytest.fixture
def plan_of(capsys, monkeypatch, configure):
    """Disable small-input optimizations and return a function that captures physical plans."""
    monkeypatch.setattr(rows, "SMALL_INPUT_BYTES", 0)
    configure({"spark.sql.maxMetadataStringLength": "9999"})
    configure({"spark.sql.debug.maxToStringFields": "99"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_quality_checks_use_single_scan_with_column_pruning(spark, small_data, plan_of):
    plan = plan_of(checks.dq_summary(RAW_LINES.read(spark, small_data)))
    assert plan.count("FileScan") == 1 and "product_name" not in plan


def test_constraint_checks_and_coverage_each_use_single_scan(
    spark, small_data, plan_of
):
    lines_df = LEDGER.read(spark, small_data)
    assert plan_of(constraints.check_constraints(lines_df)).count("FileScan") == 1
    assert plan_of(coverage.measure_detection_coverage(lines_df)).count("FileScan") == 1


def test_cleaning_with_many_duplicate_keys_shuffles_once_after_partial_deduplication(
    spark, small_data, plan_of, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    plan = plan_of(clean_orders(RAW_LINES.read(spark, small_data)))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "GreaterThanOrEqual(row_id,0)" in before_shuffle
    assert plan.count("as decimal(6,4)") == 1


def test_report_with_few_duplicate_keys_prunes_unused_columns(
    spark, small_data, plan_of
):
    plan = plan_of(
        reports.sales_by_region(clean_orders(RAW_LINES.read(spark, small_data)))
    )
    unique_key_schema, duplicate_key_schema = re.findall(
        r"raw_order_lines.*ReadSchema: (.*)", plan
    )
    assert (
        "product_name" in duplicate_key_schema
        and "product_name" not in unique_key_schema
    )


def test_most_rows_skip_shuffle_when_duplicate_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(rows, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 8000)
    df = (
        spark.range(-9000, 11_000)
        .union(spark.range(-9000, 11_000, 20))
        .union(spark.range(1))
    )
    result = lookup.apply_to_matching_keys(
        df,
        find_candidate_duplicate_keys(df, "id"),
        work=lambda matched_df: matched_df.withColumn("shuffled", lit(True)),
        shortcut=lambda unmatched_df: unmatched_df.withColumn("shuffled", lit(False)),
    )
    assert (
        result.count() == df.count()
        and result.where("id % 20 = 0 AND NOT shuffled").isEmpty()
    )
    assert 2100 < result.where("shuffled").count() < 4000


def test_product_pairs_are_not_recomputed(spark, awkward_data, as_if_huge, plan_of):
    assert "tile_a" not in plan_of(
        find_frequent_pairs(LEDGER.read(spark, awkward_data))
    )


def test_defect_injection_avoids_shuffles_and_joins(spark, small_data, plan_of):
    plan = plan_of(
        defects.dirty_rows(defects.inject_exact(LEDGER.read(spark, small_data)))
    )
    assert "Exchange" not in plan and "Join" not in plan
