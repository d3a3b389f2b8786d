"""Tests for how data quality checks and cleaning handle individual edge-case values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, regexp_replace

from linewright.operators import audits, checks, cleaning, constraints
from linewright.operators.feed import refusal_reason
from linewright.sources.tables import RAW_LINES
from tests.support import assert_same_rows, collect_dicts, keyed, make_raw_df, raw_line

DROPPED = "the row is dropped"
BLOCKS_PUBLISH = "the extract can't be published"

# Synthetic, deliberately corrupted values: (column, raw value, triggered check, expected outcome).
CASES = [
    ("sales", "-100.5", "negative_sales", Decimal("100.5")),
    ("sales", "$1,349.85", "currency_formatted_sales", Decimal("1349.85")),
    ("sales", "-$5", "negative_sales", Decimal(5)),
    ("sales", "$-5", "currency_formatted_sales", Decimal(5)),
    ("sales", "--5", "negative_sales", DROPPED),
    ("sales", "1,200", None, Decimal(1200)),
    ("sales", "5.", None, Decimal(5)),
    ("sales", "1.23445", None, Decimal("1.2345")),
    ("sales", " 7.5 ", None, Decimal("7.5")),
    *(
        ("sales", invalid, None, DROPPED)
        for invalid in (".5", "1e3", "+5", "(5)", "$", "5\n", "５", None)
    ),
    ("sales", "12345678901", None, BLOCKS_PUBLISH),
    ("quantity", "-3", None, 3),
    ("quantity", "3.0", None, DROPPED),
    ("quantity", "0", None, BLOCKS_PUBLISH),
    ("quantity", "-2147483648", None, BLOCKS_PUBLISH),
    ("discount", "-0.2", None, Decimal("0.2")),
    ("discount", "1.5", None, BLOCKS_PUBLISH),
    ("discount", "100", None, BLOCKS_PUBLISH),
    ("profit", "-$1,000.50", None, Decimal("-1000.5")),
    ("profit", "-0.00005", None, Decimal("-0.0001")),
    ("order_date", " 03/04/2023", "mixed_date_formats", date(2023, 3, 4)),
    ("ship_date", "2023/03/08", "mixed_date_formats", date(2023, 3, 8)),
    *(
        ("order_date", invalid, None, DROPPED)
        for invalid in ("2023/03/04", "2023-3-4", None)
    ),
    ("ship_date", "03/08/2023", None, DROPPED),
    ("order_date", "2023-02-30", None, BLOCKS_PUBLISH),
    ("ship_date", "2023-03-03", None, DROPPED),
    ("ship_date", "2023-03-04", None, date(2023, 3, 4)),
    ("ship_mode", "  express air  ", "whitespace_case_labels", "Express Air"),
    ("ship_mode", "same-day", "whitespace_case_labels", "Same-Day"),
    ("region", "WEST", None, "West"),
    ("region", "", "whitespace_case_labels", ""),
    ("region", "ÎLE  VERRANE\xa0sud", None, "Île  Verrane\xa0Sud"),
    ("segment", " o'neil x_y 2ND ", None, "O'Neil X_Y 2nd"),
    ("order_id", " so-2023-100001 ", None, "SO-2023-100001"),
    ("order_id", "SO2023", "malformed_order_id", "SO2023"),
    ("order_id", "SO-2023-1\n", "malformed_order_id", "SO-2023-1\n"),
    ("order_id", None, None, BLOCKS_PUBLISH),
    ("customer_id", "  ", "malformed_customer_id", ""),
    ("product_id", "X-1", "malformed_product_id", "X-1"),
    ("product_id", "a\nb-cd-1", None, "A\nB-CD-1"),
    ("customer_name", "N/A", "null_customer_name", "N/A"),
    ("customer_name", None, "null_customer_name", None),
    ("postal_code", "none", "null_postal_code", "none"),
    ("postal_code", "1234.0.0", None, "1234.0"),
    ("postal_code", "01234", None, "01234"),
    ("state_province", "NULL", None, "NULL"),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    lines = [raw_line(key, **{case[0]: case[1]}) for key, case in enumerate(CASES)]
    raw_df = make_raw_df(spark, *lines).withColumn("extract", col("row_id"))
    clean_df = cleaning.clean_orders(raw_df, within=["extract"])
    return (
        keyed(checks.flag_defective_rows(raw_df), "row_id", "defect_types"),
        keyed(clean_df, "row_id"),
        keyed(
            constraints.count_blocking_violations(raw_df, clean_df, ["extract"]),
            "extract",
        ),
    )


@pytest.mark.parametrize(
    "key", range(len(CASES)), ids=[f"{c[0]}={c[1]!r}" for c in CASES]
)
def test_checks_and_cleans_edge_case_value(outcomes, key):
    flags, clean_rows, violations = outcomes
    column, _, check, expected = CASES[key]
    assert flags.get(key) == ([check] if check else None)
    assert any(n for name, n in violations[key].items() if name != "extract") == (
        expected is BLOCKS_PUBLISH
    )
    if expected is not BLOCKS_PUBLISH:
        assert (clean_rows[key][column] if key in clean_rows else DROPPED) == expected


def test_deduplication_keeps_smallest_valid_row_regardless_of_input_order(spark):
    duplicates = [
        raw_line(1, city="Aa", sales="x"),
        raw_line(1, city="Ab", ship_date="2000-01-01"),
        raw_line(1, city=None),
        raw_line(1, city="a"),
        raw_line(1, city=" Z", profit="10"),
        raw_line(1, city="Z", profit="9"),
    ]
    for rows in (duplicates, duplicates[::-1]):
        (clean_row,) = collect_dicts(cleaning.clean_orders(make_raw_df(spark, *rows)))
        assert (clean_row["city"], clean_row["profit"]) == ("Z", 9)


def test_chained_transforms_match_clean_orders(spark, awkward_data):
    raw_df = RAW_LINES.read(spark, awkward_data)
    chained_df = (
        raw_df.transform(cleaning.filter_parseable)
        .transform(cleaning.normalize_ids)
        .transform(cleaning.normalize_labels)
        .transform(cleaning.trim_text)
        .transform(cleaning.normalize_postal_code)
        .transform(cleaning.parse_dates)
        .transform(cleaning.parse_numbers)
        .transform(cleaning.repair_signs)
        .transform(cleaning.filter_valid_dates)
        .transform(cleaning.dedupe_by_key)
    )
    assert_same_rows(chained_df, cleaning.clean_orders(raw_df))


def test_cleaning_is_idempotent_except_for_postal_code_suffix(spark, medium_data):
    clean_df = cleaning.clean_orders(RAW_LINES.read(spark, medium_data))
    expected = clean_df.withColumn(
        "postal_code", regexp_replace("postal_code", r"\.0\z", "")
    )
    assert_same_rows(cleaning.clean_orders(cleaning.to_raw_schema(clean_df)), expected)


def test_quarantine_matches_rows_dropped_by_cleaning(spark, awkward_data):
    raw_df = RAW_LINES.read(spark, awkward_data)
    rejected_df = audits.rejected_rows(raw_df).drop("reason")
    assert rejected_df.exceptAll(raw_df).isEmpty()
    assert_same_rows(
        cleaning.convert_lines(raw_df.exceptAll(rejected_df)),
        cleaning.clean_orders(raw_df),
    )


def test_dq_summary_accepts_custom_checks(spark):
    raw_df = make_raw_df(spark, raw_line(1, quantity="-2"), raw_line(1), raw_line(None))
    custom_checks = {
        "negative_quantity": checks.RowCheck({"quantity": checks.is_negative_amount})
    }
    counts = keyed(
        checks.dq_summary(raw_df, custom_checks), "defect_type", "issue_count"
    )
    assert counts == {"negative_quantity": 1, "duplicate_rows": 2}


def test_enforce_constraints_reports_all_violations(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", -1), (None, None)], "code string, size int"
    )
    rules = constraints.Constraints(
        "code", ["size"], {"positive": "size > 0", "small": "size < 9"}
    )
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.enforce_constraints(df, rules)
    assert exc_info.value.violations == {
        "primary_key": 2,
        "not_null_size": 1,
        "positive": 1,
    }


def test_rejected_feed_row_reports_first_failure_reason(spark):
    rows = [
        raw_line(1),
        raw_line(2, sales="x", quantity="0"),
        raw_line(3, quantity="0"),
    ]
    validated_df = cleaning.convert_lines(make_raw_df(spark, *rows)).withColumn(
        "why", refusal_reason()
    )
    assert keyed(validated_df, "row_id", "why") == {
        1: None,
        2: "bad_sales",
        3: "chk_quantity_positive",
    }
