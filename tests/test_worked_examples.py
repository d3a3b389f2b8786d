"""Small hand-calculated test cases covering ties, null groups and each rule's boundary values."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from linewright.queries.catalog import all_queries
from linewright.sources.tables import LEDGER, RAW_LINES, RULES
from tests.support import append_rows, raw_line, typed_line

MARCH_4 = date(2023, 3, 4)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows and return a set of tuples, converting decimals to floats."""

    def normalize_value(value):
        if isinstance(value, list):
            return tuple(value)
        return float(value) if isinstance(value, Decimal) else value

    def run_query(name, raw=(), ledger=(), rules=()):
        ledger_with_ids = [
            line | {"row_id": row_id} for row_id, line in enumerate(ledger, 1)
        ]
        for table, rows in (
            (RAW_LINES, raw),
            (LEDGER, ledger_with_ids),
            (RULES, rules),
        ):
            append_rows(table, tmp_path, rows)
        rows = all_queries()[name](spark, str(tmp_path)).collect()
        assert len(
            unique_rows := {tuple(map(normalize_value, row)) for row in rows}
        ) == len(rows)
        return unique_rows

    return run_query


def test_sales_by_region_separates_null_from_empty_and_rounds_half_away_from_zero(run):
    raw = [
        raw_line(1, region=" west", sales="1.0025", profit="-0.005"),
        raw_line(2, region="WEST", sales="-1.0025", profit="0"),
        raw_line(3, region="", sales="0", profit="1"),
        raw_line(4, region=None, sales="8", profit="0.0004", order_id=None),
    ]
    assert run("sales_by_region", raw * 2) == {
        ("West", 1, 2, 2.01, -0.01, -0.25),
        ("", 1, 1, 0, 1, None),
        (None, 0, 1, 8, 0, 0.01),
    }


def test_only_sub_categories_are_case_sensitive_and_average_discount_is_unweighted(run):
    raw = [
        raw_line(1, category="pets", sub_category="Bowls", sales="999", discount="0"),
        raw_line(2, category="PETS", sub_category="Bowls", sales="1", discount="0.101"),
        raw_line(3, category="Pets", sub_category="bowls", sales="81"),
        raw_line(4, category=None, sub_category=None, sales="0"),
    ]
    assert run("profitability_by_category", raw) == {
        ("Pets", "Bowls", 1, 2, 1000, 40.5, 4.05, 5.1),
        ("Pets", "bowls", 1, 1, 81, 20.25, 25, 10),
        (None, None, 1, 1, 0, 20.25, None, 10),
    }


def test_cleaning_fixes_negative_sales_and_duplicates_but_not_null_placeholders(run):
    missing_name_row = raw_line(1, customer_name="N/A")
    actual = run("dq_before_after", [missing_name_row] * 3 + [raw_line(2, sales="-5")])
    assert len(actual) == 10 and {row for row in actual if row[1:] != (0, 0, None)} == {
        ("negative_sales", 1, 0, 100),
        ("null_customer_name", 3, 1, 66.67),
        ("duplicate_rows", 2, 0, 100),
    }


def test_rules_have_inclusive_bounds_and_tolerances(run):
    values = [("1", " ab-1 "), ("5", "none"), ("5.01", None), ("x", "ÉB-1")]
    raw = [raw_line(quantity=quantity, city=city) for quantity, city in values]
    rule_specs = [
        ("quantity", "range", None, 1, 5, 500),
        ("city", "required", None, None, None, 499),
        ("city", "shape", ["AA-9"], None, None, None),
        ("city", "allowed", None, None, None, 0),
        ("city", "length", None, 4, 4, 0),
        ("City", "required", None, None, None, 0),
    ]
    rules = [
        dict(zip(RULES.schema.names, (n, *rule))) for n, rule in enumerate(rule_specs)
    ]
    assert {
        (row[0], *row[3:]) for row in run("rule_table_checks", raw, rules=rules)
    } == {
        (0, 4, 2, "pass"),
        (1, 4, 2, "fail"),
        (2, 4, 2, "pass"),
        (3, 4, 3, "fail"),
        (4, 4, 0, "pass"),
        (5, None, None, "invalid"),
    }


def test_column_profile_breaks_ties_by_code_point(run):
    cities = ["b", "b", "Z", "Z", " NA ", "", None]
    raw = [
        raw_line(row_id, city=city, region=None)
        for row_id, city in enumerate(cities, 8)
    ]
    assert run("column_profile", raw) > {
        ("city", 7, 1, 2, 1, 4, 0, 4, "Z", 2),
        ("region", 7, 7, 0, 0, 0, None, None, None, None),
        ("row_id", 7, 0, 0, 0, 7, 1, 2, "10", 1),
    }


def test_value_shapes_preserve_case_whitespace_and_non_ascii_characters(run):
    raw = [
        raw_line(postal_code=code)
        for code in ["Q1b", "A7z", "A7z", " é5", "", "", None]
    ]
    assert {
        row[1:] for row in run("value_shape_profile", raw) if row[0] == "postal_code"
    } == {
        ("A9a", 3, 50, "A7z"),
        (" é9", 1, 16.67, " é5"),
        ("", 2, 33.33, ""),
    }


def test_frequent_keys_must_exceed_half_percent_of_rows(run):
    codes = ["a", " A "] * 3 + ["b"] * 3 + [None] * 91 + list(map(str, range(900)))
    null_ids = dict.fromkeys(("order_id", "customer_id", "product_id"))
    raw = [raw_line(postal_code=code, **null_ids) for code in codes]
    assert run("approx_frequent_keys", raw) == {("postal_code", "A", 6)}


def test_dependency_violations_ignore_missing_values(run):
    ledger = [
        typed_line(region=region) for region in ["West", "East", "west", "n/a", None]
    ]
    assert run("dependency_violations", ledger=ledger) == {
        ("state_province", "region", "Eastmark", 3, 3, "East", 2)
    }


def test_drift_is_smoothed_and_counts_null_as_a_value(run):
    actual = run("distribution_drift", [raw_line(region=None)], [typed_line()] * 2)
    drift_by_column = {row[0]: row[1:] for row in actual}
    expected_psi = (1 / 3 - 3 / 4) * math.log(4 / 9) + (2 / 3 - 1 / 4) * math.log(8 / 3)
    assert drift_by_column.pop("region") == (pytest.approx(expected_psi), 1, 1, True)
    assert list(drift_by_column.values()) == [(0, 0, 0, False)] * 7


def test_repair_audit_reports_only_changed_values(run):
    repaired = raw_line(
        1, quantity="03", discount="0.", sales="$5", profit="0.00005", city=None
    )
    rejected = raw_line(2, sales="x", region="west")
    non_iso_date_row = raw_line(3, order_date="03/04/2023")
    assert run("repair_audit", [repaired, repaired, rejected, non_iso_date_row]) == {
        (1, "sales", "$5", "5.0000", 2),
        (1, "profit", "0.00005", "0.0001", 2),
        (3, "order_date", "03/04/2023", "2023-03-04", 1),
    }


def test_duplicate_key_conflicts_distinguish_raw_and_clean_versions(run):
    raw = [raw_line(-1), raw_line(None)] * 2 + [raw_line(1), raw_line(1, region="west")]
    raw += [raw_line(2, city=None, sales="1"), raw_line(2, city=""), raw_line(3)]
    assert run("duplicate_key_conflicts", raw) == {
        (-1, 2, 1, (), 0),
        (1, 2, 2, ("region",), 1),
        (2, 2, 2, ("city", "sales"), 2),
    }


def test_detects_gaps_between_clean_row_ids(run):
    clean = [raw_line(row_id) for row_id in (62, 63, 65, 5_000_000_000)]
    rejected = [raw_line(row_id, sales="x") for row_id in (1, 63, 64, 100, 100)]
    assert run("row_id_gaps", clean + rejected) == {
        (64, 64, 1, 0),
        (66, 4_999_999_999, 1, 4_999_999_933),
    }


def test_reconciliation_keeps_signs_and_duplicates_but_skips_padded_amounts(run):
    raw = [raw_line(1, sales="-10")] * 2 + [raw_line(2, sales=" 20", region="west")]
    raw.append(raw_line(3, sales="$7", order_date="soon"))
    assert run("reconciliation_by_month_region", raw) == {
        ("2023-03", "West", 3, 2, -20, 30, -50, -166.67),
        (None, "West", 1, 0, 7, 0, 7, None),
    }


def test_typo_correction_requires_candidate_twenty_times_as_frequent(run):
    cities = (
        ["Bath"] * 20
        + ["Bash"] * 20
        + ["Baht", "BATH", "Bah", "Bat", "Bat", "Boot", "n/a"]
    )
    raw = [raw_line(row_id, city=city) for row_id, city in enumerate(cities)]
    assert run("correct_label_typos", raw) == {
        ("city", "Baht", "Bath", 1, 1, 20),
        ("city", "BATH", "Bath", 0, 1, 20),
        ("city", "Bah", "Bash", 1, 1, 20),
    }


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_five(run):
    prices = ["1.99", "2", "10", "20", "50.004", "50.005"]
    ledger = [typed_line(sales=price, quantity=2, discount="0.5") for price in prices]
    actual = run("unit_price_outliers", ledger=[*ledger, typed_line(discount=1)])
    assert {(row[0], *row[2:]) for row in actual} == {
        (1, 1.99, 10, 6, "low"),
        (6, 50.01, 10, 6, "high"),
    }


def test_order_header_uses_customer_from_first_line(run):
    ledger = [
        typed_line(order_id="A", customer_id="Z", product_id=None),
        typed_line(
            order_id="A",
            customer_id="B",
            order_date=date(2023, 3, 1),
            ship_date=MARCH_4,
        ),
        typed_line(order_id="a", customer_id="B"),
    ]
    assert run("order_headers", ledger=ledger) == {
        ("A", "Z", date(2023, 3, 1), date(2023, 3, 8), 7, 2, 1, 6, 201, 40.5, False),
        ("a", "B", MARCH_4, date(2023, 3, 8), 4, 1, 1, 3, 100.5, 20.25, True),
    }


def test_customer_master_uses_latest_non_missing_value_per_field(run):
    first_order_date = date(2022, 1, 1)
    ledger = [
        typed_line(customer_name="Old", segment="Trade", postal_code=None),
        typed_line(customer_name=" New", segment="N/A", postal_code=""),
        typed_line(
            customer_name="Oldest",
            postal_code="none",
            order_date=first_order_date,
            order_id="B",
        ),
    ]
    assert run("customer_master", ledger=ledger) == {
        (
            "AB-10001",
            " New",
            "Trade",
            None,
            first_order_date,
            MARCH_4,
            2,
            3,
            301.5,
            60.75,
        )
    }


def test_sales_cube_distinguishes_null_region_from_grand_total(run):
    actual = run(
        "sales_cube", ledger=[typed_line(sales=81), typed_line(region=None, sales=0)]
    )
    assert len(actual) == 24 and {row for row in actual if row[0] in (11, 15)} == {
        (11, None, "West", None, None, 1, 1, 81, 20.25, 25),
        (11, None, None, None, None, 1, 1, 0, 20.25, None),
        (15, None, None, None, None, 1, 2, 81, 40.5, 50),
    }


def test_top_products_per_region_ranks_by_rounded_sales_then_name(run):
    sales = {
        None: "5.004",
        "a": "5.004",
        **dict.fromkeys("BCDEFGHI", "4.995"),
        "z": "5.005",
    }
    ledger = [
        typed_line(product_name=name, sales=amount) for name, amount in sales.items()
    ]
    actual = run("top_products_per_region", ledger=ledger)
    assert {row[2:4] for row in actual} == set(enumerate("zBCDEFGHIa", 1))


def test_abc_classes_have_inclusive_upper_bounds_at_80_and_95_percent(run):
    sales = {"p": 70, None: 10, "q": 10, "r": 5, "s": 5}
    ledger = [
        typed_line(product_name=name, sales=amount) for name, amount in sales.items()
    ]
    assert {
        (row[0], *row[3:]) for row in run("product_abc_classes", ledger=ledger)
    } == {
        ("p", 1, 70, "A"),
        ("q", 2, 80, "A"),
        (None, 3, 90, "B"),
        ("r", 4, 95, "B"),
        ("s", 5, 100, "C"),
    }


def test_discount_break_even_does_not_treat_zero_profit_as_loss(run):
    pairs = [("0.1", -5), ("0.1", 5), ("0.2", "-0.0001"), ("0.3", 9)]
    ledger = [
        typed_line(discount=discount, profit=profit) for discount, profit in pairs
    ]
    assert run("discount_break_even", ledger=[*ledger, typed_line(region=None)]) == {
        ("West", "Hand Tools", 4, 2, 0.2, 2, 201, 9),
        (None, "Hand Tools", 1, 0, None, 0, 0, 0),
    }


def test_shipping_percentiles_are_not_interpolated(run):
    days = [0] * 10 + [1] * 8 + [7, 10]
    ledger = [
        typed_line(ship_mode=None, ship_date=MARCH_4 + timedelta(n)) for n in days
    ]
    assert run("fulfillment_by_ship_mode", ledger=ledger) == {
        (None, "West", 20, 1.3, 0, 1, 10, 10)
    }


def test_monthly_growth_fills_missing_months_and_resets_ytd_sales(run):
    sales = {(2022, 2, 28): 30, (2022, 12, 1): 60, (2023, 1, 31): 20, (2023, 2, 1): 40}
    ledger = [
        typed_line(order_date=date(*day), sales=amount) for day, amount in sales.items()
    ]
    actual = run("monthly_growth", ledger=ledger)
    assert len(actual) == 13 and {row[2:] for row in actual} > {
        ("2022-02", 30, 30, None, None),
        ("2022-03", 0, 30, -100, None),
        ("2022-12", 60, 90, None, None),
        ("2023-01", 20, 20, -66.67, None),
        ("2023-02", 40, 60, 100, 33.33),
    }


def test_trailing_window_spans_exactly_30_days(run):
    days = [date(2023, 1, day) for day in (1, 30, 31)]
    ledger = [
        typed_line(
            order_date=day,
            order_id=order_id,
            customer_id=order_id,
            sales=sales,
            profit=1,
        )
        for day, order_id, sales in zip(days, "ABB", (1, "2.01", 4), strict=True)
    ]
    assert run("trailing_kpis", ledger=ledger) == {
        (days[0], 1, 1, 1, 1, 1),
        (days[1], 2, 2, 3.01, 2, 1.51),
        (days[2], 1, 1, 6.01, 2, 6.01),
    }


def test_cohort_retention_uses_calendar_months(run):
    orders = [(name, date(2022, 12, 31)) for name in "ABC"]
    orders += [
        ("A", date(2023, 1, 1)),
        ("A", date(2023, 1, 31)),
        ("", date(2023, 1, 5)),
    ]
    ledger = [
        typed_line(customer_id=name, order_date=day, sales=1) for name, day in orders
    ]
    assert run("cohort_retention", ledger=ledger) == {
        ("2022-12", 0, 3, 3, 100, 3),
        ("2022-12", 1, 3, 1, 33.33, 2),
        ("2023-01", 0, 1, 1, 100, 1),
    }


def test_profit_change_bridge_reconciles_across_year_without_sales(run):
    sales_records = [
        (2019, "kept", 3, 100, -10),
        (2020, "kept", 5, 200, 30),
        (2019, None, 1, 9, 4),
        (2020, "new", 1, 9, 7),
        (2022, "kept", 1, 9, 2),
    ]
    ledger = [
        typed_line(
            order_date=date(year, 1, 1),
            product_id=product,
            quantity=q,
            sales=s,
            profit=p,
        )
        for year, product, q, s, p in sales_records
    ]
    assert {
        (row[0], *row[3:]) for row in run("profit_change_bridge", ledger=ledger)
    } == {
        (2020, -6, -6.6667, 33.3333, 13.3334, 7, -4, 37),
        (2021, 37, 0, 0, 0, 0, -37, 0),
        (2022, 0, 0, 0, 0, 2, 0, 2),
    }
