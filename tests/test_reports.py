"""Test report metrics against hand-calculated values."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from linewright.functions.numbers import percent
from linewright.operators import reconciliation, reports
from linewright.operators.checks import dq_summary
from linewright.operators.cleaning import clean_orders
from tests.support import (
    collect_dicts,
    keyed,
    make_raw_df,
    raw_line,
    make_typed_df,
    typed_line,
)


def test_percent_rounds_once_with_ties_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [
        (1, 800),
        (-1, 800),
        (1, -800),
        (5 * 10**17 - 1, 10**22),
        (10**14 - 1, 1),
        (7, 0),
    ]
    pairs += [
        (rng.randrange(-(10**16), 10**16), rng.randrange(1, 10**15)) for _ in range(200)
    ]
    amounts = [
        tuple(Decimal(unscaled).scaleb(-4) for unscaled in pair) for pair in pairs
    ]
    df = spark.createDataFrame(amounts, "part decimal(24,4), whole decimal(24,4)")

    def compute_pct(numerator, denominator):
        exact = Fraction(10_000 * numerator, denominator)
        return Decimal(int(exact + Fraction(1 if exact > 0 else -1, 2))).scaleb(-2)

    actual = df.select(percent(col("part"), col("whole"))).collect()
    assert [row[0] for row in actual] == [
        compute_pct(*pair) if pair[1] else None for pair in pairs
    ]


def test_kpi_summary_distinguishes_orders_from_line_items(spark):
    df = make_typed_df(
        spark,
        typed_line(
            1, order_id="A", sales="10.005", profit="-1", quantity=2_000_000_000
        ),
        typed_line(2, order_id="A", sales="20", profit="2", quantity=2_000_000_000),
        typed_line(3, order_id="", sales="0", profit="0", ship_date=date(2023, 3, 4)),
    )
    assert collect_dicts(reports.kpi_summary(df)) == [
        {
            "total_orders": 2,
            "unique_customers": 1,
            "total_sales": Decimal("30.01"),
            "total_profit": 1,
            "profit_margin_pct": Decimal("3.33"),
            "average_order_value": 15,
            "total_units_sold": 4_000_000_003,
            "avg_fulfillment_days": Decimal("2.7"),
        }
    ]


def test_discount_bands_have_inclusive_upper_bounds(spark):
    discounts = [
        "0",
        "0.0001",
        "0.1",
        "0.1001",
        "0.15",
        "0.2",
        "0.2001",
        "0.3",
        "0.9",
        "1",
    ]
    df = make_typed_df(spark, *(typed_line(discount=d, sales="0") for d in discounts))
    sort_order = reports.report_sort_order("discount_performance")
    bands = reports.discount_performance(df).orderBy(*sort_order).collect()
    assert [band.discount_band for band in bands] == list(reports.DISCOUNT_BANDS)
    assert [(band.line_items, band.profit_margin_pct) for band in bands] == [
        (count, None) for count in (1, 2, 3, 4)
    ]


def test_top_products_sorts_by_rounded_sales_then_name(spark):
    sales = {None: "5.004", "b": "5.003", "a": "5.001", "Z": "4.996", "top": "5.005"}
    df = make_typed_df(
        spark, *(typed_line(product_name=n, sales=s) for n, s in sales.items())
    )
    top_rows = reports.top_products(df, 4).collect()
    assert [row.product_name for row in top_rows] == ["top", "Z", "a", "b"]


def test_dirty_totals_keep_signs_and_duplicates_but_skip_padded_amounts(spark):
    rows = [
        (1, "-10"),
        (2, "$1,000"),
        (2, "$1,000"),
        (3, " 7.5 "),
        (4, "1e3"),
        (5, "n/a"),
    ]
    raw = make_raw_df(spark, *(raw_line(row_id, sales=sales) for row_id, sales in rows))
    clean = clean_orders(raw)

    summary = keyed(reconciliation.business_summary(raw, clean), "metric_name")[
        "total_sales"
    ]
    assert (summary["dirty_value"], summary["clean_value"]) == (1990, Decimal("1017.5"))
    assert keyed(reconciliation.reconciliation_bridge(raw, clean), "step", "sales") == {
        "dirty_total": 1990,
        "rejected_rows": 0,
        "padded_amounts": Decimal("7.5"),
        "sign_repair": 20,
        "duplicates": -1000,
        "clean_total": Decimal("1017.5"),
    }
    assert (
        reconciliation.run_summary(raw, dq_summary(raw), clean).first().dirty_sales
        == 2997.5
    )
