"""Tests for persisted repairs and for product pair counts in very large orders."""

from linewright.functions.text import MISSING_MARKERS
from linewright.operators.baskets import find_frequent_pairs
from linewright.operators.repairs import IMPUTATION_KEYS, find_rekeyed_duplicates
from linewright.queries import master_data
from linewright.sources.tables import LEDGER
from linewright.sources.warehouse import Warehouse
from tests.support import collect_dicts, keyed, read_stored_rows


def test_imputation_changes_only_missing_values(spark, awkward_data, tmp_path):
    imputations = collect_dicts(
        master_data.fill_missing_values(spark, awkward_data, str(tmp_path))
    )
    expected = {line["row_id"]: line for line in read_stored_rows(LEDGER, awkward_data)}
    for imputation in imputations:
        expected[imputation["row_id"]][imputation["column_name"]] = imputation[
            "filled_value"
        ]

    stored = keyed(
        Warehouse(spark, str(tmp_path)).read(master_data.IMPUTED_LINES), "row_id"
    )
    assert stored == expected
    values = {line[name] for line in stored.values() for name in IMPUTATION_KEYS} - {
        None
    }
    assert not {value.strip(" ").lower() for value in values} & set(MISSING_MARKERS)


def test_no_rekeyed_duplicates_remain_after_deduplication(spark, awkward_data):
    lines_df = LEDGER.read(spark, awkward_data)
    duplicates_df = find_rekeyed_duplicates(lines_df).select("row_id")
    assert not duplicates_df.isEmpty()
    assert find_rekeyed_duplicates(
        lines_df.join(duplicates_df, "row_id", "anti")
    ).isEmpty()


def test_large_orders_are_counted_without_enumerating_all_pairs(spark):
    """Enumerating every product pair in the two large orders would produce ten billion pairs."""
    large_df = spark.range(200_000).selectExpr(
        "concat('giant ', id % 2) AS order_id", "concat('p', id DIV 2) AS product_id"
    )
    small_df = spark.createDataFrame(
        [("small", "p1"), ("small", "p2")], large_df.schema
    )
    assert find_frequent_pairs(large_df.union(small_df)).collect() == [
        ("p1", "p2", 3, 3, 3, 1.0)
    ]
