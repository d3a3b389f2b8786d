"""Tests for rejected line recovery, ledger repair and the sales mart. Typos are synthetic."""

from datetime import date

import pytest

from linewright.operators import identity, repairs
from linewright.operators.constraints import ConstraintError
from linewright.plans import mart, repaired_ledger
from linewright.queries import cleaning, master_data
from linewright.queries.definitions import render_sql
from linewright.schema import LINE_COLUMNS
from linewright.sources.tables import LEDGER, RAW_LINES
from linewright.sources.warehouse import Warehouse
from tests.support import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    keyed,
    make_raw_df,
    raw_line,
    run_sql,
    read_stored_rows,
    make_typed_df,
    typed_line,
)

RECOVERABLE = [
    ("sales", "+.5", "0.5"),
    ("sales", "\t$1,2e2\r\n", "1200"),
    ("sales", "１２.５", "12.5"),
    ("sales", "0e99", "0"),
    ("profit", "(5E-5)", "-0.0001"),
    ("profit", "-4.99999999999999999999999999999999999999999e-5", "0"),
    ("discount", "-12.5%", "0.125"),
    ("discount", "1e2%", "1"),
    ("quantity", "(30.0e-1)", 3),
    ("quantity", "1e2", 100),
    ("order_date", "2023-3-1 00:00:00", date(2023, 3, 1)),
    ("order_date", "2023/03/02", date(2023, 3, 2)),
    ("ship_date", "04/05/2023", date(2023, 4, 5)),
    ("ship_date", "04.05.2023", date(2023, 5, 4)),
    ("ship_date", "45000\n", date(2023, 3, 15)),
]
UNRECOVERABLE = {
    "sales": ["5%", "(-5)", "( 5)", "1e100", "1e10", ".", "", None],
    "discount": ["(20%)", "101%"],
    "quantity": ["2.5", "0.0", "3e9"],
    "order_date": [
        "2023-2-30",
        "2023/3/1",
        "3/1/2023",
        "2023-03-01 00:00:01",
        "4500",
        "2023-4-1",
    ],
}


def test_recovers_only_unambiguous_formats(spark, tmp_path):
    recoverable = [
        raw_line(key, **{name: text}) for key, (name, text, _) in enumerate(RECOVERABLE)
    ]
    invalid_fields = [
        {name: text} for name, texts in UNRECOVERABLE.items() for text in texts
    ]
    invalid_fields.append({"sales": ".5", "order_id": None})
    unrecoverable = [
        raw_line(key, **fields) for key, fields in enumerate(invalid_fields, 100)
    ]
    unrecoverable += [raw_line(None, sales=".5"), raw_line(-1)]
    duplicates = [raw_line(200), raw_line(200, sales=".5"), raw_line(0, sales=".6")]
    append_rows(RAW_LINES, tmp_path, recoverable * 2 + unrecoverable + duplicates)

    recovered_df = cleaning.recover_rejected_lines(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    expected = [
        typed_line(key, **{name: value})
        for key, (name, _, value) in enumerate(RECOVERABLE)
    ]
    assert_same_rows(recovered_df, make_typed_df(spark, *expected))
    unrecovered_df = Warehouse(spark, str(tmp_path / "out")).read(cleaning.UNRECOVERED)
    assert_same_rows(unrecovered_df, make_raw_df(spark, *unrecoverable))


def test_repaired_ledger_applies_and_logs_every_repair(spark, medium_data, tmp_path):
    df = LEDGER.read(spark, medium_data)
    dropped = keyed(repairs.find_rekeyed_duplicates(df), "row_id", "original_row_id")
    imputations = {
        row[:2]: row.filled_value for row in repairs.compute_imputations(df).collect()
    }
    corrections = {
        row[:2]: row.suggested_value for row in repairs.find_label_typos(df).collect()
    }
    for clusters in (identity.customer_clusters(df), identity.product_clusters(df)):
        corrections |= {
            (clusters.columns[0], row[0]): row.cluster_id for row in clusters.collect()
        }

    expected, changes = {}, set()
    for line in read_stored_rows(LEDGER, medium_data):
        if (key := line["row_id"]) not in dropped:
            imputed = {
                name: imputations.get((key, name), value)
                for name, value in line.items()
            }
            fixed = {
                name: corrections.get((name, value), value)
                for name, value in imputed.items()
            }
            changed_columns = [name for name in line if fixed[name] != line[name]]
            expected[key] = fixed | {"changed_columns": changed_columns}
            changes |= {
                (key, name, line[name], fixed[name]) for name in changed_columns
            }

    repaired_df = master_data.publish_repaired_ledger(spark, medium_data, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        keyed(repaired_df, "row_id") == expected
        and len({change[1] for change in changes}) > 6
    )
    assert set(warehouse.read(repaired_ledger.CHANGED_CELLS).collect()) == changes
    assert (
        keyed(
            warehouse.read(repaired_ledger.DROPPED_LINES), "row_id", "original_row_id"
        )
        == dropped
    )


def test_repaired_ledger_is_not_published_on_constraint_violation(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(ConstraintError, match="chk_quantity_positive"):
        repaired_ledger.publish_repaired(
            make_typed_df(spark, typed_line(quantity=0)), warehouse
        )
    assert not warehouse.snapshot().outputs


def test_joining_facts_to_dimensions_reconstructs_lines_despite_hash_collisions(
    spark, awkward_data, tmp_path, monkeypatch
):
    def truncated_hash(name, attempt, original_hash=mart._hash):
        return original_hash(name, attempt) % 200 ** (attempt + 1)

    monkeypatch.setattr(mart, "_hash", truncated_hash)
    lines_df = master_data.build_sales_mart(spark, awkward_data, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    for name, columns in mart.DIMENSIONS.items():
        dimension_df = warehouse.read(mart.table_of(name))
        combinations = set(dimension_df.select(*columns).collect())
        assert len(keyed(dimension_df, mart.key_of(name))) == len(combinations)
        lines_df = lines_df.join(dimension_df, mart.key_of(name))

    clean_sql = render_sql("clean_orders")
    load_sql = render_sql("load_raw_orders")
    expected_sql = f"""
        SELECT 'ledger' AS source, * EXCLUDE action FROM ({render_sql("merge_feed_upsert")})
        UNION ALL SELECT 'extract', * FROM ({clean_sql})
        UNION ALL SELECT 'shops', *
        FROM (WITH raw_order_lines AS MATERIALIZED ({load_sql}) {clean_sql})"""
    assert_same_rows(
        lines_df.select("source", *LINE_COLUMNS), run_sql(expected_sql, awkward_data)
    )

    places_df = warehouse.read(mart.table_of("place"))
    warehouse.write(mart.table_of("place"), places_df.union(places_df))
    assert mart.count_foreign_key_violations(warehouse.snapshot()) == {
        "place_key": len(collect_dicts(places_df))
    }
