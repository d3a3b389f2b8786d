"""Tests that compare each injected defect against a plain Python reference implementation."""

import json
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from linewright.operators import checks, cleaning, defects
from linewright.operators.coverage import measure_detection_coverage
from linewright.plans import dirty_dataset
from linewright.plans.loading import read_csv
from linewright.queries import defects as queries
from linewright.schema import RAW_SCHEMA, VALUE_COLUMNS
from linewright.sources.tables import LEDGER
from linewright.sources.warehouse import Warehouse
from tests.awkward_tables import to_csv_text
from tests.support import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    make_df,
    keyed,
    read_stored_rows,
    make_typed_df,
    typed_line,
)

DEFECT_COUNTS = {defect.name: defect.count for defect in defects.STANDARD_DEFECTS}


def stringify_values(line):
    return {n: v if v is None or n == "row_id" else str(v) for n, v in line.items()}


def enumerate_corruptions(line):
    """Yield `(defect, column, text)` for every possible corruption of a typed line."""
    for name in ("sales", "quantity", "discount"):
        if line[name] > 0:
            yield f"negative_{name}", name, f"-{line[name]}"
    if line["sales"] > 0:
        rounded_sales = line["sales"].quantize(Decimal("0.01"), ROUND_HALF_UP)
        yield "currency_formatted_sales", "sales", f"${rounded_sales:,}"
    for name in ("customer_name", "postal_code", "state/province"):
        for marker in ("NULL", None, "N/A"):
            yield f"null_markers_{name}", name.replace("/", "_"), marker
    yield "mixed_order_date_formats", "order_date", f"{line['order_date']:%m/%d/%Y}"
    yield "mixed_ship_date_formats", "ship_date", f"{line['ship_date']:%Y/%m/%d}"
    for name in ("ship_mode", "category", "region"):
        if line[name] is not None:
            yield f"whitespace_and_case_{name.replace('_', ' ')}", name, f"  {line[name].lower()}  "
    for name in ("order_id", "customer_id", "product_id"):
        if line[name] is not None:
            yield f"malformed_{name}", name, f" {line[name].lower()} "


def count_defects(source_rows, dirty_rows):
    """Count defects in raw rows by type. Raise KeyError if a change matches no known defect."""
    by_key = {line["row_id"]: line for line in dirty_rows}
    assert all(line == by_key[line["row_id"]] for line in dirty_rows)
    counts = Counter(duplicate_rows=len(dirty_rows) - len(source_rows))
    for source in source_rows:
        defect_by_change = {
            (column, text): name for name, column, text in enumerate_corruptions(source)
        }
        changes = by_key[source["row_id"]].items() - stringify_values(source).items()
        counts.update(defect_by_change[change] for change in changes)
    return +counts


def make_clean_lines(count):
    return [
        typed_line(key, sales=["1234.565", "0", "0.004"][key % 3])
        for key in range(count)
    ]


def test_inject_exact_matches_configured_counts(spark):
    lines = make_clean_lines(400)
    dirty_rows = collect_dicts(
        defects.dirty_rows(defects.inject_exact(make_typed_df(spark, *lines)))
    )
    assert count_defects(lines, dirty_rows) == DEFECT_COUNTS
    assert {line["customer_name"] for line in dirty_rows} == {
        "Avel Brint",
        "NULL",
        "N/A",
        None,
    }


def test_inject_exact_caps_counts_at_eligible_rows(spark):
    lines = [
        typed_line(key, discount="0", region=None if key else "West")
        for key in range(70)
    ]
    dirty_rows = collect_dicts(
        defects.dirty_rows(defects.inject_exact(make_typed_df(spark, *lines)))
    )
    capped_counts = dict(
        currency_formatted_sales=10, negative_discount=0, whitespace_and_case_region=1
    )
    assert count_defects(lines, dirty_rows) == +Counter(DEFECT_COUNTS | capped_counts)


@pytest.mark.parametrize("inject", [defects.inject_exact, defects.inject_by_rate])
def test_sampling_depends_on_seed_not_partitioning(spark, small_data, inject):
    ledger_df = LEDGER.read(spark, small_data)
    injected_df = inject(ledger_df)
    assert_same_rows(
        inject(ledger_df.repartition(5).sortWithinPartitions("sales")), injected_df
    )
    assert not inject(ledger_df, seed=7).exceptAll(injected_df).isEmpty()


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.inject_negatives, defects.NEGATIVE_VALUE_DEFECTS),
        (queries.inject_currency, defects.CURRENCY_DEFECTS),
        (queries.inject_null_markers, defects.NULL_MARKER_DEFECTS),
        (queries.inject_date_formats, defects.DATE_FORMAT_DEFECTS),
        (queries.inject_label_noise, defects.LABEL_DEFECTS),
        (queries.inject_id_noise, defects.ID_DEFECTS),
        (queries.inject_duplicates, defects.DUPLICATE_DEFECTS),
    ],
)
def test_query_injects_only_its_own_defect_types(spark, tmp_path, query, kinds):
    append_rows(LEDGER, tmp_path, make_clean_lines(300))
    actual = count_defects(
        make_clean_lines(300), collect_dicts(query(spark, str(tmp_path)))
    )
    assert actual == {defect.name: defect.count for defect in kinds}


def test_output_files_and_manifest_match_returned_rows(spark, awkward_data, tmp_path):
    out_dir = str(tmp_path)
    for _ in range(2):
        result_df = queries.make_dirty_dataset(spark, awkward_data, out_dir)
    (csv_dir,) = Warehouse(spark, out_dir).snapshot().paths(dirty_dataset.DIRTY_CSV)
    written_df = read_csv(spark, csv_dir)
    assert_same_rows(
        written_df.groupBy(*written_df.columns).agg(F.count("*").alias("copies")),
        result_df,
    )
    assert count_defects(
        read_stored_rows(LEDGER, awkward_data), collect_dicts(written_df)
    ) <= Counter(DEFECT_COUNTS)

    manifest = json.loads((tmp_path / queries.MANIFEST_FILE).read_text())
    assert manifest.pop("defects_by_type") == DEFECT_COUNTS
    assert list(manifest.values()) == [
        42,
        result_df.count(),
        written_df.count(),
        16,
        700,
    ]
    assert collect_dicts(queries.defect_manifest(spark, awkward_data)) == [
        {"defect_type": name, "instances": count, **manifest}
        for name, count in DEFECT_COUNTS.items()
    ]


def test_injection_matches_for_csv_and_table_sources(spark, awkward_data, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    out_dir = str(tmp_path / "out")
    csv_path.write_bytes(to_csv_text(read_stored_rows(LEDGER, awkward_data)).encode())
    from_csv_df = dirty_dataset.make_dirty_dataset(
        spark, str(csv_path), out_dir, f"{out_dir}/manifest.json"
    )
    assert_same_rows(from_csv_df, queries.make_dirty_dataset(spark, awkward_data))


def test_injection_rates_are_within_tolerance_and_reported(spark, large_data, tmp_path):
    report = keyed(
        queries.inject_defects_by_rate(spark, large_data, str(tmp_path)), "defect_type"
    )
    assert report.keys() == DEFECT_COUNTS.keys()
    for name, row in report.items():
        expected = DEFECT_COUNTS[name] / 10_000 * row["eligible_rows"]
        assert row["rate"] * 10_000 == DEFECT_COUNTS[name]
        assert abs(row["injected_rows"] - expected) <= 5 * math.sqrt(expected)
    written_count = (
        Warehouse(spark, str(tmp_path)).read(dirty_dataset.DIRTY_TABLE).count()
    )
    duplicate_stats = report["duplicate_rows"]
    assert (
        written_count
        == duplicate_stats["eligible_rows"] + duplicate_stats["injected_rows"]
    )


def test_inject_by_rate_logs_accurately_and_is_stable_when_rows_are_added(spark):
    lines = make_clean_lines(3000)
    injected_df = defects.inject_by_rate(make_typed_df(spark, *lines))
    logged_counts = Counter(
        row["defect_type"]
        for row in collect_dicts(defects.build_defect_log(injected_df))
    )
    assert (
        count_defects(lines, collect_dicts(defects.dirty_rows(injected_df)))
        == logged_counts
    )
    subset_df = defects.inject_by_rate(make_typed_df(spark, *lines[:1500]))
    assert_same_rows(subset_df, injected_df.where("row_id < 1500"))


def test_cleaning_repairs_all_except_lossy_defects(spark, awkward_data):
    lossy_counts = {
        "sales": 50,
        "customer_name": 30,
        "postal_code": 30,
        "state_province": 25,
    }
    report = keyed(queries.inject_clean_round_trip(spark, awkward_data), "column_name")
    key_count = sum(
        line["row_id"] >= 0 for line in read_stored_rows(LEDGER, awkward_data)
    )
    assert tuple(report) == VALUE_COLUMNS
    for name, row in report.items():
        assert (row["rows_compared"], row["rows_unmatched"]) == (key_count, 0)
        assert (
            (name in lossy_counts) <= row["rows_differing"] <= lossy_counts.get(name, 0)
        )


def test_detection_coverage_matches_brute_force(spark, awkward_data):
    variants = {}
    for line in read_stored_rows(LEDGER, awkward_data):
        variants[line["row_id"], "sound"] = stringify_values(line)
        for name, column, text in enumerate_corruptions(line):
            variants[line["row_id"], name] = stringify_values(line) | {column: text}
    rows = [line | {"kind": kind} for (_, kind), line in variants.items()]
    raw_df = make_df(spark, rows, RAW_SCHEMA[:].add("kind", "string"))
    flagged_rows = collect_dicts(checks.flag_defective_rows(raw_df))
    flags = {
        (row["row_id"], row["kind"]): set(row["defect_types"]) for row in flagged_rows
    }
    clean_rows = {
        (r["row_id"], r.pop("kind")): r
        for r in collect_dicts(cleaning.clean_orders(raw_df, ["kind"]))
    }

    expected = Counter()
    for key, kind in variants:
        name = "duplicate_rows" if kind == "sound" else kind
        expected[name, "eligible_rows"] += 1
        new_flags = flags[key, kind] - flags[key, "sound"]
        expected[name, "detected_rows"] += kind == "sound" or bool(new_flags)
        expected[name, "restored_rows"] += clean_rows.get(
            (key, kind)
        ) == clean_rows.get((key, "sound"))
    actual = keyed(queries.check_detection_coverage(spark, awkward_data), "defect_type")
    assert {
        (name, metric): actual[name][metric] for name, metric in expected
    } == expected
    assert actual["malformed_order_id"]["detected_rows"] == 0


def test_supplemental_checks_close_coverage_gaps(spark):
    def count_coverage_gaps(row_checks):
        report = measure_detection_coverage(
            make_typed_df(spark, *make_clean_lines(3)), checks=row_checks
        )
        return report.where("detected_rows < eligible_rows").count()

    assert count_coverage_gaps(checks.ROW_CHECKS) == 6
    assert count_coverage_gaps(checks.ROW_CHECKS | checks.SUPPLEMENTAL_CHECKS) == 0


def test_empty_ledger_returns_empty_results(spark, empty_data):
    assert queries.make_dirty_dataset(spark, empty_data).isEmpty()
    assert {
        row.dirty_rows for row in queries.defect_manifest(spark, empty_data).collect()
    } == {0}
    for query in (
        queries.inject_defects_by_rate,
        queries.inject_clean_round_trip,
        queries.check_detection_coverage,
    ):
        assert {row[-2:] for row in query(spark, empty_data).collect()} == {(0, 0)}
