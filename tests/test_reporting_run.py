"""End-to-end tests for the CSV-to-export job: reruns, failures, restarts and the CLI."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from linewright import cli
from linewright.operators.constraints import ConstraintError
from linewright.plans import outputs, reporting_run
from linewright.plans.acceptance import run_acceptance_checks
from linewright.plans.loading import InvalidInputError, MissingInputError
from linewright.plans.publishing import publish_extracts
from linewright.plans.recovery_drill import SimulatedFailure, FaultInjectingWarehouse
from linewright.plans.reporting_run import ReportingRun, run_reports, run_strictly
from linewright.plans.settings import MissingSettingError
from linewright.queries.catalog import all_queries
from linewright.sources.tables import LEDGER, RAW_LINES
from linewright.sources.warehouse import Warehouse
from tests.awkward_tables import to_csv_text
from tests.support import append_rows, keyed, make_raw_df, raw_line, typed_line


@pytest.fixture
def run(spark, tmp_path):
    """Run the job on one CSV file of the given lines, reusing the same output directory."""

    def run_job(*lines, run_id=None):
        (tmp_path / "orders.csv").write_text(to_csv_text(lines))
        return run_reports(spark, str(tmp_path), str(tmp_path / "out"), run_id).first()

    return run_job


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def read_exported_column(root: Path, name: str, column: str) -> set[str]:
    """Read a column's distinct values from a CSV export without using Spark."""
    files = (root / "exports" / name).rglob("*.csv")
    return {
        row[column]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    }


@pytest.mark.parametrize(
    ("job", "name", "column"),
    [
        ("export_clean_csv", "clean_orders_csv", "sub_category"),
        ("export_report_csv", "top_products_csv", "sub_category"),
        ("make_dirty_dataset", "dirty_orders_csv", "Sub-Category"),
    ],
)
def test_export_path_contains_only_latest_export(spark, tmp_path, job, name, column):
    for label in ("first", "second"):
        append_rows(RAW_LINES, tmp_path / label, [raw_line(sub_category=label)])
        append_rows(LEDGER, tmp_path / label, [typed_line(sub_category=label)])
        all_queries()[job](spark, str(tmp_path / label), str(tmp_path / "out"))
        assert read_exported_column(tmp_path / "out", name, column) == {label}


def test_strict_run_raises_on_bad_input_and_keeps_last_good_exports(
    spark, tmp_path, warehouse
):
    def stage_files(*lines):
        landing_dir = tmp_path / f"landing{len(list(tmp_path.iterdir()))}"
        (landing_dir / "shop").mkdir(parents=True)
        (landing_dir / "_SUCCESS").touch()
        for index, line in enumerate(lines):
            (landing_dir / f"shop/{index}.csv").write_text(to_csv_text([line]))
        return str(landing_dir), warehouse.root.path

    assert run_strictly(spark, *stage_files(raw_line(1))).first().status == "complete"
    for job in (run_strictly, run_reports):
        with pytest.raises(MissingInputError):
            job(spark, *stage_files())
    with pytest.raises(InvalidInputError, match="shop/1.csv: bad_row_id"):
        run_strictly(spark, *stage_files(raw_line(2), raw_line("x")))
    file_statuses = keyed(warehouse.read(outputs.REJECTED_FILES), "file_name", "status")
    assert file_statuses == {"shop/0.csv": "held_back", "shop/1.csv": "bad_row_id"}
    assert keyed(warehouse.read(outputs.RAW), "row_id").keys() == {1}
    with pytest.raises(ConstraintError, match="chk_quantity_positive"):
        run_strictly(spark, *stage_files(raw_line(3, quantity="0")))
    assert read_exported_column(tmp_path / "out", "clean_orders_csv", "row_id") == {"1"}

    run_strictly(spark, *stage_files(raw_line(4)))
    assert read_exported_column(tmp_path / "out", "clean_orders_csv", "row_id") == {"4"}


def test_rejects_missing_settings(spark, tmp_path):
    with pytest.raises(MissingSettingError, match="input_dir, output_dir"):
        run_reports(spark, " ", None)
    with pytest.raises(FileNotFoundError):
        run_reports(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "--input", str(tmp_path)])
    assert not list(tmp_path.iterdir())


def test_stopped_rerun_leaves_no_stale_outputs(run, warehouse):
    assert (
        run(raw_line(1), raw_line(2, region=" east", sales="-$2")).status == "complete"
    )
    first_snapshot = warehouse.snapshot()
    assert set(first_snapshot.outputs) == set(outputs.ALL)
    (export_file,) = Path(*first_snapshot.paths("sales_by_region_csv")).glob("*.csv")
    assert export_file.read_text().splitlines() == [
        "region,orders,line_items,total_sales,total_profit,profit_margin_pct",
        "West,1,1,100.50,20.25,20.15",
        "East,1,1,2.00,20.25,1012.50",
    ]

    assert tuple(run(raw_line(3, quantity="0"))) == (
        "stopped",
        1,
        None,
        None,
        0,
        100.5,
        None,
    )
    expected_outputs = {
        outputs.RAW,
        outputs.REJECTED_FILES,
        outputs.QUALITY,
        outputs.VIOLATIONS,
    }
    assert set(warehouse.snapshot().outputs) == expected_outputs
    violations_df = warehouse.read(outputs.VIOLATIONS).where("violations > 0")
    assert keyed(violations_df, "constraint_name", "violations") == {
        "chk_quantity_positive": 1
    }


def test_restart_resumes_after_last_completed_stage(run, warehouse, monkeypatch):
    def fail_after_partial_write(release, raw, clean):
        release.write("kpi_summary", clean)
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(reporting_run, "store_reports", fail_after_partial_write)
        run(raw_line(1), run_id="monday")
    partial_snapshot = warehouse.snapshot()
    assert outputs.CLEAN in partial_snapshot and "kpi_summary" not in partial_snapshot

    assert run(raw_line(1), run_id="monday").status == "complete"
    assert warehouse.snapshot().paths(outputs.CLEAN) == partial_snapshot.paths(
        outputs.CLEAN
    )
    assert run(raw_line(1), raw_line(2), run_id="monday").clean_rows == 2


def test_same_run_id_reloads_corrected_files_after_quality_gate_failure(run):
    assert run(raw_line(quantity="0"), run_id="monday").status == "stopped"
    assert run(raw_line(quantity="1"), run_id="monday").status == "complete"


def test_new_run_id_does_not_resume_interrupted_run(spark, run, warehouse):
    interrupted_run = ReportingRun(
        FaultInjectingWarehouse(warehouse, "profile"), "monday"
    )
    with pytest.raises(SimulatedFailure):
        interrupted_run.build_tables(
            lambda release: release.write(outputs.RAW, make_raw_df(spark))
        )
    assert run(raw_line(1), raw_line(2), run_id="tuesday").clean_rows == 2


def test_failed_extract_unpublishes_its_previous_table(spark, warehouse):
    target = Warehouse(spark, f"{warehouse.root.path}/shop")
    publish_extracts(warehouse, {"shop": make_raw_df(spark, raw_line())})
    assert target.read(outputs.CLEAN).count() == 1
    publish_extracts(
        warehouse, {"shop": make_raw_df(spark, raw_line(order_date="2023-02-30"))}
    )
    assert outputs.CLEAN not in target.snapshot()


def test_acceptance_checks_detect_corrupted_outputs(spark, run, warehouse):
    def get_failed_checks():
        results = keyed(
            run_acceptance_checks(spark, warehouse.root.path), "check_name", "passed"
        )
        assert len(results) == 11
        return {name for name in results if not results[name]}

    run(raw_line(1), raw_line(2, sales="-5"))
    assert get_failed_checks() == set()
    warehouse.write("monthly_trend", warehouse.read("monthly_trend").limit(0))
    corrupted_columns = {"row_id": lit(1).cast("long"), "quantity": lit(0)}
    warehouse.write(
        outputs.CLEAN, warehouse.read(outputs.CLEAN).withColumns(corrupted_columns)
    )
    assert get_failed_checks() == {"month_lines", "unique_key", "value_rules"}


def test_cli_corrupts_cleans_and_validates_data(spark, small_data, tmp_path, capsys):
    def invoke(*args):
        assert cli.main(list(map(str, args))) == 0
        return capsys.readouterr().out.strip()

    manifest = tmp_path / "manifest.json"
    out = tmp_path / "out"
    ledger = LEDGER.path(small_data)
    landing = invoke(
        "dirty", "--input", ledger, "--output", tmp_path / "d", "--manifest", manifest
    )
    summary = dict(
        map(str.split, invoke("run", "--input", landing, "--output", out).splitlines())
    )

    counts = json.loads(manifest.read_text())
    assert (
        int(summary["raw_rows"]) == counts["dirty_rows"] == counts["source_rows"] + 60
    )
    assert int(summary["clean_rows"]) == counts["source_rows"]
    assert summary["dirty_sales"] != summary["clean_sales"]
    assert "FAILED" not in invoke("check", "--output", out)
    assert summary["clean_sales"] in invoke("show", "kpi_summary", "--output", out)
    total_sales_sql = "SELECT round(sum(sales), 2) FROM clean_orders"
    assert summary["clean_sales"] in invoke("sql", total_sales_sql, "--output", out)
    assert "duplicate_rows" in invoke("query", "dq_summary", "--data", small_data)
    assert "top_products" in invoke("queries")
