"""The main pipeline: load, profile, clean and validate, report and export.

Each stage commits atomically as one release, so a failure preserves the outputs of earlier stages.
The first stage unpublishes all results from previous runs.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linewright.distributed.concurrent import run_concurrently
from linewright.operators.checks import dq_summary
from linewright.operators.constraints import raise_if_violated
from linewright.operators.loading import is_accepted
from linewright.operators.reconciliation import run_summary
from linewright.plans import exports, outputs
from linewright.plans.loading import (
    InvalidInputError,
    load_folder,
    read_delivery,
    store_delivery,
)
from linewright.plans.publishing import store_clean_orders, store_reports
from linewright.plans.settings import require_settings
from linewright.sources.scratch import scratch_scope
from linewright.sources.warehouse import Release, Warehouse

HELD_BACK = "held_back"

Stage = Callable[[Release], object]


def run_reports(
    spark: SparkSession, input_dir: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Build tables and exports from a landing folder of CSV files. Returns the run summary.

    Pass a `run_id`, such as the business date, to make the run resumable: restarting an interrupted
    run with the same ID skips completed stages. A run that has ended, whether successfully or on a
    constraint violation, is always rerun from the input.

    An empty folder raises `MissingInputError` and leaves previous results unchanged.
    """
    require_settings(input_dir=input_dir, output_dir=output_dir)
    run = ReportingRun(Warehouse(spark, output_dir), run_id)
    if run.build_tables(lambda release: load_folder(release, input_dir)):
        run.export()
    run.close()
    return run.summary()


def run_strictly(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run an all-or-nothing `run_reports` for schedulers, keeping the last good exports on failure.

    Raises `MissingInputError` if there is no input, `InvalidInputError` if any file is rejected,
    and `ConstraintError` if a constraint check fails. On `InvalidInputError`, nothing is loaded and
    the rejected files table lists every input file, with valid files marked `HELD_BACK`.
    """
    require_settings(input_dir=input_dir, output_dir=output_dir)
    warehouse = Warehouse(spark, output_dir)
    run = ReportingRun(warehouse)
    with scratch_scope(spark):
        delivery = read_delivery(spark, input_dir, warehouse.root, wholly=True)
        try:
            delivery.raise_if_refused()
        except InvalidInputError:
            status = when(is_accepted(), HELD_BACK).otherwise(col("status"))
            warehouse.write(
                outputs.REJECTED_FILES, delivery.verdicts.withColumn("status", status)
            )
            raise
        if run.build_tables(
            partial(store_delivery, delivery=delivery), keep=outputs.EXPORTS
        ):
            run.export()
    run.close()
    raise_if_violated(dict(warehouse.read(outputs.VIOLATIONS).collect()))
    return run.summary()


class ReportingRun:
    """Orchestrates the stages of a single run and publishes their outputs to a warehouse."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None) -> None:
        self._warehouse = warehouse
        self._run_id = run_id
        previous_run = warehouse.snapshot().notes.get("run", {})
        is_resuming = run_id is not None and previous_run.get("id") == run_id
        self._finished: list[str] = previous_run["finished"] if is_resuming else []

    def build_tables(self, load: Stage, keep: Collection[str] = ()) -> bool:
        """Run `load` to write the raw table, then run the profile, clean and report stages.

        Previous outputs are unpublished, except those in `keep`. Returns False if a constraint
        violation stopped the run before the report stage.
        """

        def reset_and_load(release: Release) -> None:
            release.withdraw(*(name for name in outputs.ALL if name not in keep))
            load(release)

        self._run_stage("load", reset_and_load)
        self._run_stage("profile", _run_profile_stage)
        self._run_stage("clean", _run_clean_stage)
        if outputs.CLEAN not in self._warehouse.snapshot():
            return False
        self._run_stage("report", _run_report_stage)
        return True

    def export(self) -> None:
        """Export the clean lines and all reports as CSV."""
        self._run_stage("export", _run_export_stage)

    def close(self) -> None:
        """Clear the saved run state so that the run is not resumed."""
        with self._warehouse.release() as release:
            del release.notes["run"]

    def summary(self) -> DataFrame:
        """Return a single row with the run's status and its main counts and totals."""
        snapshot = self._warehouse.snapshot()
        clean = snapshot.read(outputs.CLEAN) if outputs.CLEAN in snapshot else None
        return run_summary(
            snapshot.read(outputs.RAW), snapshot.read(outputs.QUALITY), clean
        )

    def _run_stage(self, name: str, stage: Stage) -> None:
        if name in self._finished:
            return
        with self._warehouse.release() as release:
            stage(release)
            release.notes["run"] = {
                "id": self._run_id,
                "finished": [*self._finished, name],
            }
        self._finished.append(name)


def _run_profile_stage(release: Release) -> None:
    release.write(outputs.QUALITY, dq_summary(release.read(outputs.RAW)))


def _run_clean_stage(release: Release) -> None:
    store_clean_orders(release, release.read(outputs.RAW))


def _run_report_stage(release: Release) -> None:
    store_reports(release, release.read(outputs.RAW), release.read(outputs.CLEAN))


def _run_export_stage(release: Release) -> None:
    tasks = [
        partial(export, release)
        for export in (exports.export_clean, exports.export_reports)
    ]
    run_concurrently(release.root.spark, tasks)
