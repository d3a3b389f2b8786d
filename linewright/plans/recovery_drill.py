"""Fault injection on real storage to verify that an interrupted reporting run can be restarted."""

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from linewright.distributed.rows import union_all
from linewright.functions.logic import explode_named_rows
from linewright.plans import outputs
from linewright.plans.reporting_run import ReportingRun
from linewright.sources.warehouse import Release, Snapshot, Warehouse

_TABLES = (outputs.RAW, outputs.QUALITY, outputs.CLEAN, *outputs.REPORTS)


class SimulatedFailure(Exception):
    """Raised to interrupt a run during a recovery drill."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after a stage's files are written but before they are committed."""

    def __init__(self, warehouse: Warehouse, stage: str) -> None:
        super().__init__(warehouse.spark, warehouse.root.path)
        self._stage = stage

    def commit(self, number: int, release: Release) -> None:
        if self._stage in release.notes["run"]["finished"]:
            raise SimulatedFailure(self._stage)
        super().commit(number, release)


def simulate_failure_and_restart(
    raw: DataFrame, warehouse: Warehouse, stage: str = "clean"
) -> DataFrame:
    """Inject a failure during `stage`, then restart the run without any cleanup.

    Returns each table's published row count after each attempt, or null if the table is missing.
    """
    run_id = f"drill-{uuid.uuid4().hex}"
    attempt_counts = []
    for attempt, target in enumerate(
        [FaultInjectingWarehouse(warehouse, stage), warehouse], start=1
    ):
        with suppress(SimulatedFailure):
            ReportingRun(target, run_id).build_tables(
                lambda release: release.write(outputs.RAW, raw)
            )
        row_counts = _row_counts(warehouse.snapshot())
        attempt_counts.append(row_counts.select(lit(attempt).alias("attempt"), "*"))
    return union_all(attempt_counts)


def _row_counts(snapshot: Snapshot) -> DataFrame:
    existing_tables = [name for name in _TABLES if name in snapshot]
    empty_df = snapshot.root.spark.range(0).select(lit("").alias("source"))
    tagged_dfs = [
        snapshot.read(name).select(lit(name).alias("source"))
        for name in existing_tables
    ]
    counts = {
        name: [when(lit(name in existing_tables), count_if(col("source") == name))]
        for name in _TABLES
    }
    return union_all([empty_df, *tagged_dfs]).agg(
        explode_named_rows(["table_name", "row_count"], counts)
    )
