"""Export clean lines and reports to CSV, and read the exported records back verbatim."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring_index

from linewright.distributed.concurrent import run_concurrently
from linewright.distributed.rows import union_all
from linewright.operators.reports import report_sort_order
from linewright.plans import outputs
from linewright.schema import KEY
from linewright.sources.csv_records import read_folder_records
from linewright.sources.csv_tables import (
    with_row_offsets,
    write_report_csv,
    write_sorted_csv,
)
from linewright.sources.warehouse import Release, Snapshot


def export_clean(release: Release) -> DataFrame:
    """Export the stored clean table sorted by key, and return the size of each part file."""
    export_dir = release.export(outputs.export_of(outputs.CLEAN))
    return write_sorted_csv(release.read(outputs.CLEAN), export_dir, KEY)


def export_reports(release: Release) -> None:
    """Export the stored data quality summary and business reports as one sorted file each."""

    def export_report(report: str) -> None:
        export_dir = release.export(outputs.export_of(report))
        write_report_csv(release.read(report), export_dir, report_sort_order(report))

    tasks = [partial(export_report, report) for report in outputs.EXPORTED_REPORTS]
    run_concurrently(release.root.spark, tasks)


def read_clean_records(snapshot: Snapshot, part_sizes: DataFrame) -> DataFrame:
    """Read the clean export's data records with their global position across part files."""
    records = _read_export_records(snapshot, outputs.CLEAN).where(col("record_no") > 0)
    return with_row_offsets(records, part_sizes).select(
        substring_index("record", ",", 1).cast("long").alias(KEY),
        (col("rows_before") + col("record_no")).alias("position"),
        "record",
    )


def read_report_records(snapshot: Snapshot) -> DataFrame:
    """Read the records of every exported report. Position 0 is the header."""
    return union_all(
        _read_export_records(snapshot, report).select(
            lit(report).alias("report_name"),
            col("record_no").alias("position"),
            "record",
        )
        for report in outputs.EXPORTED_REPORTS
    )


def _read_export_records(snapshot: Snapshot, table: str) -> DataFrame:
    (export_dir,) = snapshot.paths(outputs.export_of(table))
    return read_folder_records(snapshot.root.spark, export_dir)
