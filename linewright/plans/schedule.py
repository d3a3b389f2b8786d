"""Run the main pipeline on a sequence of input folders, as a scheduler would."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    struct,
    substring_index,
    when,
)

from linewright.distributed.rows import union_all
from linewright.operators.constraints import ConstraintError
from linewright.plans import outputs
from linewright.plans.loading import InvalidInputError, MissingInputError
from linewright.plans.reporting_run import run_strictly
from linewright.sources.csv_records import read_folder_records
from linewright.sources.files import Location
from linewright.sources.scratch import pin
from linewright.sources.warehouse import EXPORTS

_STATUS_BY_EXCEPTION = {
    MissingInputError: "no_input",
    InvalidInputError: "bad_input",
    ConstraintError: "stopped",
}


def run_deliveries(
    spark: SparkSession, folders: Iterable[str], output_dir: str
) -> DataFrame:
    """Process each folder in order; return the run status and export stats per run and export."""

    def run_delivery(run_no: int, folder: str) -> DataFrame:
        try:
            run_strictly(spark, folder, output_dir)
            status = "complete"
        except tuple(_STATUS_BY_EXCEPTION) as error:
            status = _STATUS_BY_EXCEPTION[type(error)]
        export_stats = pin(inspect_exports(spark, output_dir))
        stat_columns = export_stats.drop("export_name").columns
        return export_stats.select(
            lit(run_no).alias("run_no"),
            "export_name",
            lit(status).alias("status"),
            *stat_columns
        )

    return union_all(
        [run_delivery(run_no, folder) for run_no, folder in enumerate(folders, 1)]
    )


def inspect_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each export's data record count and first and last records, or nulls if it is missing.

    Exports are read as an external tool would read them: as plain files at fixed paths, without
    going through a release.
    """
    tables = (outputs.CLEAN, *outputs.EXPORTED_REPORTS)
    folders = map_from_arrays(
        lit(list(tables)), lit(list(map(outputs.export_of, tables)))
    )
    expected = spark.range(1, numPartitions=1).select(
        explode(folders).alias("export_name", "folder")
    )
    exports_dir = Location(spark, output_dir) / EXPORTS
    if exports_dir.exists():
        records = read_folder_records(spark, exports_dir.path)
    else:
        records = spark.createDataFrame(
            [], "file_name string, record_no long, record string"
        )
    is_data = col("record_no") > 0
    sortable_record = when(is_data, struct("file_name", "record_no", "record"))
    export_stats = records.groupBy(
        substring_index("file_name", "/", 1).alias("folder")
    ).agg(
        count_if(is_data).alias("data_records"),
        F.min(sortable_record)["record"].alias("first_record"),
        F.max(sortable_record)["record"].alias("last_record"),
    )
    return expected.join(export_stats, "folder", "left").drop("folder")
