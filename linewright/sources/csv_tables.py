"""Lossless CSV writers.

By default, Spark trims values, escapes with a backslash and conflates null with the empty string.
These writers preserve whitespace, escape quotes by doubling them, and write null as an empty field
and the empty string as `""`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, regexp_extract

from linewright.distributed.keys import search_sorted
from linewright.distributed.parcels import repartition_packed
from linewright.distributed.sampling import DEFAULT_SEED, draw, sampling_threshold
from linewright.functions.csv import WRITE_DIALECT
from linewright.sources.files import Location

# Files with this many typical rows are small enough to be reloaded without a shuffle.
ROWS_PER_FILE = 100_000

# Part file numbers have five digits. Beyond that, file names no longer sort in partition order.
MAX_PARTITIONS = 100_000

_SAMPLES_PER_PARTITION = 16
# Spark's file names contain the task's partition ID and the file's index within that task.
_PART_FILE_PATTERN = r"part-([0-9]+)-.*c([0-9]+)\.csv"


def write_csv(
    df: DataFrame,
    output_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
    compression: str | None = None,
) -> None:
    """Write unordered CSV files with headers to `output_dir`, which must contain no files.

    Set `rows_per_file` to 0 for no limit.
    """
    if Location(df.sparkSession, output_dir).holds_files():
        raise FileExistsError(f"{output_dir} is not empty")
    writer = df.write.options(**WRITE_DIALECT, maxRecordsPerFile=rows_per_file)
    writer.mode("append").csv(
        output_dir, header=True, lineSep="\n", compression=compression
    )


def write_sorted_csv(stored: DataFrame, output_dir: str, key: str) -> DataFrame:
    """Write a materialized table as CSV with headers, globally sorted by `key` in file name order.

    `output_dir` must contain no files. Returns the row `count` of each range partition (`part`);
    see `with_row_offsets`.
    """
    row_count = stored.count()
    num_partitions = min(row_count // ROWS_PER_FILE + 1, MAX_PARTITIONS)
    bounds = []
    if num_partitions > 1:
        is_sampled = draw(DEFAULT_SEED, "parts", key) <= sampling_threshold(
            _SAMPLES_PER_PARTITION * num_partitions / row_count
        )
        sample = sorted(
            row[key] for row in stored.where(is_sampled).select(key).collect()
        )
        bounds = [
            sample[len(sample) * partition_id // num_partitions]
            for partition_id in range(1, num_partitions)
            if sample
        ]
    partition_id = search_sorted(bounds, stored, key)
    sorted_df = repartition_packed(
        stored, num_partitions, partition_id
    ).sortWithinPartitions(key)
    write_csv(sorted_df, output_dir, ROWS_PER_FILE)
    return stored.groupBy(partition_id.alias("part")).count()


def with_row_offsets(records: DataFrame, partition_counts: DataFrame) -> DataFrame:
    """Add `rows_before`, the number of rows in the files preceding `file_name` in a sorted export.

    There are at most `MAX_PARTITIONS` partitions, which bounds the window and broadcast sizes.
    """
    partition_id, file_index = (
        regexp_extract("file_name", _PART_FILE_PATTERN, n).cast("long") for n in (1, 2)
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = broadcast(
        partition_counts.select("part", offset.alias("start"))
    )
    joined = records.withColumn("part", partition_id).join(partition_offsets, "part")
    return joined.withColumn("rows_before", col("start") + file_index * ROWS_PER_FILE)


def write_report_csv(
    report: DataFrame, output_dir: str, sort_columns: Sequence[Column | str]
) -> None:
    """Write an aggregated report to an empty directory as one sorted CSV file with a header."""
    write_csv(
        report.repartition(1).sortWithinPartitions(*sort_columns),
        output_dir,
        rows_per_file=0,
    )
