"""Split CSV files into records.

Both readers return `(file_id, file_name, record_no, record)`. The header is record 0.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    left,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import ensure_parallelism, union_all
from linewright.functions.csv import (
    has_odd_quotes,
    count_delimiters_in_line,
    split_records,
)
from linewright.sources.files import Location, relative_file_path
from linewright.sources.scratch import pin

FILE_COLUMNS = ("file_id", "file_name")

WHOLE_FILE_BYTES = 48 << 20

_BLOCK_KEY = ("file_id", "block")
_BOM_BYTES = 3
# File extensions that Spark decompresses automatically.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_SPLITTABLE_SUFFIX = ".bz2"


def extract_records(files: DataFrame) -> DataFrame:
    """Split files, given one per row, into records. A file with no records yields one row of nulls."""
    return rebalance_records(_split_contents(ensure_parallelism(files, "file_id")))


def rebalance_records(records: DataFrame) -> DataFrame:
    """Distribute records evenly across partitions for parsing, even if file sizes are skewed."""
    return ensure_parallelism(records, "file_id", "record_no")


def has_file_size_skew(
    spark: SparkSession, folder: str, wanted: Callable[[Column], Column]
) -> bool:
    """Return whether any file matching `wanted` exceeds twice those files' average bytes per core."""
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    bytes_per_core = F.sum("length") / spark.sparkContext.defaultParallelism
    matching_files = files.where(wanted(relative_file_path(Location(spark, folder))))
    return bool(matching_files.agg(F.max("length") > 2 * bytes_per_core).first()[0])


def read_folder_records(
    spark: SparkSession,
    folder: str,
    fields: int | None = None,
    wanted: Callable[[Column], Column] = isnotnull,
) -> DataFrame:
    """Read records from a single file, or recursively from a folder's non-hidden files.

    `file_name` is the path relative to the folder, which `wanted` can filter on, and `file_id` is
    its hash. Small files are read whole, with no shuffle. Large and compressed files are read line
    by line and distributed across tasks, so a single file can be any size, even with line breaks
    inside quotes. In those files, a multiline record that is malformed or whose field count
    differs from `fields` is never assembled; a blank placeholder record replaces it.
    """
    root = Location(spark, folder)
    file_name = relative_file_path(root)
    file_columns = (xxhash64(file_name).alias("file_id"), file_name.alias("file_name"))

    def read(**options: object) -> DataFrame:
        return spark.read.text(folder, recursiveFileLookup=True, **options).where(
            wanted(file_name)
        )

    small_files = read(wholetext=True).where(_is_small_uncompressed_file())
    records = _split_contents(
        small_files.select(*file_columns, col("value").alias("content"))
    )
    lines = read(lineSep="\n").where(~_is_small_uncompressed_file())
    if lines.isEmpty():
        return records
    line_columns = (
        *file_columns,
        when(~_is_compressed(), col("_metadata.file_size")).alias("file_bytes"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
        (octet_length("value") + 1).alias("bytes"),
        has_odd_quotes(col("value")).cast("int").alias("flips"),
    )
    numbered_dfs = []
    if not (splittable := lines.where(_is_splittable())).isEmpty():
        # Materialize the lines, because another scan might split the files into different blocks.
        numbered_dfs.append(
            _number_records(
                pin(_number_lines_within_blocks(splittable.select(*line_columns)))
            )
        )
    if not (unsplittable := lines.where(~_is_splittable())).isEmpty():
        numbered_dfs.append(
            _number_unsplit_records(
                _number_lines_within_blocks(unsplittable.select(*line_columns))
            )
        )
    return records.unionByName(
        _merge_multiline_records(union_all(numbered_dfs), fields)
    )


def _is_compressed() -> Column:
    return col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)


def _is_splittable() -> Column:
    return ~_is_compressed() | col("_metadata.file_name").endswith(_SPLITTABLE_SUFFIX)


def _is_small_uncompressed_file() -> Column:
    return (col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~_is_compressed()


def _split_contents(files: DataFrame) -> DataFrame:
    records = posexplode_outer(split_records(col("content"))).alias(
        "record_no", "record"
    )
    return files.select(*FILE_COLUMNS, records).withColumn(
        "record_no", col("record_no").cast("long")
    )


def _number_lines_within_blocks(lines: DataFrame) -> DataFrame:
    """Add each line's number within its block and the `parity` of the block's preceding quotes.

    `odd_lines` is the block's running count of lines with a parity of 1. A task reads a block's
    lines in order, so it can count them in one pass, avoiding the shuffle and sort that a window
    function would need. Only three numbers per line are sent to Python.
    """

    def compute_running_counts(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        current_block = None
        line_count = 0
        flip_count = 0
        odd_count = 0
        for batch in batches:
            file_ids, blocks, flips = (column.to_numpy() for column in batch)
            line_no, parity, odd_lines = counts = np.zeros((3, len(flips)), np.int64)
            boundaries = np.flatnonzero(np.diff(file_ids) | np.diff(blocks)) + 1
            for start, end in pairwise([0, *boundaries, len(flips)]):
                if (file_ids[start], blocks[start]) != current_block:
                    current_block = (file_ids[start], blocks[start])
                    line_count = 0
                    flip_count = 0
                    odd_count = 0
                block_flips = flips[start:end]
                line_no[start:end] = line_count + np.arange(1, len(block_flips) + 1)
                parity[start:end] = (
                    flip_count + block_flips.cumsum() - block_flips
                ) % 2
                odd_lines[start:end] = odd_count + parity[start:end].cumsum()
                line_count = line_no[end - 1]
                flip_count = flip_count + block_flips.sum()
                odd_count = odd_lines[end - 1]
            yield pa.StructArray.from_arrays(
                list(counts), ["line_no", "parity", "odd_lines"]
            )

    counts_udf = arrow_udf(
        compute_running_counts, "line_no long, parity long, odd_lines long"
    ).asNondeterministic()
    lines_with_counts = lines.withColumn("counts", counts_udf(*_BLOCK_KEY, "flips"))
    return lines_with_counts.select(*lines.columns, "counts.*")


def _number_unsplit_records(lines: DataFrame) -> DataFrame:
    """Like `_number_records`, for files always read as one block, which need no materialization."""
    return lines.withColumns(
        {
            "record_no": col("line_no") - col("odd_lines") - 1,
            "is_start": col("parity") == 0,
            "has_line_feed": lit(True),
        }
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Assign each line the number of the record that it belongs to.

    A line starts a record if an even number of quotes precedes it in the file. A block's starting
    quote parity is unknown when it is read, but its counts cover both cases, and a pass over the
    per-block totals determines which applies.
    """
    file_window = Window.partitionBy("file_id")
    preceding_blocks = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_parity = col("carried_parity")
    odd_lines = col("odd_lines")
    record_start_count = when(carried_parity == 1, odd_lines).otherwise(
        col("line_no") - odd_lines
    )
    # Lines and their line feeds sum to the file size, minus any byte-order mark the reader strips.
    lacks_final_newline = (F.sum("bytes").over(file_window) - col("file_bytes")).isin(
        1, 1 - _BOM_BYTES
    )
    is_last_block = col("block") == F.max("block").over(file_window)
    block_offsets = (
        lines.groupBy(*_BLOCK_KEY)
        .agg(
            F.sum("flips").alias("flips"),
            F.max("line_no").alias("line_no"),
            F.max("odd_lines").alias("odd_lines"),
            F.sum("bytes").alias("bytes"),
            F.max("file_bytes").alias("file_bytes"),
        )
        .withColumn(
            "carried_parity",
            coalesce(F.sum("flips").over(preceding_blocks), lit(0)) % 2,
        )
        .select(
            *_BLOCK_KEY,
            carried_parity,
            coalesce(F.sum(record_start_count).over(preceding_blocks), lit(0)).alias(
                "records_before"
            ),
            when(lacks_final_newline & is_last_block, col("line_no")).alias(
                "unfed_line"
            ),
        )
    )
    return (
        Lookup(block_offsets, _BLOCK_KEY)
        .join(lines)
        .withColumn("record_no", col("records_before") + record_start_count - 1)
        .withColumn("is_start", col("parity") == carried_parity)
        .withColumn("has_line_feed", ~col("line_no").eqNullSafe(col("unfed_line")))
    )


def _merge_multiline_records(lines: DataFrame, fields: int | None) -> DataFrame:
    """Assemble valid multiline records and pass single-line records through.

    Stray quotes would collect all the lines between them in one task, so records are first
    validated line by line. A record with an unclosed quote is replaced by a lone quote character,
    which produces the same parse error.
    """
    line, is_start = col("line"), col("is_start")
    is_end = is_start == (col("flips") == 0)
    ends_in_crlf = is_end & col("has_line_feed") & line.endswith("\r")
    lines = lines.withColumn(
        "line", left(line, length(line) - ends_in_crlf.cast("int"))
    )

    record_key = [*FILE_COLUMNS, "record_no"]
    fragments = pin(lines.where(~(is_start & is_end)))
    delimiter_count = count_delimiters_in_line(line, is_start, is_end)
    is_valid = bool_or(is_end) & (count(delimiter_count) == count("*"))
    if fields is not None:
        is_valid &= F.sum(delimiter_count) == fields - 1
    placeholder = when(~bool_or(is_end), '"').when(~is_valid, "")
    malformed_lookup = Lookup(
        fragments.groupBy(*record_key).agg(placeholder.alias("record")).dropna(),
        record_key,
    )
    sorted_lines = sort_array(collect_list(struct("block", "line_no", "line")))
    multiline_records = (
        malformed_lookup.join(fragments, "anti")
        .groupBy(*record_key)
        .agg(array_join(sorted_lines["line"], "\n").alias("record"))
    )
    single_line_records = lines.where(is_start & is_end).select(
        *record_key, line.alias("record")
    )
    return union_all(
        [single_line_records, pin(multiline_records), malformed_lookup.table]
    )
