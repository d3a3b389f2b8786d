"""Validate incoming CSV files and parse their records into raw line items.

Loading is all-or-nothing per file. Only structure and keys are validated; all other values are
preserved verbatim for downstream data quality checks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    least,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
)

from linewright.distributed.lookup import Lookup
from linewright.functions import csv
from linewright.functions.logic import first_matching_name
from linewright.schema import KEY, LINE_COLUMNS
from linewright.sources.csv_records import FILE_COLUMNS, extract_records

ACCEPTED_STATUSES = ("loaded", "empty")


def parse_records(records: DataFrame) -> DataFrame:
    """Add error flags and parse data records with a valid field count into the `line` struct."""
    is_data = col("record_no") > 0
    record = col("record")
    flagged = records.withColumns(
        {
            "open_quote": csv.has_odd_quotes(record),
            "bad_count": is_data & ~csv.has_fields(record, len(LINE_COLUMNS)),
            "bad_key": is_data & ~csv.has_integer_key(record),
        }
    )
    line = when(is_data & ~col("bad_count"), csv.parse_record(record, LINE_COLUMNS))
    return flagged.withColumn("line", line).drop("record")


def fail_on_malformed_records(parsed: DataFrame) -> DataFrame:
    """Wrap `parse_records` output so that evaluating `line` raises for a malformed record."""
    is_malformed = col("open_quote") | col("bad_count") | col("bad_key")
    error = raise_error(
        format_string("%s: record %d is damaged", "file_name", "record_no")
    )
    return parsed.withColumn("line", when(is_malformed, error).otherwise(col("line")))


def validate_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its status, data record count and first bad record number.

    An unclosed quote makes record boundaries unreliable, so both numbers are null for that file.
    """
    return validate_parsed_files(parse_records(records))


def validate_parsed_files(parsed: DataFrame) -> DataFrame:
    """Like `validate_files`, but take the output of `parse_records`."""
    file_stats = parsed.groupBy(*FILE_COLUMNS).agg(
        (count_if("open_quote") == 0).alias("closed"),
        count_if(col("record_no") > 0).alias("data_records"),
        F.min(when(col("bad_count"), col("record_no"))).alias("first_bad_count"),
        F.min(when(col("bad_key"), col("record_no"))).alias("first_bad_key"),
    )
    has_balanced_quotes = col("closed")
    first_bad_record = least("first_bad_count", "first_bad_key")
    status = first_matching_name(
        {
            "open_quote": ~has_balanced_quotes,
            "bad_field_count": col("first_bad_count") == first_bad_record,
            "bad_row_id": first_bad_record.isNotNull(),
            "empty": col("data_records") == 0,
            "loaded": lit(True),
        }
    )
    return file_stats.select(
        *FILE_COLUMNS,
        status.alias("status"),
        when(has_balanced_quotes, col("data_records")).alias("data_records"),
        when(has_balanced_quotes, first_bad_record).alias("first_bad_record"),
    )


def is_accepted() -> Column:
    """Check whether a `validate_files` row has an accepted status."""
    return col("status").isin(*ACCEPTED_STATUSES)


def extract_raw_lines(records: DataFrame) -> DataFrame:
    """Return `file_id` and the raw columns, mapped by position, for data records of valid files."""
    line = csv.parse_record(col("record"), LINE_COLUMNS)
    return extract_parsed_lines(records.withColumn("line", line))


def extract_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Like `extract_raw_lines`, but take the output of `parse_records`."""
    lines = parsed.where(col("record_no") > 0).select("file_id", "line.*")
    return lines.withColumn(KEY, col(KEY).try_cast("long"))


def content_digest() -> Column:
    """Hash file content with SHA-256 to avoid shuffling it. Null content is treated as empty."""
    return unhex(sha2(coalesce("content", lit("")), 256))


def audit_files(files: DataFrame) -> DataFrame:
    """Run `validate_files` and add `duplicate_of`: the first file with equal non-empty content."""
    digests = files.where(col("content") != "").select(
        "file_id", content_digest().alias("digest")
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("file_id").alias("duplicate_of"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    duplicates = (
        Lookup(originals, ["digest"])
        .join(digests)
        .where(col("duplicate_of") < col("file_id"))
        .select("file_id", "duplicate_of")
    )
    return validate_files(extract_records(files)).join(duplicates, "file_id", "left")
