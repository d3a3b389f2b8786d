"""Streaming ingestion of CSV files, deduplicated by content digest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from linewright.distributed.lookup import Lookup
from linewright.operators.loading import (
    content_digest,
    is_accepted,
    validate_parsed_files,
    parse_records,
    extract_parsed_lines,
)
from linewright.plans import outputs
from linewright.sources.csv_records import extract_records
from linewright.sources.keyed import KeyedTable
from linewright.sources.scratch import pin
from linewright.sources.warehouse import Release, Snapshot
from linewright.streaming.runner import StreamJob

DELIVERIES_TABLE = KeyedTable("deliveries", ("digest",))


def csv_ingest(files: DataFrame) -> StreamJob:
    """Append lines from deduplicated files to the raw table, and quarantine rejected files whole."""
    return StreamJob("csv_ingest", files, _ingest_batch)


def read_ingested_contents(snapshot: Snapshot) -> DataFrame:
    """Return one row per distinct file content received, with its delivery count and load result."""
    return (
        snapshot.read(DELIVERIES_TABLE.name)
        .groupBy("digest")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.sum("deliveries").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("accepted").alias("accepted"),
            F.sum("rows_loaded").alias("rows_loaded"),
        )
        .drop("digest")
    )


def _ingest_batch(release: Release, files: DataFrame) -> None:
    deliveries = pin(
        files.groupBy(F.hex(content_digest()).alias("digest")).agg(
            F.min("file_id").alias("file_id"),
            count("*").alias("deliveries"),
            F.min("received_at").alias("received_at"),
        )
    )
    null_result_columns = {
        "accepted": lit(None).cast("boolean"),
        "rows_loaded": lit(None).cast("long"),
    }
    deliveries_slice = DELIVERIES_TABLE.excerpt(
        release, deliveries.withColumns(null_result_columns), ["digest"]
    )
    new_file_ids = Lookup(
        deliveries.join(deliveries_slice.matching, "digest", "anti").select("file_id"),
        ["file_id"],
    )
    parsed_records = pin(
        parse_records(extract_records(new_file_ids.join(files, "semi")))
    )
    validation_results = Lookup(
        validate_parsed_files(parsed_records).drop("file_name"), ["file_id"]
    )
    load_results = validation_results.table.select(
        "file_id",
        is_accepted().alias("accepted"),
        when(is_accepted(), col("data_records")).otherwise(0).alias("rows_loaded"),
    )
    rows_to_append = {
        outputs.RAW: extract_parsed_lines(
            validation_results.join(parsed_records).where(is_accepted())
        ),
        outputs.REJECTED_FILES: validation_results.join(files).where(~is_accepted()),
    }
    release.write_all({}, append=rows_to_append)
    deliveries_slice.add(pin(deliveries.join(load_results, "file_id", "left")))
