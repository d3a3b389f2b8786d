"""Ingest CSV files from a landing folder into the raw table.

Every file in the folder is treated as input, regardless of name, depth or size, and is either
loaded or rejected with a reason. Empty files contribute no rows. Files are split and parsed once;
the validation results and the raw table both derive from that materialized result. All-or-nothing
loads skip this materialization: the files are validated first and parsed only if all are valid.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, isnotnull, lit, xxhash64
from pyspark.sql.types import StringType, StructType

from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import coalesce_if_small, union_all
from linewright.functions.logic import any_of
from linewright.operators.loading import (
    fail_on_malformed_records,
    is_accepted,
    validate_parsed_files,
    parse_records,
    extract_parsed_lines,
)
from linewright.plans import outputs
from linewright.schema import KEY, LINE_COLUMNS, RAW_SCHEMA
from linewright.sources.csv_records import (
    rebalance_records,
    has_file_size_skew,
    read_folder_records,
    extract_records,
)
from linewright.sources.files import Location
from linewright.sources.scratch import pin, scratch_scope
from linewright.sources.tables import CSV_FILES
from linewright.sources.warehouse import Release

HIDDEN_NAME_STATUS = "hidden_name"

_TABLE_SUFFIX = ".parquet"
_MAX_ERROR_EXAMPLES = 5


class MissingInputError(FileNotFoundError):
    """Raised when the landing folder is missing or contains no input files."""


class InvalidInputError(ValueError):
    """Raised when an all-or-nothing load encounters an invalid file or value."""


@dataclass(frozen=True)
class Delivery:
    """Parsed records from a landing folder, with one validation result per file."""

    parsed: DataFrame
    verdicts: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.verdicts.where(~is_accepted())

    def sound_lines(self, stored_rejections: DataFrame | None = None) -> DataFrame:
        """Return `file_id` and the raw columns, excluding rows from rejected files."""
        rejected_files = (
            pin(self.refused) if stored_rejections is None else stored_rejections
        )
        rejected_lookup = Lookup(
            rejected_files.select("file_id"), ["file_id"], stored=True
        )
        return extract_parsed_lines(rejected_lookup.join(self.parsed, "anti"))

    def raise_if_refused(self) -> None:
        """Raise `InvalidInputError` if any file was rejected."""
        if files := self.refused.orderBy("file_name").take(_MAX_ERROR_EXAMPLES):
            raise InvalidInputError(
                ", ".join(f"{file.file_name}: {file.status}" for file in files)
            )


def read_delivery(
    spark: SparkSession,
    folder: str,
    own_output: Location | None = None,
    wholly: bool = False,
) -> Delivery:
    """Parse and validate all files in a folder, excluding those under `own_output`.

    If the folder contains the `CSV_FILES` table, its rows are also ingested and other tables are
    skipped. Spark can't read hidden files such as `_a.csv`, so they are rejected with
    `HIDDEN_NAME_STATUS`.

    Set `wholly` for an all-or-nothing load. Only the validation results are then materialized.
    Lines are read directly from the files, and that read fails if it finds a malformed record.
    """
    root = Location(spark, folder)
    if not root.exists():
        raise MissingInputError(f"there is no input folder {folder}")
    if own_output is not None and own_output.full_name() == root.full_name():
        raise ValueError("the output folder must not be the input folder itself")
    sources, excluded = [], []
    if Location(spark, CSV_FILES.path(folder)).exists():
        sources.append(extract_records(CSV_FILES.read(spark, folder)))
        excluded = [name for name in root.names() if name.endswith(_TABLE_SUFFIX)]
    if own_output is not None and own_output.full_name().startswith(
        f"{root.full_name()}/"
    ):
        excluded.append(own_output.full_name().removeprefix(f"{root.full_name()}/"))

    def is_input_file(name: Column) -> Column:
        prefix_matches = (
            concat(name, lit("/")).startswith(f"{path}/") for path in excluded
        )
        return ~any_of([lit(False), *prefix_matches])

    hidden = []
    if _contains_data_files(root, {(root / name).path for name in excluded}):
        prefixes = tuple(f"{path}/" for path in excluded)
        hidden = sorted(
            {name for name in root.hidden_files() if not name.startswith(prefixes)}
        )
        records = read_folder_records(spark, folder, len(LINE_COLUMNS), is_input_file)
        sources.append(
            rebalance_records(records)
            if has_file_size_skew(spark, folder, is_input_file)
            else records
        )
    if not sources:
        raise MissingInputError(f"{folder} holds no file")

    parsed = parse_records(union_all(sources))
    if wholly:
        validation_results = pin(validate_parsed_files(parsed))
        parsed = fail_on_malformed_records(parsed)
    else:
        parsed = pin(parsed)
        validation_results = validate_parsed_files(coalesce_if_small(parsed))
    if hidden:
        names = spark.range(1).select(explode(lit(hidden)).alias("file_name"))
        hidden_results = names.withColumns(
            {"file_id": xxhash64("file_name"), "status": lit(HIDDEN_NAME_STATUS)}
        )
        validation_results = union_all([validation_results, hidden_results])
    return Delivery(parsed, validation_results)


def load_folder(release: Release, folder: str) -> DataFrame:
    """Load valid files into the raw table and record the rejected files. Returns the raw table."""
    with scratch_scope(release.root.spark):
        return store_delivery(
            release, read_delivery(release.root.spark, folder, release.root)
        )


def store_delivery(release: Release, delivery: Delivery) -> DataFrame:
    """Write the same tables as `load_folder` from an existing `Delivery`."""
    rejected_files = release.write(outputs.REJECTED_FILES, delivery.refused)
    return release.write(outputs.RAW, delivery.sound_lines(rejected_files))


def read_csv(
    spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Read a CSV file or folder with headers into the raw or typed schema, failing fast.

    Any malformed record or failed cast raises `InvalidInputError` eagerly, regardless of which
    columns the caller later selects.
    """
    delivery = read_delivery(spark, path)
    delivery.raise_if_refused()
    lines = extract_parsed_lines(delivery.parsed)
    casts = {field.name: col(field.name).try_cast(field.dataType) for field in schema}
    checked_columns = [
        f.name for f in schema if f.name != KEY and f.dataType != StringType()
    ]
    if checked_columns:
        cast_failed = any_of(
            casts[name].isNull() & isnotnull(name) for name in checked_columns
        )
        if example := lines.where(cast_failed).select(KEY, *checked_columns).first():
            raise InvalidInputError(
                f"a value doesn't fit its column in {example.asDict()}"
            )
    return lines.select(*(expr.alias(name) for name, expr in casts.items()))


def _contains_data_files(place: Location, excluded_paths: set[str]) -> bool:
    """Return whether the location contains any file other than empty markers like `_SUCCESS`."""
    if place.path in excluded_paths:
        return False
    if place.is_folder():
        return any(
            _contains_data_files(place / name, excluded_paths) for name in place.names()
        )
    return place.size() > 0 or not place.path.rpartition("/")[2].startswith(("_", "."))
