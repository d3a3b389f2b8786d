"""Queries that inject defects into the ledger to test the quality checks and cleaning logic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col

from linewright.distributed import sampling
from linewright.operators import cleaning, coverage, defects
from linewright.plans import dirty_dataset
from linewright.schema import KEY
from linewright.sources.scratch import create_scratch_folder
from linewright.sources.tables import LEDGER
from linewright.sources.warehouse import Warehouse

MANIFEST_FILE = "defect_manifest.json"


def make_dirty_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger as CSV files with 700 injected defects, along with a defect manifest."""
    output_root = output_dir or create_scratch_folder(spark)
    manifest_path = f"{output_root}/{MANIFEST_FILE}"
    return dirty_dataset.make_dirty_dataset(
        spark, LEDGER.path(data_dir), output_root, manifest_path
    )


def defect_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dirty dataset's manifest and return it with one row per defect type."""
    manifest_path = f"{output_dir or create_scratch_folder(spark)}/{MANIFEST_FILE}"
    dirty_dataset.write_manifest(LEDGER.read(spark, data_dir), manifest_path)
    return dirty_dataset.read_manifest(spark, manifest_path)


def inject_defects_by_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject defects into a fixed fraction of ledger lines; write the result and a defect log."""
    return dirty_dataset.corrupt_by_rate(
        LEDGER.read(spark, data_dir), Warehouse(spark, output_dir)
    )


def inject_clean_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the injected defects that remain in each column after loading and cleaning."""
    return dirty_dataset.check_round_trip(
        LEDGER.read(spark, data_dir), Warehouse(spark, output_dir)
    )


def check_detection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each defect type is detected by the checks and repaired by cleaning."""
    return coverage.measure_detection_coverage(LEDGER.read(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, count: int = 60) -> DataFrame:
    """Return a deterministic sample of exactly `count` ledger lines with positive sales."""
    return sampling.sample_rows(
        LEDGER.read(spark, data_dir).where(col("sales") > 0), KEY, count
    )


def sample_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 1%, rounded up, of each region's ledger lines with positive sales."""
    eligible = LEDGER.read(spark, data_dir).where(col("sales") > 0)
    lines = eligible.select(KEY, "order_id", "region", "sales")
    return sampling.stratified_sample(
        lines, KEY, ["region"], lambda size: ceil(size / 100)
    )


def stage_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ledger to the raw schema without injecting defects."""
    return cleaning.to_raw_schema(LEDGER.read(spark, data_dir))


def inject_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as raw lines, with some sales, quantities and discounts negated."""
    return _with_defects(spark, data_dir, defects.NEGATIVE_VALUE_DEFECTS)


def inject_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as raw lines, with some sales formatted as dollar amounts."""
    return _with_defects(spark, data_dir, defects.CURRENCY_DEFECTS)


def inject_null_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as raw lines, with null markers in some names, postal codes and states."""
    return _with_defects(spark, data_dir, defects.NULL_MARKER_DEFECTS)


def inject_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as raw lines, with some dates in alternative formats."""
    return _with_defects(spark, data_dir, defects.DATE_FORMAT_DEFECTS)


def inject_label_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as raw lines, with some labels whitespace-padded and lowercased."""
    return _with_defects(spark, data_dir, defects.LABEL_DEFECTS)


def inject_id_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as raw lines, with some IDs whitespace-padded and lowercased."""
    return _with_defects(spark, data_dir, defects.ID_DEFECTS)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as raw lines, with some lines duplicated."""
    return _with_defects(spark, data_dir, defects.DUPLICATE_DEFECTS)


def _with_defects(
    spark: SparkSession, data_dir: str, kinds: Sequence[defects.Defect]
) -> DataFrame:
    return defects.dirty_rows(defects.inject_exact(LEDGER.read(spark, data_dir), kinds))
