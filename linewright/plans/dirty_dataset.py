"""Generate deliberately corrupted datasets from typed lines and record the injected defects."""

import json
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, explode, lit

from linewright.distributed.sampling import DEFAULT_SEED
from linewright.functions.logic import explode_named_rows
from linewright.operators import defects as injection
from linewright.operators.cleaning import clean_orders, to_raw_schema
from linewright.operators.coverage import compare_tables
from linewright.operators.defects import RATE_BASE, STANDARD_DEFECTS, Defect
from linewright.plans.loading import load_folder, read_csv
from linewright.plans.settings import require_settings
from linewright.schema import CSV_HEADERS, FRACTION_TYPE, TYPED_SCHEMA
from linewright.sources.csv_tables import write_csv
from linewright.sources.files import Location
from linewright.sources.warehouse import Release, Warehouse

DIRTY_CSV = "dirty_orders_csv"
DIRTY_TABLE = "dirty_orders"
DEFECT_LOG = "defect_log"

MANIFEST_SCHEMA = (
    "seed bigint, source_rows bigint, dirty_rows bigint, defect_types bigint, "
    "defect_instances bigint, defects_by_type map<string, bigint>"
)


def make_dirty_dataset(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    manifest_path: str,
    seed: int = DEFAULT_SEED,
    defects: Sequence[Defect] = STANDARD_DEFECTS,
) -> DataFrame:
    """Inject defects into typed lines and write them as CSV files with a JSON manifest.

    The input is a Parquet table or a `.csv` spreadsheet export with ISO dates. Returns one row
    per source line, with the values written and the number of `copies`.
    """
    require_settings(
        input_path=input_path, output_dir=output_dir, manifest_path=manifest_path
    )
    if input_path.endswith(".csv"):
        typed = read_csv(spark, input_path, TYPED_SCHEMA)
    else:
        typed = spark.read.schema(TYPED_SCHEMA).parquet(input_path)
    injected = injection.inject_exact(typed, defects, seed)
    with Warehouse(spark, output_dir).release() as release:
        _write_dirty_csv(release, injected)
    write_manifest(typed, manifest_path, seed, defects)
    return injected.drop(injection.DEFECT_TYPES_COLUMN)


def write_manifest(
    typed: DataFrame,
    path: str,
    seed: int = DEFAULT_SEED,
    defects: Sequence[Defect] = STANDARD_DEFECTS,
) -> None:
    """Write the requested defects and input/output row counts for an exact-count injection."""
    source_rows = typed.count()
    duplicate_count = sum(
        min(defect.count, source_rows) for defect in defects if defect.damage is None
    )
    requested_counts = {defect.name: defect.count for defect in defects}
    manifest = dict(
        seed=seed,
        source_rows=source_rows,
        dirty_rows=source_rows + duplicate_count,
        defect_types=len(requested_counts),
        defect_instances=sum(requested_counts.values()),
        defects_by_type=requested_counts,
    )
    Location(typed.sparkSession, path).write_text(json.dumps(manifest) + "\n")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest as one row per defect type."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(path)
    return manifest.select(
        explode("defects_by_type").alias("defect_type", "instances"),
        *manifest.drop("defects_by_type").columns,
    )


def corrupt_by_rate(
    typed: DataFrame,
    warehouse: Warehouse,
    seed: int = DEFAULT_SEED,
    defects: Sequence[Defect] = STANDARD_DEFECTS,
) -> DataFrame:
    """Inject defects by rate, write the raw table and defect log, and return counts per type."""
    injected = injection.inject_by_rate(typed, defects, seed)
    with warehouse.release() as release:
        _, defect_log = release.write_all(
            {
                DIRTY_TABLE: injection.dirty_rows(injected),
                DEFECT_LOG: injection.build_defect_log(injected),
            }
        )
    defect_metrics = {
        defect.name: (
            lit(Decimal(defect.count) / RATE_BASE).cast(FRACTION_TYPE),
            count_if(defect.can_hit()),
        )
        for defect in defects
    }
    return (
        typed.agg(
            explode_named_rows(["defect_type", "rate", "eligible_rows"], defect_metrics)
        )
        .join(defect_log.groupBy("defect_type").count(), "defect_type", "left")
        .withColumnRenamed("count", "injected_rows")
        .fillna(0, "injected_rows")
    )


def check_round_trip(
    typed: DataFrame, warehouse: Warehouse, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject defects, write to CSV, reload and clean, then compare with the cleaned originals."""
    with warehouse.release() as release:
        export_dir = _write_dirty_csv(release, injection.inject_exact(typed, seed=seed))
        raw = load_folder(release, export_dir)
    return compare_tables(clean_orders(raw), clean_orders(to_raw_schema(typed)))


def _write_dirty_csv(release: Release, injected: DataFrame) -> str:
    export_dir = release.export(DIRTY_CSV)
    write_csv(injection.dirty_rows(injected).toDF(*CSV_HEADERS), export_dir)
    return export_dir
