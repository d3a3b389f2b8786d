"""Tests for shuffle volume and disk usage. All data, including malformed files, is synthetic."""

import bz2
import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnotnull, struct

from linewright.distributed import parcels, rows
from linewright.operators.reports import get_top_product_lines, top_products
from linewright.plans import loading, outputs
from linewright.plans.loading import InvalidInputError, read_delivery
from linewright.plans.reporting_run import run_strictly
from linewright.sources import csv_records, csv_tables
from linewright.sources.csv_records import has_file_size_skew, read_folder_records
from linewright.sources.files import Location, relative_file_path
from linewright.sources.scratch import pin
from linewright.sources.warehouse import Warehouse
from tests.awkward_tables import to_csv_text
from tests.support import (
    assert_same_rows,
    keyed,
    make_raw_df,
    raw_line,
    table,
    make_typed_df,
    typed_line,
)

TEXTS = [None, "", " a ", 'é",', "a\r\nb", "\x00", "plain"]


@pytest.fixture
def pinned(monkeypatch):
    """Record the row count of each DataFrame materialized to scratch space during loading."""
    counts = []

    def pin_spy(df):
        materialized_df = pin(df)
        counts.append(materialized_df.count())
        return materialized_df

    for module in (loading, csv_records):
        monkeypatch.setattr(module, "pin", pin_spy)
    return counts


def test_strict_run_does_not_copy_gzipped_input_to_scratch(spark, tmp_path, pinned):
    lines = [raw_line(0, city="a\nb"), *map(raw_line, range(1, 500))]
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    (landing_dir / "sound").mkdir(parents=True)
    (landing_dir / "sound/a.csv.gz").write_bytes(
        gzip.compress(to_csv_text(lines).encode())
    )
    (landing_dir / "b.csv").write_text(to_csv_text([raw_line("x")]))

    with pytest.raises(InvalidInputError, match="b.csv: bad_row_id"):
        run_strictly(spark, str(landing_dir), out_dir)
    assert sum(pinned) < 10
    run_strictly(spark, str(landing_dir / "sound"), out_dir)
    assert sum(pinned) < 20
    assert_same_rows(
        Warehouse(spark, out_dir).read(outputs.RAW).drop("file_id"),
        make_raw_df(spark, *lines),
    )


def test_load_fails_if_file_is_corrupted_after_validation(spark, tmp_path):
    (tmp_path / "a.csv").write_text(to_csv_text([raw_line(1)]))
    delivery = read_delivery(spark, str(tmp_path), wholly=True)
    (tmp_path / "a.csv").write_text(to_csv_text([raw_line("x")]))
    delivery.raise_if_refused()
    with pytest.raises(Exception, match="a.csv: record 1 is damaged"):
        delivery.sound_lines().collect()


def test_compressed_and_uncompressed_files_yield_same_records(
    spark, tmp_path, monkeypatch
):
    content = to_csv_text(
        [raw_line(key, city=text) for key, text in enumerate(TEXTS)], "\r\n"
    )
    compressors = {"a.csv": bytes, "b.csv.gz": gzip.compress, "c.csv.bz2": bz2.compress}
    for name, compress in compressors.items():
        (tmp_path / name).write_bytes(compress(content.encode()))
    expected = keyed(
        read_folder_records(spark, str(tmp_path / "a.csv")), "record_no", "record"
    )
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 0)
    actual = read_folder_records(spark, str(tmp_path)).drop("file_id").collect()
    assert sorted(actual) == [
        (name, *row) for name in compressors for row in sorted(expected.items())
    ]


def test_records_are_shuffled_only_when_file_sizes_are_skewed(spark, tmp_path, capsys):
    cores = spark.sparkContext.defaultParallelism
    for i in range(cores):
        (tmp_path / f"{i}.csv").write_text(to_csv_text([raw_line()]))
    read_delivery(spark, str(tmp_path), wholly=True).parsed.explain()
    assert "Exchange" not in capsys.readouterr().out
    (tmp_path / "large.csv").write_text(to_csv_text([raw_line()] * 100 * cores))
    assert has_file_size_skew(spark, str(tmp_path), isnotnull) == (cores > 2)
    assert not has_file_size_skew(
        spark, str(tmp_path), lambda name: name != "large.csv"
    )


@pytest.mark.parametrize("file_system", ["file:", "file://", "hdfs://host:8020"])
def test_relative_file_path_is_consistent_across_file_systems(
    spark, tmp_path, file_system
):
    files_df = table(
        spark, "file_path string", [(f"{file_system}{tmp_path}/day%202/a+b.csv",)]
    )
    metadata_df = files_df.select(struct("file_path").alias("_metadata"))
    assert (
        metadata_df.select(relative_file_path(Location(spark, tmp_path))).first()[0]
        == "day 2/a+b.csv"
    )


def test_large_sorted_export_shuffles_row_batches_and_writes_identical_files(
    spark, tmp_path, monkeypatch, configure
):
    keys = [key * 37 % 2000 for key in range(2000)]
    lines = [typed_line(key, city=TEXTS[key % len(TEXTS)]) for key in keys]
    materialized_df = pin(make_typed_df(spark, *lines).coalesce(1))
    shuffle_counts = []
    repartition = type(materialized_df).repartitionById

    def repartition_spy(df, *args):
        shuffle_counts.append(df.count())
        return repartition(df, *args)

    def export_and_read(name):
        csv_tables.write_sorted_csv(materialized_df, str(tmp_path / name), "row_id")
        return [file.read_bytes() for file in sorted((tmp_path / name).glob("*.csv"))]

    monkeypatch.setattr(type(materialized_df), "repartitionById", repartition_spy)
    monkeypatch.setattr(csv_tables, "ROWS_PER_FILE", 500)
    small_export = export_and_read("small")
    monkeypatch.setattr(rows, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(parcels, "HELD_BYTES", 150_000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    assert export_and_read("large") == small_export and len(small_export) > 1
    assert shuffle_counts[0] == 2000 and 5 < shuffle_counts[1] < 40


def test_orders_are_counted_only_for_top_products(spark):
    sales = {None: "9", "a": "5.001", "b": "5.004", "c": "4"}
    lines_df = make_typed_df(
        spark,
        *(
            typed_line(product_name=name, sales=amount, order_id=order)
            for name, total in sales.items()
            for order, amount in (("first", total), ("second", "0"))
        ),
    )
    top_lines_df = get_top_product_lines(lines_df, 2)
    assert keyed(top_products(top_lines_df, 4), "product_name", "orders") == {
        None: 2,
        "a": 2,
    }
    assert_same_rows(top_products(top_lines_df, 2), top_products(lines_df, 2))


def test_published_tables_use_zstd_compression(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("keys", spark.range(5, numPartitions=1))
    (file,) = Path(*warehouse.snapshot().paths("keys")).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
