"""Temporary overrides for Spark session settings and the library's size thresholds."""

from contextlib import contextmanager

import pytest

from linewright.distributed import lookup, ordered, rows, similarity
from linewright.operators import baskets
from linewright.sources import csv_records, csv_tables, keyed


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def lowered_limits(spark):
    """Lower size thresholds so small tables exercise the code paths for large, skewed data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(rows, "SMALL_INPUT_BYTES", -1)
        patch.setattr(rows, "ROW_GROUP_BYTES", 0)
        patch.setattr(lookup, "BROADCAST_BYTES", 0)
        patch.setattr(lookup, "ROWS_PER_SALT", 10)
        patch.setattr(ordered, "CROWDED_ROWS", 5)
        patch.setattr(similarity, "CROWDED_TEXTS", 3)
        patch.setattr(baskets, "TILE_PRODUCTS", 3)
        patch.setattr(csv_records, "WHOLE_FILE_BYTES", 1000)
        patch.setattr(csv_tables, "ROWS_PER_FILE", 50)
        patch.setattr(keyed, "FILE_ROWS", 100)
        yield
