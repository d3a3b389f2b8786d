"""Working space in the shared folder that `spark.checkpoint.dir` names.

Intermediate results are written there, not kept on executors, so losing an executor never
loses them. What an application wrote is removed when it ends.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from linewright.sources.files import Location, ManagedFolder

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that all executors can access, and return its path."""
    scope = _scope.get()
    return scope.new_folder().path if scope else create_app_scratch_folder(spark)


def create_app_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that lasts until application exit, outliving any `scratch_scope`."""
    folder = Location(spark, _get_checkpoint_root(spark)).new_folder()
    folder.remove_on_exit()
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams don't accumulate them."""
    folder = Location(spark, _get_checkpoint_root(spark)).new_folder()
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def pin(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in scratch space, truncating its lineage.

    Unlike an RDD checkpoint, the table is columnar and gives the planner size statistics.
    """
    return write_table(df, create_scratch_folder(df.sparkSession))


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` and yield a function that materializes a single result outside it."""
    result_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        yield lambda result: write_table(result, result_folder)


def write_table(
    df: DataFrame, empty_folder: str, compression: str | None = None
) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("append").parquet(empty_folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(empty_folder)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a fallback temp folder for local sessions, without changing the session config."""
    folder = tempfile.mkdtemp(prefix="linewright-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()
