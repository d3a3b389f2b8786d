"""Arrow UDF helpers that run this package's NumPy code on executors in size-limited batches."""

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linewright.sources.files import Location
from linewright.sources.scratch import create_app_scratch_folder

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_equipped: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to every executor and limit the Arrow batch size.

    The JVM and Python hold several off-heap copies of each batch. A batch size that is already
    configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    package = Path(__file__).resolve().parents[1]
    # A package imported from an archive has already been distributed via `--py-files`.
    if spark.sparkContext in _equipped or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    target = (
        Location(spark, create_app_scratch_folder(spark))
        / f"{package.name}-{uuid.uuid4().hex}.zip"
    )
    target.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _equipped.add(spark.sparkContext)


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *cols: Column | str
) -> Column:
    """Apply `func` to Arrow batches of `cols` and return the result column."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    prepare_workers(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and run it twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()(*cols)


def apply_text_udf(
    func: Callable[[list[str]], Sequence], return_type: str, text: Column
) -> Column:
    """Apply `func` to chunks of texts, with one result per text. Nulls become empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(chunk), arrow_type) for chunk in iter_text_chunks(texts)]
        )

    return apply_batch_udf(process_batch, return_type, text.cast("string"))


def apply_row_udf(
    func: Callable[..., object], return_type: str, *cols: Column | str
) -> Column:
    """Apply `func` to each row, converting values to Python objects one row at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        rows = zip(*arrays, strict=True)
        return pa.array(
            [func(*(cell.as_py() for cell in row)) for row in rows], arrow_type
        )

    return apply_batch_udf(process_batch, return_type, *cols)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield whole texts in chunks of about `chunk_bytes`. Invalid UTF-8 is decoded as U+FFFD."""
    raw = texts.cast(pa.large_binary())
    sizes = pc.binary_length(raw).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(raw)]
    for start, end in zip(boundaries, boundaries[1:], strict=False):
        yield [
            (text or b"").decode(errors="replace")
            for text in raw[start:end].to_pylist()
        ]
