"""Shuffle wide rows as compressed Parquet batches.

Spark's row-based shuffle format is several times larger than the same data in columnar form.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

from linewright.distributed.rows import is_small

# A task flushes its buffered batches whenever they reach this size.
HELD_BYTES = 48 << 20

# With more partitions, scattered rows would form batches too small to offset their header overhead.
MAX_PACKED_PARTITIONS = 4096


def repartition_packed(df: DataFrame, num_partitions: int, part: Column) -> DataFrame:
    """Repartition like `df.repartitionById`, but shuffle fewer bytes. `part` must not be null."""
    if is_small(df) or num_partitions > MAX_PACKED_PARTITIONS:
        return df.repartitionById(num_partitions, part)

    def serialize_by_partition(
        buffer: list[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).combine_chunks()
        partition_ids = table["_part"].to_numpy()
        rows = table.drop_columns("_part")
        order = np.argsort(partition_ids, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        ):
            sink = pa.BufferOutputStream()
            options = {
                "compression": "zstd",
                "write_statistics": False,
                "store_schema": False,
            }
            pq.write_table(rows.take(indices), sink, **options)
            blob = sink.getvalue().to_pybytes()
            yield pa.RecordBatch.from_pydict(
                {"part": partition_ids[indices[:1]], "rows": [blob]}
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= HELD_BYTES:
                yield from serialize_by_partition(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from serialize_by_partition(buffer)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["rows"]:
                yield from pq.ParquetFile(blob.as_buffer()).iter_batches(
                    use_threads=False
                )

    packed = df.withColumn("_part", part.cast("int")).mapInArrow(
        pack, "part int, rows binary"
    )
    return packed.repartitionById(num_partitions, "part").mapInArrow(unpack, df.schema)
