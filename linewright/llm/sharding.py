"""A seeded global shuffle of a table into shards balanced by row count.

This is the two-pass external shuffle of Rao (1961) and Sandelius (1962). The first pass uses a
seeded hash to partition the records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets then gives a uniformly random
permutation without a global sort.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from linewright.distributed.ordered import SortedGroups
from linewright.functions.numbers import integer_sum
from linewright.llm.records import (
    DIGEST,
    ROW,
    DistinctRowIndex,
    estimate_row_bytes,
    unpack_rows,
)
from linewright.llm.workers import BATCH_BYTES, prepare_workers


def shuffle_into_shards(
    records: DataFrame, num_shards: int, seed: int = 42, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Add each record's `shard`, its `slot` in the shard (consecutive from 0) and its `bucket`.

    Shard row counts differ by at most one. The result depends only on the records and the
    arguments, not on partitioning or retries. Records containing nulls are kept. Duplicates are
    bucketed independently, so even a very large group of them causes no skew. Records are never
    split, regardless of size. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    row_index = DistinctRowIndex(records, bytes=estimate_row_bytes(records))
    num_rows, total_bytes = row_index.table.agg(
        integer_sum("copies"), integer_sum(col("copies") * col("bytes"))
    ).first()
    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    bucket = pmod(xxhash64(lit(seed), *DIGEST, "copy"), lit(num_buckets)).cast("int")
    bucket_counts = (
        SortedGroups.of(
            row_index.entries().groupBy(bucket.alias("bucket")).count(), [], ["bucket"]
        )
        .with_totals(count=col("count"))
        .rows
    )
    shard_ids = np.arange(num_shards)
    shard_starts = shard_ids * (num_rows // num_shards) + np.minimum(
        shard_ids, num_rows % num_shards
    )

    def shuffle_bucket(key: tuple, rows: pa.Table, counts: pa.Table) -> pa.Table:
        if counts["count"].to_pylist() != [len(rows)]:
            raise ValueError(
                "the records changed between two reads; store them before sharding"
            )
        bucket_id = key[0].as_py()
        # Sort first so the permutation doesn't depend on the nondeterministic input order.
        sorted_indices = pc.sort_indices(
            rows, [(name, "ascending") for name in (*DIGEST, "copy")]
        )
        permutation = fisher_yates(
            len(rows), np.random.default_rng([seed % 2**64, bucket_id])
        )
        position = counts["running_count"][0].as_py() + np.arange(-len(rows), 0)
        shard = np.searchsorted(shard_starts, position, side="right") - 1
        result = pa.table(
            {
                ROW: rows[ROW].take(sorted_indices.take(permutation)),
                "shard": shard.astype(np.int32),
                "slot": position - shard_starts[shard],
                "bucket": np.full(len(rows), bucket_id, np.int32),
            }
        )
        pa.default_memory_pool().release_unused()
        batch_rows = max(1, len(result) * BATCH_BYTES // result.nbytes)
        return pa.Table.from_batches(result.to_batches(batch_rows))

    prepare_workers(records.sparkSession)
    bucketed = row_index.rows().withColumn("bucket", bucket)
    assignment_schema = StructType.fromDDL("shard int, slot long, bucket int")
    # Assign buckets to partitions round-robin, since hashing so few keys would cause skew.
    num_partitions = min(
        num_buckets, int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shuffled = (
        bucketed.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .cogroup(
            bucket_counts.repartitionById(num_partitions, "bucket").groupBy("bucket")
        )
        .applyInArrow(
            shuffle_bucket, StructType([bucketed.schema[ROW], *assignment_schema])
        )
    )
    return unpack_rows(
        shuffled, **{name: col(name) for name in assignment_schema.names}
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of `shuffle_into_shards`, and return a DataFrame that reads it back.

    Each bucket becomes one file, `shard=<n>/bucket=<m>/*.parquet`, in each shard it overlaps.
    Reading a shard's files in ascending bucket order yields its records in slot order.
    `output_dir` must not already exist.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "bucket", "slot")
    sorted_df.write.partitionBy("shard", "bucket").parquet(
        output_dir, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(count)`."""
    permutation = list(range(count))
    swap_indices = rng.integers(np.arange(count), count)
    for i, j in enumerate(swap_indices.tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation
