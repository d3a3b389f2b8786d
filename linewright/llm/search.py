"""Exact top-k search by inner product over integer vectors, with a KD-tree per shard.

The candidates are dealt into shards and the queries into blocks, both of bounded size, and a task
searches one shard's tree for one block. Nothing is broadcast, so both sets may grow. The shards
are visited in waves of growing size. Each wave hands every query's kth score on to the next,
where it prunes boxes from the start and keeps all but a few hits out of the shuffle.
"""

import math
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from linewright.distributed.rows import top_n_per_group
from linewright.llm.kdtree import KDTree
from linewright.llm.records import named
from linewright.llm.workers import prepare_workers
from linewright.sources.scratch import pin

WAVE_GROWTH = 8

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("number", "query_id", "id", "score")]
)
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Each component `x` as `floor(scale * x)`; null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 8192,
    block_rows: int = 4096,
    leaf_size: int = 128,
) -> DataFrame:
    """`query_id`, `rank` from 1, candidate id and `score` of each query's `k` best candidates.

    Both tables hold integer ids and integer vectors; see `quantized`. Ties go to the smaller id.
    With `skip_own_id`, no row with the query's id is a candidate for it.

    Rows with a null id, vector or component take no part. A shorter vector counts as padded with
    zeros. Repeated candidates each take a rank, and each query row gets its own ranking. Scores
    beyond a long count as its limits. If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points, shards = _partition_vectors(
        candidates, id_column, vector_column, shard_rows, "shard"
    )
    asking, blocks = _partition_vectors(
        queries, id_column, vector_column, block_rows, "block"
    )

    def search_cell(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return _HITS_SCHEMA.empty_table()
        vectors, stored = _to_exact_matrices(asked["vector"], shard["vector"])
        tree = KDTree(shard["id"].to_numpy(), stored, leaf_size)
        floors = asked["floor"].fill_null(_INT64_INFO.min).to_numpy()
        floors = np.where(
            floors == _INT64_INFO.min, -math.inf, floors.astype(stored.dtype)
        )
        own_ids = asked["id"].to_numpy()
        rows, ids, scores = tree.search(
            vectors, k, floors, own_ids if skip_own_id else None
        )
        as_longs = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        return pa.table(
            [asked["number"].take(rows), own_ids[rows], ids, as_longs],
            schema=_HITS_SCHEMA,
        )

    def search_wave(asked: DataFrame, first: int, last: int) -> DataFrame:
        in_wave = points.where(col("shard").between(first, last))
        return (
            asked.withColumn("shard", _explode_range(first, last))
            .groupBy("shard", "block")
            .cogroup(
                in_wave.withColumn("block", _explode_range(0, blocks - 1)).groupBy(
                    "shard", "block"
                )
            )
            .applyInArrow(
                search_cell, ", ".join(f"{name} long" for name in _HITS_SCHEMA.names)
            )
        )

    def best_of(hits: DataFrame) -> DataFrame:
        return top_n_per_group(hits, ["number"], [desc("score"), asc("id")], k, "rank")

    prepare_workers(queries.sparkSession)
    best = best_of(
        search_wave(asking.withColumn("floor", lit(None).cast("long")), 0, 0)
    )
    for first in takewhile(
        lambda shard: shard < shards, (WAVE_GROWTH**wave for wave in count())
    ):
        best = pin(best)
        floors = best.where(col("rank") == k).select(
            "number", col("score").alias("floor")
        )
        last = min(first * WAVE_GROWTH, shards) - 1
        hits = search_wave(asking.join(floors, "number", "left"), first, last)
        best = best_of(best.drop("rank").unionByName(hits))
    return best.select("query_id", "rank", col("id").alias(id_column), "score")


def _partition_vectors(
    rows: DataFrame, id_column: str, vector_column: str, part_rows: int, part: str
) -> tuple[DataFrame, int]:
    """The usable rows, numbered and dealt into parts of about `part_rows`, and the part count.

    Dealing goes by stored row numbers, so equal ids or vectors don't pile up in one part.
    """
    usable = rows.select(
        named(id_column).cast("long").alias("id"),
        named(vector_column).cast("array<long>").alias("vector"),
    ).where(col("id").isNotNull() & forall("vector", isnotnull))
    stored = pin(usable.withColumn("number", monotonically_increasing_id()))
    parts = max(1, math.ceil(stored.count() / part_rows))
    return (
        stored.withColumn(part, pmod(xxhash64("number"), lit(parts)).cast("int")),
        parts,
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Vectors padded to one width: as doubles if all scores fit 53 bits, else as big integers."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(sizes.max()) for sizes in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, sizes in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    reach = width * math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    return [matrix.astype(float if reach < 2**53 else object) for matrix in matrices]
