"""Lookup joins that handle tables of any size and skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from linewright.distributed.keys import BLOCK_SIZE, key_bitmask, key_block_id, has_bit
from linewright.distributed.rows import coalesce_if_small, is_small
from linewright.functions.logic import all_of
from linewright.functions.numbers import integer_sum
from linewright.sources.scratch import pin

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 10_000

_MASK_ROW_BYTES = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The result keeps the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class Lookup:
    """A materialized lookup table with one row, or a small bounded number of rows, per key.

    A table of up to `BROADCAST_BYTES` is broadcast to avoid shuffling the other side. A larger
    one uses a shuffle join in which hot keys are salted. Joins are null-safe. Pass `stored=True`
    to skip materializing a table that is read directly from storage.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], stored: bool = False
    ) -> None:
        self.table = table if stored else pin(table)
        self.keys = list(keys)
        size_bytes = _measure_table_bytes(self.table)
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "inner", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join `rows` (left) to the table. `on` names the left join keys, if they differ."""
        keys = list(on or self.keys)
        table = self.table.withColumnsRenamed(dict(zip(self.keys, keys, strict=True)))
        if self.is_small:
            return null_safe_join(rows, broadcast(table), keys, how)
        return _salted_join(rows, table, keys, how)

    def exclude_from(self, rows: DataFrame) -> DataFrame:
        """Anti-join `rows` against the table, optimized for wide rows with few matches.

        If the table is too large to broadcast, only the candidates from `screen` are shuffled.
        """
        if self.is_empty:
            return rows
        if self.is_small or not (prefiltered := self.screen(rows)):
            return self.join(rows, "anti")
        unmatched, candidates = prefiltered
        return unmatched.unionByName(self.join(candidates, "anti"))

    def screen(self, rows: DataFrame) -> tuple[DataFrame, DataFrame] | None:
        """Split `rows` into definite non-matches and candidate matches, without shuffling them.

        Uses a single-hash Bloom filter of size `BROADCAST_BYTES`. Returns None if the table has
        at least as many rows as the filter has bits.
        """
        num_bits = BROADCAST_BYTES // _MASK_ROW_BYTES * BLOCK_SIZE
        if self.table.count() >= num_bits:
            return None
        bit_index = pmod(xxhash64(*self.keys), lit(num_bits))
        masks = self.table.groupBy(key_block_id(bit_index).alias("_block")).agg(
            bit_or(key_bitmask(bit_index)).alias("_mask")
        )
        is_set = (key_block_id(bit_index) == col("_block")) & has_bit(
            "_mask", bit_index % BLOCK_SIZE
        )
        bloom_filter = broadcast(pin(masks))
        return rows.join(bloom_filter, is_set, "anti"), rows.join(
            bloom_filter, is_set, "semi"
        )


def apply_to_matching_keys(
    rows: DataFrame,
    target_keys: DataFrame,
    work: Callable[[DataFrame], DataFrame],
    shortcut: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Compute `work(rows)`, skipping its shuffle for the majority of keys that don't need it.

    For rows whose key isn't in the distinct `target_keys`, `shortcut` must give the same result
    without a shuffle. If the keys can be broadcast, only matching rows go through `work`. Up to
    fifty times as many keys are broadcast as a Bloom filter, which admits some false positives.
    Beyond that, all rows go through `work`, since separating them would also require a shuffle.
    """
    if is_small(rows):
        return work(rows)
    lookup = Lookup(target_keys, target_keys.columns)
    if lookup.is_small:
        return shortcut(lookup.join(rows, "anti")).unionByName(
            work(lookup.join(rows, "semi"))
        )
    if not (prefiltered := lookup.screen(rows)):
        return work(rows)
    unmatched, candidates = prefiltered
    return shortcut(unmatched).unionByName(work(candidates))


def _measure_table_bytes(stored: DataFrame) -> int:
    """Estimate a stored table's in-memory size, which can far exceed its compressed file size."""
    row_bytes = sum(map(_estimate_field_bytes, stored.schema), lit(16))
    return coalesce_if_small(stored).agg(integer_sum(row_bytes)).first()[0]


def _estimate_field_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, ArrayType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(8)
    return coalesce(octet_length(value), lit(0)) + 8


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows for each salt.

    Only the `MAX_SALTED_KEYS` hottest keys are salted, which bounds the broadcast. Any other key
    has less than 1 / `MAX_SALTED_KEYS` of the rows and needs no salting. A row's salt comes from
    its input partition id, which separates identical rows and is stable across task retries.
    """
    key_hash = xxhash64(*keys)
    hot_keys = pin(
        rows.groupBy(key_hash.alias("_hash"))
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_hash", key_hash).join(
            broadcast(hot_keys), "_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    left = add_salt(rows, spark_partition_id() % num_salts)
    right = add_salt(table, explode(sequence(lit(0), num_salts - 1))).hint("merge")
    return null_safe_join(left, right, [*keys, "_salt"], how).drop("_salt")
