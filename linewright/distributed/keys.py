"""Exact sets of integer keys stored as bitmasks, with one block of 64 consecutive keys per row.

Line keys are nearly consecutive, so grouping by block shuffles up to 64 times fewer rows than
grouping by key. With sparse keys it costs no more than grouping by key.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    sequence,
    shiftright,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType

from linewright.functions.numbers import integer_sum

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS


def key_block_id(key: Column) -> Column:
    """Return the id of the block that contains `key`."""
    return shiftright(key.cast("long"), BLOCK_BITS)


def key_bitmask(key: Column) -> Column:
    """Return a mask with a single bit set, at the key's offset within its block."""
    return shift_left(lit(1), key.bitwiseAND(BLOCK_SIZE - 1))


def shift_left(mask: Column, num_bits: Column) -> Column:
    """Shift a 64-bit mask left by 0 to 63 bits."""
    return call_function("shiftleft", mask.cast("long"), num_bits.cast("int"))


def shift_right(mask: Column, num_bits: Column) -> Column:
    """Shift a 64-bit mask right by 0 to 63 bits, without sign extension."""
    return call_function("shiftrightunsigned", mask.cast("long"), num_bits.cast("int"))


def has_bit(mask: Column | str, offset: Column | str) -> Column:
    """Return whether the bit at `offset` is set in `mask`."""
    return bit_get(mask, offset) == 1


def explode_bits(df: DataFrame, mask: Column, offset_col: str) -> DataFrame:
    """Return one row per set bit of `mask`, with the bit's offset in `offset_col`."""
    offsets = explode(sequence(lit(0), lit(BLOCK_SIZE - 1)))
    return df.withColumn(offset_col, offsets).where(has_bit(mask, offset_col))


def sum_with_duplicate_count(
    df: DataFrame,
    key: str,
    count_col: str,
    values: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum `values` per group and count rows with duplicate or null keys in the same scan.

    `count_col` is the row count minus the number of distinct non-null keys. Empty sums are 0.
    """
    key_col = col(key)
    if isinstance(df.schema[key].dataType, IntegralType):
        block_id = key_block_id(key_col)
        bitmask = key_bitmask(key_col)
    else:
        block_id = key_col
        bitmask = when(key_col.isNotNull(), 1)
    distinct_count = coalesce(bit_count(bit_or(bitmask)), lit(0))
    blocks = df.groupBy(*by, block_id.alias("_block")).agg(
        (F.count("*") - distinct_count).alias(count_col),
        *(F.sum(column).alias(name) for name, column in values.items()),
    )
    return blocks.groupBy(*by).agg(
        *(integer_sum(name).alias(name) for name in [*values, count_col])
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().where(col("count") > 1).select(*keys)


def find_candidate_duplicate_keys(
    df: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return all non-null integer keys duplicated within a group, with possible false positives.

    Only one row per block is shuffled. Its masks identify the keys that occur an even number of
    times. If two occurrences of each don't account for the block's row count, all of the block's
    keys are returned as candidates.
    """
    key_col = col(key)
    blocks = (
        df.where(key_col.isNotNull())
        .groupBy(*by, key_block_id(key_col).alias("_block"))
        .agg(
            F.count("*").alias("_rows"),
            bit_or(key_bitmask(key_col)).alias("_seen"),
            bit_xor(key_bitmask(key_col)).alias("_odd"),
        )
    )
    seen_mask = col("_seen")
    even_mask = seen_mask.bitwiseXOR(col("_odd"))
    extra_rows = col("_rows") - bit_count(seen_mask)
    candidate_mask = when(extra_rows == bit_count(even_mask), even_mask).otherwise(
        seen_mask
    )
    candidates = explode_bits(blocks.where(extra_rows > 0), candidate_mask, "_place")
    return candidates.select(
        *by, (col("_block") * BLOCK_SIZE + col("_place")).alias(key)
    )


def search_sorted(bounds: list, df: DataFrame, key: str) -> Column:
    """Count the sorted `bounds` less than or equal to each row's key, using binary search."""
    sorted_bounds = from_json(
        lit(json.dumps(bounds)), ArrayType(df.schema[key].dataType)
    )

    def advance(count: Column, stride: Column) -> Column:
        should_advance = get(sorted_bounds, count + stride - 1) <= col(key)
        return when(should_advance, count + stride).otherwise(count)

    strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(strides), lit(0), advance) if bounds else lit(0)
