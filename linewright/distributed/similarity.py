"""Exact edit-distance joins that avoid an all-pairs comparison."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    levenshtein,
    lit,
    md5,
    reverse,
    sequence,
    unhex,
    when,
    xxhash64,
)

from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import repartition_if_small, union_all
from linewright.sources.scratch import pin

CROWDED_TEXTS = 256

_MAX_EDITS = 2
_NUM_SEGMENTS = 4


def find_pairs_within_two_edits(df: DataFrame, block: str, text: str) -> DataFrame:
    """Find all pairs of distinct strings in the same block with an edit distance of at most two.

    `df` must be deduplicated. Returns `(block, text_a, text_b, distance)`, one row per pair.

    The shorter string, the *base*, is split into four segments. Two edits affect at most two of
    them, so the other string contains the remaining two at nearly the same offsets. Each string
    gets a fixed number of signatures, one per possible alignment, and only strings that share a
    signature are compared. Skewed signatures are refined by splitting and hashing the segments
    they left out, until the skew is gone or all strings in the bucket are true matches.
    """
    entries = repartition_if_small(df).select(
        col(block).alias("block"),
        col(text).alias("text"),
        col(text).alias("rest"),
        xxhash64(block).alias("signature"),
        explode(sequence(lit(0), lit(_MAX_EDITS))).alias("longer_by"),
    )
    entries = entries.withColumn("is_base", col("longer_by") == 0)
    matches = []
    while True:
        signatures = _extend_signatures(entries)
        bases = _extend_signatures(entries.where("is_base")).where("is_base")
        bucket_sizes = (
            bases.where(F.length("rest") > _MAX_EDITS).groupBy("signature").count()
        )
        skewed_keys = Lookup(
            bucket_sizes.where(col("count") > CROWDED_TEXTS), ["signature"]
        )
        matches.append(_match_candidates(skewed_keys.join(bases, "anti"), signatures))
        if skewed_keys.is_empty:
            return union_all(matches).distinct().withColumnRenamed("block", block)
        entries = pin(skewed_keys.join(signatures, "semi").distinct())


def _extend_signatures(entries: DataFrame) -> DataFrame:
    """Hash two segments of `rest` into each signature and keep the other two as the new `rest`.

    An entry matches bases that are `longer_by` characters shorter. An edit in the first edited
    segment offsets the segments between it and the second by `shift`.
    """
    alignments = [
        f"{first}, {second}, {shift}"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for shift in ((0,) if second == first + 1 else (-1, 0, 1))
    ]
    first, second, shift, longer_by = map(
        col, ("first", "second", "shift", "longer_by")
    )
    base_length = col("base_length")

    def segment_start(segment: Column) -> Column:
        return (segment * base_length / _NUM_SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return col("rest").substr(start + 1, end - start)

    start_1 = segment_start(first)
    end_1 = segment_start(first + 1) + shift
    start_2 = segment_start(second) + shift
    end_2 = segment_start(second + 1) + longer_by
    unedited = (
        slice_rest(lit(0), start_1),
        slice_rest(end_1, start_2),
        slice_rest(end_2, base_length + longer_by),
    )
    return (
        entries.withColumn("base_length", F.length("rest") - longer_by)
        .where(base_length >= 0)
        .selectExpr(
            "*",
            f"stack({len(alignments)}, {', '.join(alignments)}) AS (first, second, shift)",
        )
        .where((second == first + 1) | (F.abs(longer_by - shift) <= 1))
        .where((start_1 <= end_1) & (start_2 <= end_2))
        .select(
            "block",
            "text",
            concat(slice_rest(start_1, end_1), slice_rest(start_2, end_2)).alias(
                "rest"
            ),
            xxhash64("signature", base_length, first, second, *unedited).alias(
                "signature"
            ),
            longer_by,
            (col("is_base") & (shift == 0)).alias("is_base"),
        )
    )


def _match_candidates(bases: DataFrame, signatures: DataFrame) -> DataFrame:
    index = bases.select("signature", "block", col("text").alias("text_a"))
    probes = signatures.select(
        "signature", "block", "longer_by", col("text").alias("text_b")
    )
    distance = levenshtein("text_a", "text_b", _MAX_EDITS)
    return (
        Lookup(index, ["signature", "block"])
        .join(probes)
        .where((col("longer_by") > 0) | (col("text_a") < col("text_b")))
        .select("block", "text_a", "text_b", distance.alias("distance"))
        .where(col("distance") > 0)
    )


def explode_one_edit_patterns(df: DataFrame, text: str, swaps: bool) -> DataFrame:
    """Explode rows into `pattern` join keys that strings share only if at most one edit apart.

    The patterns are the string itself and the string with a wildcard substituted or inserted at
    each position. Set `swaps` on one side of a join to also match adjacent transpositions. Patterns
    are hashed, so the output size is linear rather than quadratic in the string length.
    """
    value, pos = col(text), col("_at")
    length = F.length(value)

    def suffix(offset: int) -> Column:
        return value.substr(pos + 1 + offset, length)

    def hash_pattern(wildcard_pos: Column, *parts: Column) -> Column:
        return unhex(md5(concat(wildcard_pos.cast("string"), lit(":"), *parts)))

    prefix = left(value, pos)
    no_wildcard = lit(-1)
    patterns = [
        when(pos == 0, hash_pattern(no_wildcard, value)),
        hash_pattern(pos, value),
        when(pos < length, hash_pattern(pos, prefix, suffix(1))),
    ]
    if swaps:
        swapped = hash_pattern(
            no_wildcard, prefix, reverse(value.substr(pos + 1, lit(2))), suffix(2)
        )
        patterns.append(when(pos + 1 < length, swapped))
    return (
        df.withColumn("_at", explode(sequence(lit(0), length)))
        .withColumn("pattern", explode(array(*patterns)))
        .where(col("pattern").isNotNull())
        .drop("_at")
    )
