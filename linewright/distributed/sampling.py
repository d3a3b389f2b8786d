"""Deterministic random sampling, independent of partitioning, row order and task retries.

Each row gets a *draw*: a hash of the seed and its key, uniformly distributed over the 64-bit
integers. A sample consists of the rows with the smallest draws. Distinct 64-bit keys never collide.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from linewright.distributed.lookup import Lookup
from linewright.distributed.ordered import SortedGroups
from linewright.functions.logic import any_of

DEFAULT_SEED = 42
ROWS_FOR_ONE_TASK = 100_000

_MIN_DRAW = -(1 << 63)
_DRAW_RANGE_SIZE = 1 << 64
_BUCKET_BITS = 14


def draw(seed: int, namespace: str, *key: Column | str) -> Column:
    """Hash a row's key to a random draw. Different seeds or namespaces give independent draws."""
    return xxhash64(lit(f"{seed}:{namespace}"), *key)


def sampling_threshold(probability: float | Fraction) -> Column:
    """Return the threshold where P(draw <= threshold) is `probability`, or null if that is 0."""
    range_size = min(int(Fraction(probability) * _DRAW_RANGE_SIZE), _DRAW_RANGE_SIZE)
    return lit(_MIN_DRAW + range_size - 1 if range_size else None).cast("long")


def sample_rows(
    df: DataFrame, key: str, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return exactly the `count` rows with the smallest draws, or all rows if there are fewer."""
    if count <= ROWS_FOR_ONE_TASK:
        return df.orderBy(draw(seed, "sample", key), key).limit(count)
    population = df.withColumn("_stratum", lit(0))
    return stratified_sample(
        population, key, ["_stratum"], lambda _: lit(count), seed
    ).select(df.columns)


def stratified_sample(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    quota: Callable[[Column], Column],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample an exact number of rows per stratum; `quota` maps stratum size to sample size.

    Adds the stratum's `eligible_rows` and `picked_rows`. To avoid sorting a whole stratum, a
    histogram of the draws identifies the buckets that contribute to the sample. Only their rows
    are shuffled, and each bucket is ranked independently.
    """
    bucket_keys = [*strata, "_bucket"]
    bucketed = df.withColumn("_draw", draw(seed, "sample", key)).withColumn(
        "_bucket", shiftright("_draw", 64 - _BUCKET_BITS)
    )
    by_stratum = Window.partitionBy(*strata)
    selected_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_rows"))
        .withColumn("eligible_rows", F.sum("_rows").over(by_stratum))
        .withColumn("picked_rows", least(quota(col("eligible_rows")), "eligible_rows"))
        .withColumn(
            "_before", F.sum("_rows").over(by_stratum.orderBy("_bucket")) - col("_rows")
        )
        .where(col("_before") < col("picked_rows"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", key)
    )
    return (
        Lookup(selected_buckets, bucket_keys)
        .join(bucketed)
        .withColumn("_place", col("_before") + rank_in_bucket)
        .where(col("_place") <= col("picked_rows"))
        .select(*df.columns, "eligible_rows", "picked_rows")
    )


def exact_sampling_thresholds(
    df: DataFrame,
    draws: Mapping[str, Column],
    counts: Mapping[str, int],
    margin: float = 8.0,
) -> dict[str, Column]:
    """Return, for each sample, the inclusive threshold that selects exactly `counts[name]` draws.

    Ineligible rows have a null draw. One scan counts the eligible rows. A second collects only
    the smallest draws, oversampling by `margin` standard deviations, and is retried with double
    the sampling fraction in the unlikely case that it returns too few. For a sample too large
    for one task, the threshold is found by distributed ranking instead.
    """
    draws_df = df.select(*(value.alias(name) for name, value in draws.items()))
    eligible_counts = draws_df.agg(
        *(F.count(name).alias(name) for name in draws)
    ).first()
    thresholds = {name: sampling_threshold(1 if counts[name] else 0) for name in draws}
    rates = {}
    for name, count in counts.items():
        if ROWS_FOR_ONE_TASK < count < eligible_counts[name]:
            thresholds[name] = lit(_nth_smallest(draws_df.select(name).dropna(), count))
        elif 0 < count < eligible_counts[name]:
            rates[name] = (count + margin * (math.sqrt(count) + 1)) / eligible_counts[
                name
            ]
    while rates:
        filters = {
            name: col(name) <= sampling_threshold(rate) for name, rate in rates.items()
        }
        sorted_draws = {
            name: sort_array(collect_list(when(filters[name], col(name))))
            for name in rates
        }
        cutoffs = (
            draws_df.where(any_of(filters.values()))
            .agg(
                *(
                    get(sorted_draws[name], counts[name] - 1).alias(name)
                    for name in rates
                )
            )
            .first()
        )
        thresholds |= {name: lit(cutoffs[name]) for name in rates}
        rates = {
            name: 2 * rate for name, rate in rates.items() if cutoffs[name] is None
        }
    return thresholds


def _nth_smallest(draws: DataFrame, rank: int) -> int:
    ranked = SortedGroups.of(draws, [], draws.columns).with_totals(rank=lit(1)).rows
    return ranked.where(col("running_rank") == rank).first()[0]
