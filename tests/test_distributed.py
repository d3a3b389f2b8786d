"""Tests that compare distributed primitives against brute-force results on skewed inputs."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from linewright.distributed import lookup, sampling, similarity
from linewright.distributed.components import connected_components
from linewright.distributed.lookup import Lookup, null_safe_join
from linewright.distributed.ordered import apply_to_ordered_groups
from linewright.distributed.rows import coalesce_input_splits
from tests.support import assert_same_rows, keyed


def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(costs[j] + (x != y), costs[j + 1] + 1, row[j] + 1))
        costs = row
    return costs[-1]


def generate_misspellings(rng, text, count, alphabet):
    """Yield `count` synthetic variants of `text`, each with up to three random edits."""
    for _ in range(count):
        variant = text
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos]
                + rng.choice(["", *alphabet])
                + variant[pos + rng.randrange(2) :]
            )
        yield variant


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, how):
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN 1 ELSE id END"
    )
    df = spark.range(0, 600, 1, 6).select(join_key.alias("key"), "id")
    lookup_rows = [(value, "x") for value in [None, *range(0, 600, 3)]]
    lookup_df = spark.createDataFrame(lookup_rows, "key long, fact string")
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join(df, how),
        null_safe_join(df, lookup_df, ["key"], how),
    )


@pytest.mark.parametrize(
    ("limit", "keys"), [(1 << 20, 0), (1 << 20, 900), (4000, 900), (0, 900)]
)
def test_exclude_from_matches_anti_join_for_any_lookup_size(
    spark, monkeypatch, limit, keys
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    df = spark.range(9000).select("id", nullif(col("id") % 7000, lit(3)).alias("key"))
    excluded_keys_df = df.where(col("id") < keys).select("key")
    expected = null_safe_join(df, excluded_keys_df, ["key"], "anti")
    assert_same_rows(Lookup(excluded_keys_df, ["key"]).exclude_from(df), expected)


def test_prefilter_rules_out_most_absent_keys_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 4000)
    absent_df, candidates_df = Lookup(spark.range(900), ["id"]).screen(
        spark.range(9000)
    )
    assert absent_df.where("id < 900").isEmpty() and absent_df.count() > 7000
    assert absent_df.count() + candidates_df.count() == 9000


def test_coalesced_partition_count_scales_with_input_size(spark, monkeypatch):
    def count_partitions(df):
        return coalesce_input_splits(df).select(spark_partition_id()).distinct().count()

    cores = spark.sparkContext.defaultParallelism
    input_df = spark.range(0, 60 * cores, 1, 6 * cores)
    assert count_partitions(input_df) == cores
    monkeypatch.setattr("linewright.distributed.rows.LONG_TASK_BYTES", 20 * 8)
    assert count_partitions(input_df) == 3 * cores
    assert count_partitions(spark.createDataFrame([(1,)], "size_unknown int")) == 1


def test_identical_hot_key_rows_are_spread_across_partitions(spark, as_if_huge):
    df = spark.range(0, 4000, 1, 40).select(when(col("id") >= 0, 1).alias("key"))
    joined_df = Lookup(spark.createDataFrame([(1,)], "key int"), ["key"]).join(df)
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000


def test_sliced_ordered_groups_match_sequential_processing(spark, as_if_huge):
    rng = random.Random(2)
    names = ["hot"] * 300 + [None] * 120 + [f"g{rng.randrange(30)}" for _ in range(150)]
    rows = [
        (name, position, rng.choice([None, 1, 2, 3]))
        for position, name in enumerate(names)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, place int, v int"
    )

    def add_window_columns(groups):
        filtered = groups.with_previous("before", col("v")).where(
            ~col("place").between(50, 250)
        )
        return filtered.with_totals(places=col("place")).with_next("after", col("v"))

    expected = set()
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1])), lambda r: r[0]
    ):
        group = list(group)
        with_lag = [
            (*row, group[n - 1][2] if n else None) for n, row in enumerate(group)
        ]
        filtered = [row for row in with_lag if not 50 <= row[1] <= 250]
        running_totals = list(accumulate(row[1] for row in filtered))
        leads = [row[2] for row in filtered[1:]] + [None]
        expected |= {
            (*filtered[n], running_totals[n], running_totals[-1], leads[n])
            for n in range(len(filtered))
        }
    actual = apply_to_ordered_groups(
        df, ["name"], ["place"], add_window_columns
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(999, n) for n in range(500, 700)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    labels = keyed(
        connected_components(spark.createDataFrame(edges)), "node", "component"
    )
    actual = {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert actual == set(map(frozenset, expected))


@pytest.mark.parametrize("crowd", [4, 10_000])
def test_finds_all_pairs_within_two_edits_for_any_block_size_threshold(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(similarity, "CROWDED_TEXTS", crowd)
    rng = random.Random(6)
    base_texts = ["", "ab", "añ😀b", "abba baab", "дунево ab дунево"]
    texts = {
        variant
        for base in base_texts
        for variant in generate_misspellings(rng, base, 45, "abñ😀")
    }
    texts |= {f"customer number {rng.randrange(10**4):04}" for _ in range(60)}
    rows = [("here", text) for text in texts] + [("elsewhere", "ab")]

    df = spark.createDataFrame(rows, ["place", "name"])
    pairs = similarity.find_pairs_within_two_edits(df, "place", "name").collect()
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    assert sorted((*sorted(pair[1:3]), pair.distance) for pair in pairs) == [
        pair for pair in distances if pair[2] <= 2
    ]


def test_patterns_match_exactly_texts_within_one_edit_or_transposition(spark):
    rng = random.Random(8)
    texts = {"".join(rng.choices("a1:😀", k=rng.randrange(5))) for _ in range(150)}
    df = spark.createDataFrame([(text,) for text in texts], ["a"])
    left = similarity.explode_one_edit_patterns(df, "a", swaps=True)
    right = similarity.explode_one_edit_patterns(df.toDF("b"), "b", swaps=False)

    def get_transpositions(text):
        return {
            text[:n] + text[n : n + 2][::-1] + text[n + 2 :] for n in range(len(text))
        }

    assert {(row.a, row.b) for row in left.join(right, "pattern").collect()} == {
        (a, b)
        for a in texts
        for b in texts
        if edit_distance(a, b) <= 1 or b in get_transpositions(a)
    }


def test_sampling_thresholds_are_exact_when_initial_sample_is_too_small(spark):
    df = spark.range(5000)
    counts = {"none": 0, "all": 9000, **{f"some{n}": 5 + n for n in range(8)}}
    draws = {
        name: when(col("id") >= 1000, sampling.draw(1, name, "id")) for name in counts
    }
    thresholds = sampling.exact_sampling_thresholds(df, draws, counts, margin=0)
    sample_counts_df = df.agg(
        *(count_if(draws[name] <= thresholds[name]).alias(name) for name in counts)
    )
    assert sample_counts_df.first().asDict() == counts | {"all": 4000}
