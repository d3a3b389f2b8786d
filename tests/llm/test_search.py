import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from linewright.llm import queries
from linewright.llm.kdtree import KDTree
from linewright.llm.search import quantize, top_inner_products
from tests.llm.support import with_colliding_columns
from tests.support import assert_same_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def reference_search(query_vectors, candidates, k):
    for query_id, query in query_vectors:
        scored = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_kdtree_matches_brute_force_and_prunes_below_min_score():
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (4097, 3))
    tree = KDTree(np.arange(len(points)), points, leaf_size=16)
    query_vectors = rng.integers(-9, 9, (20, 3))
    actual = tree.search(query_vectors, 5, skip_ids=np.arange(20))
    expected = reference_search(
        enumerate(query_vectors.tolist()), list(enumerate(points.tolist())), 5
    )
    assert list(zip(*actual, strict=True)) == [
        (query_id, i, score) for query_id, _, i, score in expected
    ]
    leaves_read = tree.leaves_read
    assert leaves_read < 0.05 * 20 * 512
    assert (
        not len(tree.search(np.ones((1, 3)), 5, floors=1500).ids)
        and tree.leaves_read == leaves_read
    )


@pytest.mark.parametrize("kind", [float, object])
def test_batched_search_applies_min_score_and_breaks_ties_per_query(kind):
    rng = np.random.default_rng(2)
    for num_points in (1, 2, 3, 5, 17, 90):
        points, query_vectors = rng.integers(-2, 3, (num_points, 3)), rng.integers(
            -2, 3, (30, 3)
        )
        ids, min_scores = rng.permutation(num_points), rng.choice(
            [-math.inf, -1, 0, 4], 30
        )
        tree = KDTree(ids, points.astype(kind), leaf_size=2)
        actual = tree.search(query_vectors.astype(kind), 4, min_scores, np.arange(30))
        candidates = list(zip(ids, points.tolist(), strict=True))
        assert list(zip(*actual, strict=True)) == [
            (query_id, vec_id, score)
            for query_id, _, vec_id, score in reference_search(
                enumerate(query_vectors.tolist()), candidates, 4
            )
            if score >= min_scores[query_id]
        ]


@pytest.mark.parametrize("shard_rows", [3, 1000])
def test_search_matches_brute_force_with_ties_duplicates_and_ragged_vectors(
    spark, shard_rows
):
    rng = np.random.default_rng(1)
    valid_rows = [
        (n, rng.integers(-2, 3, rng.integers(0, 5)).tolist()) for n in range(150)
    ]
    valid_rows += [(n, [2, 2, 2]) for n in range(150, 220)] + [
        (0, [1, 1]),
        (21, [9]),
        (21, [9]),
    ]
    invalid_rows = [(None, [9, 9, 9]), (300, None), (310, [9, None])]
    vectors_df = with_colliding_columns(
        table(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    )
    actual_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        7,
        shard_rows=shard_rows,
        block_rows=8,
        leaf_size=4,
    )
    expected = reference_search(
        [row for row in valid_rows if row[0] % 10 == 0], valid_rows, 7
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    large_value = 2**30 + 1
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [
            (0, [large_value, 1]),
            (1, [large_value, 0]),
            (2, [large_value, 1]),
            (3, [2**62, 0]),
        ],
    )
    actual = (
        top_inner_products(vectors_df.where("vec_id = 0"), vectors_df)
        .orderBy("rank")
        .collect()
    )
    assert [row[2:] for row in actual] == [
        (3, 2**63 - 1),
        (2, large_value**2 + 1),
        (1, large_value**2),
    ]


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = table(spark, "v array<float>", zip(vectors)).select(
        quantize(col("v"), 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_nearest_vectors_matches_reference_sql(spark, large_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{large_data}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_vectors(spark, large_data), expected)
