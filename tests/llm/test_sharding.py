from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from linewright.llm import records
from linewright.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    preserves_colliding_columns,
    make_numbered_df,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, collect_dicts, table


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )
    assert fisher_yates(0, rng) == []


def test_shuffle_order_is_random_and_depends_only_on_rows_and_seed(spark):
    docs = make_numbered_df(spark, ["text"] * 1003)
    sharded_df = shuffle_into_shards(docs, 4, bucket_bytes=2000)
    rows = sorted(
        collect_dicts(sharded_df), key=lambda row: (row["shard"], row["slot"])
    )
    assert_balanced_and_contiguous(rows, 4)
    assert abs(np.corrcoef([row["doc_id"] for row in rows], range(1003))[0, 1]) < 0.1
    assert_same_rows(
        shuffle_into_shards(docs.repartition(5), 4, bucket_bytes=2000), sharded_df
    )
    reseeded_rows = collect_dicts(
        shuffle_into_shards(docs, 4, seed=1, bucket_bytes=2000)
    )
    assert sum(row in rows for row in reseeded_rows) < 10


@pytest.mark.parametrize("shards", [3, 16])
def test_all_edge_case_rows_are_assigned_to_shards(spark, shards):
    rows = collect_dicts(
        shuffle_into_shards(
            make_edge_case_documents(spark).selectExpr("*", "'x' AS SHARD"), shards
        )
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(EDGE_CASE_ROWS)
    assert_balanced_and_contiguous(rows, shards)
    assert preserves_colliding_columns(rows)


def test_heavily_duplicated_row_does_not_skew_buckets(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(records, "COPIES_PER_TASK", 70)
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(1, "same", "a")] * 2000 + [(2, "other", "a")]
    )
    rows = collect_dicts(shuffle_into_shards(docs, 10))
    assert (
        len(rows) == 2001 and max(Counter(row["bucket"] for row in rows).values()) < 270
    )
    assert_balanced_and_contiguous(rows, 10)


def test_write_shards_preserves_slot_order_and_does_not_overwrite(spark, tmp_path):
    sharded_df = shuffle_into_shards(
        make_numbered_df(spark, map(str, range(200))), 2, bucket_bytes=1500
    )
    written_df = write_shards(sharded_df, str(tmp_path / "out"))
    assert_same_rows(written_df.select(sharded_df.columns), sharded_df)
    files = sorted(
        tmp_path.glob("out/shard=1/*/*.parquet"), key=lambda f: int(f.parent.name[7:])
    )
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(100))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(sharded_df, str(tmp_path / "out"))
