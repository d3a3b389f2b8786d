from collections import Counter

import pytest
from pyspark.sql.functions import length

from linewright.llm.mixing import SourceMix, round_robin_weights
from linewright.llm.starter.prose import Prose
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    preserves_colliding_columns,
    make_edge_case_documents,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_dicts, keyed, table

WEIGHTS = {"B": 5.0, "a": 2.0, "b": 1.0, "é": 5.0, None: 2.0}


def reference_targets(
    sizes: dict, weights: dict, share: float, max_epochs: float
) -> dict:
    capped: set = set()
    while True:
        remaining_budget = share * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    prose = Prose(5)
    sources = prose.choices(list(WEIGHTS), [1, 20, 12, 4, 6], k=400)
    regular_rows = [
        (100 + n, prose.words(1, 60), source) for n, source in enumerate(sources)
    ]
    return (
        regular_rows
        + EDGE_CASE_ROWS[:-1]
        + [(8, "a row that comes very often", "b")] * 150
    )


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    assert (
        keyed(
            round_robin_weights(make_edge_case_documents(spark), (5, 2, 1)),
            "source",
            "weight",
        )
        == WEIGHTS
    )


def test_allocation_matches_budget_for_each_source(spark, rows, as_if_huge):
    docs = with_colliding_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    weights = table(spark, "source string, weight double", WEIGHTS.items())
    mix = SourceMix(docs, weights, share=1.5, max_epochs=2)
    allocation = collect_dicts(mix.allocation())
    mixed_rows = collect_dicts(mix.documents())
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes, WEIGHTS, 1.5, 2)
    assert len(allocation) == len(rows) and targets["B"] == 2 * sizes["B"]

    for source, target in targets.items():
        source_rows = [row for row in allocation if row["source"] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        doc_epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]]
        assert max(doc_epochs) <= 2 and max(doc_epochs) - min(doc_epochs) <= 1
        assert sum(not epochs.is_integer() for epochs in doc_epochs) <= 1

    expected_counts = Counter()
    for row in allocation:
        expected_counts[row["doc_id"], row["source"]] += int(
            row["taken"] / max(row["size"], 1) + 0.5
        )
    assert (
        Counter((row["doc_id"], row["source"]) for row in mixed_rows) == expected_counts
    )
    assert preserves_colliding_columns(mixed_rows)
    assert_same_rows(
        SourceMix(docs.repartition(3), weights, 1.5, 2).allocation(), mix.allocation()
    )


def test_upsamples_long_text_and_drops_unweighted_sources(spark):
    weights = table(
        spark, "source string, weight double", [("a", 1.0), ("b", 0.0), ("z", 9.0)]
    )
    mix = SourceMix(
        make_edge_case_documents(spark),
        weights,
        share=9,
        max_epochs=3,
        size=length("text"),
    )
    assert [row["text"] for row in collect_dicts(mix.documents())] == [
        EDGE_CASE_ROWS[-1][1]
    ] * 3


def test_plan_has_no_python_udfs_or_hash_partitioning(spark, small_data, capsys):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    SourceMix(docs, round_robin_weights(docs, [1])).documents().explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan and "Arrow" not in plan and "hashpartitioning" not in plan
    )
