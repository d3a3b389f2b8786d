"""Tests comparing sample and sketch estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import ceil, length, lit

from linewright.distributed import sampling
from linewright.distributed.sampling import stratified_sample
from linewright.operators import sketches
from linewright.queries import analysis, defects, quality
from linewright.sources.tables import LEDGER, RAW_LINES
from linewright.sources.warehouse import Warehouse
from tests.support import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    keyed,
    make_raw_df,
    raw_line,
    read_stored_rows,
    make_typed_df,
    typed_line,
)


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_samples_exactly_one_percent_per_region_rounded_up(spark, data):
    eligible = {
        line["row_id"]: line
        for line in read_stored_rows(LEDGER, data)
        if line["sales"] > 0
    }
    region_sizes = Counter(line["region"] for line in eligible.values())
    quotas = {region: -(-size // 100) for region, size in region_sizes.items()}
    sampled_rows = keyed(defects.sample_exact_rows(spark, data), "row_id")
    assert Counter(row["region"] for row in sampled_rows.values()) == quotas
    for key, row in sampled_rows.items():
        assert row.pop("eligible_rows") == region_sizes[row["region"]]
        assert row.pop("picked_rows") == quotas[row["region"]]
        assert row.items() <= eligible[key].items()

    sample = keyed(defects.sample_rows(spark, data), "row_id")
    assert len(sample) == min(60, len(eligible))
    assert all(eligible[key] == line for key, line in sample.items())


def test_stratified_sample_is_uniform_deterministic_and_independent_across_seeds(spark):
    def sample_ids(num_partitions, seed):
        df = spark.range(0, 200_000, 1, num_partitions).withColumn("all", lit("x"))
        sample_df = stratified_sample(
            df, "id", ["all"], lambda size: ceil(size / 20), seed
        )
        return keyed(sample_df, "id").keys()

    ids = sample_ids(1, seed=42)
    assert len(ids) == 10_000 and ids == sample_ids(7, seed=42)
    assert 400 < len(ids & sample_ids(1, seed=43)) < 600
    assert all(
        850 < count < 1150 for count in Counter(key // 20_000 for key in ids).values()
    )


def test_ten_percent_sample_estimates_issue_counts(spark, data):
    exact = keyed(quality.dq_summary(spark, data), "defect_type", "issue_count")
    total_rows = RAW_LINES.read(spark, data).count()
    estimate_df = quality.sampled_dq_estimate(spark, data)
    assert_same_rows(estimate_df, quality.sampled_dq_estimate(spark, data))
    rows = keyed(estimate_df, "defect_type")
    assert rows.keys() == exact.keys() - {"duplicate_rows"}
    for name, row in rows.items():
        assert row["total_rows"] == total_rows
        assert abs(row["sample_rows"] - total_rows / 10) <= 2 * math.sqrt(total_rows)
        assert row["estimated_issues"] == 10 * row["sample_issues"] <= 10 * exact[name]
        assert abs(row["estimated_issues"] - exact[name]) <= 20 * math.sqrt(exact[name])


def test_exact_duplicates_are_sampled_independently(spark, tmp_path):
    append_rows(RAW_LINES, tmp_path, [raw_line(sales="-1")] * 5000)
    assert (
        400
        < quality.sampled_dq_estimate(spark, str(tmp_path)).first().sample_rows
        < 600
    )


def test_sketch_rollup_approximates_distinct_counts(spark, data, tmp_path):
    lines_by_group = defaultdict(list)
    for line in read_stored_rows(LEDGER, data):
        for period in (
            f"{line['order_date']:%Y-%m}",
            f"{line['order_date']:%Y}",
            "all",
        ):
            lines_by_group[line["region"], period].append(line)
    rows = collect_dicts(analysis.approx_distinct_rollup(spark, data, str(tmp_path)))
    assert len(rows) == len(lines_by_group)
    for row in rows:
        lines = lines_by_group[row["region"], row["period"]]
        assert row["line_items"] == len(lines)
        for name in ("order", "customer"):
            exact = len({line[f"{name}_id"] for line in lines})
            assert abs(row[f"approx_{name}s"] - exact) <= 0.05 * exact
    sketches_df = Warehouse(spark, str(tmp_path)).read(analysis.SKETCHES)
    assert sketches_df.where(length("orders") > 17_000).isEmpty()


def test_order_value_quantiles_are_within_rank_tolerance(spark, data):
    order_totals = defaultdict(Counter)
    for line in read_stored_rows(LEDGER, data):
        order_totals[line["segment"]][line["order_id"]] += line["sales"]
    rows = analysis.approx_order_value_quantiles(spark, data).collect()
    assert len(rows) == 5 * len(order_totals)
    for segment, percentile, order_count, value in rows:
        values = sorted(order_totals[segment].values())
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = order_count / 1000 + 1
        assert order_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def test_files_with_the_same_name_are_sampled_independently(spark, tmp_path):
    arrow_table = make_raw_df(spark, *[raw_line()] * 8).toArrow()
    for day in range(300):
        partition_dir = Path(RAW_LINES.path(tmp_path)) / f"day={day}"
        partition_dir.mkdir(parents=True)
        pq.write_table(arrow_table, partition_dir / "part-0.parquet")
    assert (
        190
        < quality.sampled_dq_estimate(spark, str(tmp_path)).first().sample_rows
        < 290
    )


def test_quantiles_return_exact_order_values_beyond_double_precision(spark):
    orders = {
        f"O{n}": Decimal("9999999999.8999") - n * Decimal("0.0001") for n in range(8)
    }
    lines = [
        typed_line(order_id=order_id, sales=amount)
        for order_id, amount in orders.items()
    ]
    lines += [
        typed_line(order_id=order_id, sales=9_999_999_999) for order_id in orders
    ] * 1001
    quantiles_df = sketches.order_value_quantiles(make_typed_df(spark, *lines))
    values = sorted(amount + 1001 * 9_999_999_999 for amount in orders.values())
    expected = {
        25: values[1],
        50: values[3],
        75: values[5],
        90: values[7],
        99: values[7],
    }
    assert keyed(quantiles_df, "percentile", "order_value") == expected


def test_distributed_sampling_matches_single_task_sampling(spark, monkeypatch):
    def collect_samples():
        df = spark.range(5000)
        draw = sampling.draw(1, "test", "id")
        threshold = sampling.exact_sampling_thresholds(df, {"a": draw}, {"a": 700})["a"]
        samples = (sampling.sample_rows(df, "id", 700), df.where(draw <= threshold))
        return [keyed(sample_df, "id") for sample_df in samples]

    expected = collect_samples()
    monkeypatch.setattr(sampling, "ROWS_FOR_ONE_TASK", 10)
    assert collect_samples() == expected and list(map(len, expected)) == [700, 700]
