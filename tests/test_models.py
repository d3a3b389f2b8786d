"""Model tests for holdout accuracy, reproducibility, data leakage and degenerate inputs."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, months_between, trunc, when, xxhash64

from linewright.models import anomalies, filing, forecast, losses, margins, segments
from linewright.operators.cleaning import to_raw_schema
from linewright.operators.rules import check_rules
from linewright.queries import learning
from linewright.queries.catalog import all_queries
from linewright.sources.tables import LEDGER, RULES
from linewright.sources.warehouse import Warehouse
from tests.support import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    keyed,
    read_stored_rows,
    make_typed_df,
    typed_line,
)

MODEL_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == learning.__name__
]


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_empty_input_returns_empty_result(spark, empty_data, name):
    assert all_queries()[name](spark, empty_data).isEmpty()


def test_margin_regression_requires_distinct_discounts(spark):
    points = {
        "falling": [("0", "10", "5"), ("0.5", "10", "0")],
        "flat": [("0", "0.3", "0.1"), ("0.1", "2.1", "0.7"), ("0.2", "3.3", "1.1")],
        None: [("0.1", "10", "1"), ("0.1", "10", "2"), ("0.9", "0", "-5")],
    }
    lines = [
        typed_line(sub_category=name, discount=discount, sales=sales, profit=profit)
        for name in points
        for discount, sales, profit in points[name]
    ]
    fits = margins.fit_margin_regression(make_typed_df(spark, *lines)).collect()
    assert {fit[0]: fit[1:] for fit in fits} == {
        "falling": (2, -1, 0.5, -1),
        "flat": (3, 0, 1 / 3, None),
        None: (2, None, None, None),
    }


def test_loss_classifier_is_accurate_on_holdout_year(spark, medium_data):
    scores = learning.loss_line_classifier(spark, medium_data).toPandas()
    is_loss = scores.is_loss
    probs = scores.loss_probability
    lines = read_stored_rows(LEDGER, medium_data)
    train_labels = [
        line["profit"] < 0 for line in lines if line["order_date"].year < 2024
    ]

    assert len(scores) == len(lines) - len(train_labels) and probs.between(0, 1).all()
    roc_auc = (probs.rank()[is_loss].mean() - (is_loss.sum() + 1) / 2) / (
        ~is_loss
    ).sum()
    assert roc_auc >= 0.99
    assert ((probs - is_loss) ** 2).mean() < (
        (np.mean(train_labels) - is_loss) ** 2
    ).mean() / 3


def test_loss_scores_are_independent_of_holdout_profit_and_row_order(
    spark, awkward_data, tmp_path
):
    lines = read_stored_rows(LEDGER, awkward_data)[::-1]
    last_year = max(line["order_date"].year for line in lines)
    for line in lines:
        line["profit"] *= -1 if line["order_date"].year == last_year else 1
    append_rows(LEDGER, tmp_path, lines)
    model_dir = str(tmp_path / "model")

    scores_df = learning.loss_line_classifier(spark, awkward_data, model_dir).drop(
        "is_loss"
    )
    assert_same_rows(
        learning.loss_line_classifier(spark, str(tmp_path)).drop("is_loss"), scores_df
    )

    unseen_line = typed_line(-1, product_id="new", sub_category=None)
    inference_df = make_typed_df(spark, unseen_line, *lines).drop("profit")
    rescored_df = losses.score_losses(
        inference_df, Warehouse(spark, model_dir).snapshot()
    )
    probs = keyed(rescored_df, "row_id", "loss_probability")
    assert keyed(scores_df, "row_id", "loss_probability").items() <= probs.items()
    assert all(0 <= prob <= 1 for prob in probs.values())


@pytest.mark.parametrize(
    ("profits", "score"), [([], 0.5), (["1", "0"], 0.0), (["-1"], 1.0)]
)
def test_loss_score_falls_back_to_base_rate_without_both_classes(
    spark, tmp_path, profits, score
):
    train = [
        typed_line(n, order_date=date(2020, 1, 1), profit=p)
        for n, p in enumerate(profits)
    ]
    append_rows(LEDGER, tmp_path, [*train, typed_line(9)])
    assert learning.loss_line_classifier(spark, str(tmp_path)).collect() == [
        (9, False, score)
    ]


@pytest.mark.parametrize(
    ("data", "accuracy"), [("medium_data", 0.7), ("large_data", 0.9)]
)
def test_sub_category_classifier_meets_holdout_accuracy(spark, request, data, accuracy):
    products = learning.predict_sub_category(
        spark, request.getfixturevalue(data)
    ).toPandas()
    holdout = products[products.role == "test"]
    assert (
        holdout.known_sub_category == holdout.predicted_sub_category
    ).mean() >= accuracy
    train_labels = set(products[products.role == "train"].known_sub_category)
    assert set(products.predicted_sub_category) <= train_labels


def test_sub_category_classifier_fits_on_training_products_only(spark):
    products = [
        (1, "Red Mallet", "Tools"),
        (2, "Red Mallet", "Zoo"),
        (3, "Red Urn", "Planters"),
        (4, "Big Urn", "Planters"),
        (5, "BIG MALLET", "Secret"),
        (6, "", None),
        (7, None, "Tools"),
    ]
    lines = [
        typed_line(key, product_name=name, sub_category=sub)
        for key, name, sub in products
    ]
    assert sorted(
        filing.predict_sub_categories(make_typed_df(spark, *lines)).collect()
    ) == [
        ("", "unlabelled", None, "Planters"),
        ("BIG MALLET", "test", "Secret", "Planters"),
        ("Big Urn", "train", "Planters", "Planters"),
        ("Red Mallet", "train", "Tools", "Tools"),
        ("Red Urn", "train", "Planters", "Planters"),
    ]
    assert (
        filing.predict_sub_categories(make_typed_df(spark, lines[4])).first()[-1]
        is None
    )


@pytest.mark.parametrize("last_month", range(1, 13))
def test_forecast_outperforms_prior_year_mean_baseline(spark, large_data, last_month):
    age_months = months_between(
        lit(date(2024, last_month, 1)), trunc("order_date", "month")
    )
    lines_df = LEDGER.read(spark, large_data).where(age_months >= 0)
    prior_df = (
        lines_df.where(age_months.between(6, 17))
        .groupBy("region", "category")
        .sum("sales")
    )
    prior_sales = Counter({row[:2]: float(row[2]) for row in prior_df.collect()})
    rows = forecast.forecast_sales(lines_df).where("kind = 'backtest'").collect()
    error = sum(abs(float(row.actual_sales) - row.predicted_sales) for row in rows)
    baseline_error = sum(
        abs(float(row.actual_sales) - prior_sales[row[:2]] / 12) for row in rows
    )
    assert error <= (0.75 if last_month == 12 else 0.9) * baseline_error


def test_forecast_uses_full_history_and_tracks_exponential_growth(spark):
    def predict_sales(lines):
        df = forecast.forecast_sales(make_typed_df(spark, *lines)).where(
            "kind = 'forecast'"
        )
        return keyed(df.where("region = 'West'"), "month", "predicted_sales")

    months = [date(2016 + n // 12, n % 12 + 1, 1) for n in range(96)]
    regions = ["West"] * 24 + ["East"] * 72
    steady = [
        typed_line(order_date=d, region=r, sales=100) for d, r in zip(months, regions)
    ]
    assert set(predict_sales(steady).values()) == {25}
    growing = [
        typed_line(order_date=day, sales=100 * 1.2**n)
        for n, day in enumerate(months[:36])
    ]
    assert predict_sales(growing)["2019-01"] == pytest.approx(100 * 1.2**36, rel=1e-5)


def test_backtest_has_no_leakage_from_holdout_months(spark, awkward_data):
    lines_df = LEDGER.read(spark, awkward_data)
    result = forecast.forecast_sales(lines_df)
    rows = result.collect()
    assert set(Counter(row[:2] for row in rows).values()) == {12}
    assert {row[:2] for row in rows} == set(
        lines_df.select("region", "category").collect()
    )
    assert all(0 <= row.predicted_sales < np.inf for row in rows)
    assert all((row.actual_sales is None) == (row.kind == "forecast") for row in rows)

    is_holdout = col("order_date") >= f"{min(row.month for row in rows)}-01"
    doubled = lines_df.withColumn(
        "sales", col("sales") * when(is_holdout, 2).otherwise(1)
    )
    backtests = (
        df.where("kind = 'backtest'")
        for df in (result, forecast.forecast_sales(doubled))
    )
    assert_same_rows(*(df.drop("actual_sales") for df in backtests))


def test_forecast_is_robust_to_single_outlier_month(spark):
    months = [date(2020 + n // 12, n % 12 + 1, 1) for n in range(48)]
    sales = [
        100 * day.month * (1000 if day == date(2022, 3, 1) else 1) for day in months
    ]
    lines = [
        typed_line(order_date=day, sales=amount) for day, amount in zip(months, sales)
    ]
    result = forecast.forecast_sales(make_typed_df(spark, *lines)).where(
        "kind = 'forecast'"
    )
    assert keyed(result, "month", "predicted_sales") == {
        f"2024-0{n}": 100 * n for n in range(1, 7)
    }


def test_forecast_carries_single_month_forward(spark):
    rows = keyed(forecast.forecast_sales(make_typed_df(spark, typed_line())), "month")
    assert (min(rows), max(rows)) == ("2022-10", "2023-09")
    assert [rows[month]["actual_sales"] for month in sorted(rows)[:6]] == [0] * 5 + [
        100.5
    ]
    assert [rows[month]["predicted_sales"] for month in sorted(rows)] == [0] * 6 + [
        100.5
    ] * 6


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_customer_clusters_are_nearly_optimal(spark, request, data):
    result = learning.customer_behaviour_clusters(
        spark, request.getfixturevalue(data)
    ).toPandas()
    log_features = np.log1p(
        result[["recency_days", "orders", "total_sales"]].astype(float)
    )
    points = np.column_stack([log_features, result.avg_discount])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(150):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    labels = result.cluster_no.to_numpy() - 1
    assert set(labels) == set(range(5))
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.97
    cost = squared_distances(labels)[np.arange(len(points)), labels].sum()
    assert cost <= 1.08 * min(map(compute_kmeans_cost, range(10)))


def test_kmeans_continues_after_reseeding_empty_clusters(spark):
    counts = [(0.0, 900), (1.0, 900), (2.0, 900), (50.0, 1), (52.0, 1), (100.0, 1)]
    points = spark.createDataFrame(
        [([x], n) for x, n in counts], "point array<double>, count long"
    )
    centroids = segments.reseed_empty_clusters(points, [[0.0], [0.0], [999.0]], 3)
    assert sorted(centroids) == [[1], [51], [100]]


def test_loss_model_learns_from_extreme_losses(spark, tmp_path):
    profits = {"sound": [30, 35], "thin": [-5, -8], "ruinous": [-900, -5000]}
    lines = [
        typed_line(product_id=product, sales=100, profit=profit)
        for product in [*profits, *["sound"] * 8]
        for profit in profits[product]
    ]
    model = losses.train_loss_model(
        make_typed_df(spark, *lines), Warehouse(spark, str(tmp_path))
    )
    scores_df = losses.score_losses(
        make_typed_df(spark, typed_line(product_id="ruinous")), model
    )
    assert scores_df.first().loss_probability > 0.99


def test_customer_features_and_clusters_are_independent_of_partitioning(
    spark, awkward_data
):
    lines_df = LEDGER.read(spark, awkward_data)
    clusters_df = segments.cluster_customers(lines_df)
    assert_same_rows(segments.cluster_customers(lines_df.repartition(7)), clusters_df)

    lines_by_customer = defaultdict(list)
    for line in collect_dicts(lines_df):
        lines_by_customer[line["customer_id"]].append(line)
    latest_date = lines_df.agg(F.max("order_date")).first()[0]
    for row in clusters_df.collect():
        lines = lines_by_customer.pop(row.customer_id)
        assert (
            row.recency_days
            == (latest_date - max(line["order_date"] for line in lines)).days
        )
        assert row.orders == len({line["order_id"] for line in lines})
        assert row.total_sales == sum(line["sales"] for line in lines)
        assert row.avg_discount == pytest.approx(
            np.mean([float(line["discount"]) for line in lines])
        )
    assert not lines_by_customer


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_cluster_count_is_capped_by_distinct_customer_profiles(spark, kinds):
    lines = [typed_line(n, customer_id=f"C{n}", sales=n % kinds) for n in range(30)]
    rows = segments.cluster_customers(make_typed_df(spark, *lines)).collect()
    assert len({(row.total_sales, row.cluster_no) for row in rows}) == kinds
    assert {row.cluster_no for row in rows} == set(range(1, min(kinds, 5) + 1))


def test_injected_anomalies_rank_in_top_decile_with_expected_reason(spark, medium_data):
    lines = read_stored_rows(LEDGER, medium_data)
    train, holdout = lines[0::2], lines[1::2]
    best_seller = Counter(line["product_id"] for line in train).most_common(1)[0][0]
    target_lines = [line for line in holdout if line["product_id"] == best_seller]
    # These anomalies are synthetic, created for this test.
    injectors = {
        "price_for_product": lambda v: {
            "sales": v["sales"] * 100,
            "profit": v["profit"] * 100,
        },
        "days_for_ship_mode": lambda v: {"ship_date": date(2030, 1, 1)},
        "filing_for_product": lambda v: {"category": "Pets"},
        "region_for_state": lambda v: {"region": "Moon"},
    }
    expected_reasons = {}
    for target_line, (reason, inject) in zip(target_lines, injectors.items()):
        target_line |= inject(target_line)
        expected_reasons[target_line["row_id"]] = reason

    scored = anomalies.score_anomalies(
        make_typed_df(spark, *train), make_typed_df(spark, *holdout)
    )
    ranking = scored.orderBy("anomaly_rank").collect()
    assert [row.anomaly_rank for row in ranking] == list(range(1, len(holdout) + 1))
    assert sorted(ranking, key=lambda row: (-row.anomaly_score, row.row_id)) == ranking
    top_decile = {row.row_id: row.main_reason for row in ranking[: len(ranking) // 10]}
    assert expected_reasons.items() <= top_decile.items()


def test_suggested_rules_are_new_valid_and_runnable(spark, medium_data):
    suggested = learning.suggest_quality_rules(spark, medium_data)
    rules = {
        (row.column_name, row.rule_kind, row.depends_on): row
        for row in suggested.collect()
    }
    existing_rules = read_stored_rows(RULES, medium_data)
    existing_keys = {
        (rule["column_name"], rule["rule_kind"], None) for rule in existing_rules
    }

    assert not existing_keys & rules.keys()
    assert len(rules["category", "allowed", None].allowed_values) == 5
    assert rules["customer_id", "shape", None].allowed_values == ["AA-99999"]
    assert ("region", "dependency", "state_province") in rules
    assert ("customer_id", "dependency", "order_id") in rules
    assert ("customer_id", "dependency", "product_id") not in rules
    assert ("sub_category", "dependency", "product_name") in rules
    assert len(rules["state_province", "allowed", None].allowed_values) > 30

    runnable_df = suggested.where("rule_kind <> 'dependency'")
    runnable_df = runnable_df.withColumn(
        "rule_id", xxhash64("column_name", "rule_kind")
    )
    results_df = check_rules(
        to_raw_schema(LEDGER.read(spark, medium_data)), runnable_df
    )
    assert {row.status for row in results_df.collect()} == {"pass"}
