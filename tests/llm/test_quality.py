import numpy as np
import pytest
from pyspark.sql.functions import col, when

from linewright.llm import learning, queries, random_indexing, recipe
from linewright.llm.quality import QualityClassifier
from linewright.llm.random_indexing import RandomIndexing, pooled_vectors
from linewright.llm.starter.prose import Prose
from tests.llm.support import (
    LONG_TEXT,
    assert_gradients_match_numerical,
    make_numbered_df,
    make_edge_case_documents,
)
from tests.support import collect_dicts, keyed, table

LABELS_SCHEMA = "doc_id long, quality int"


def score_documents(classifier, docs) -> dict:
    rows = docs.select("text", classifier.score(col("text"))).distinct().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_classifier_head_gradients_match_numerical():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 4))
    labels = rng.integers(0, 2, 9)
    assert_gradients_match_numerical(
        learning.head_weights(rng, 4, 5),
        lambda weights: learning.log_loss(
            learning.head_logits(weights, features), labels
        ),
        lambda weights: learning.head_gradients(weights, features, labels)[0],
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < learning.sigmoid(logits)).astype(float)
    assert learning.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(
    spark, monkeypatch
):
    texts = [
        "the small cat sleeps here",
        "the small dog sleeps here",
        "one two three four five",
    ]
    docs = make_numbered_df(spark, [*texts * 5, None, ""]).select("text")
    vectors = RandomIndexing().word_vectors(docs.coalesce(1))
    assert np.array_equal(vectors, RandomIndexing().word_vectors(docs.repartition(4)))
    cat, dog, three = pooled_vectors(["cat", "dog", "three"], vectors)[
        :, : vectors.shape[1]
    ]
    assert cat @ dog > cat @ three + 0.25

    batched_vectors = pooled_vectors([LONG_TEXT], vectors)
    monkeypatch.setattr(random_indexing, "_WORDS_AT_ONCE", 10**7)
    assert np.allclose(batched_vectors, pooled_vectors([LONG_TEXT], vectors), atol=1e-4)


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_data):
    labels = recipe.read_table(spark, large_data, "labels")
    held_out_df = (
        queries.quality_scores(spark, large_data)
        .where("held_out")
        .join(labels, "doc_id")
    )
    predictions = held_out_df.toPandas()
    assert (predictions.predicted == predictions.quality).mean() > 0.99
    assert predictions.predicted[predictions.quality == 1].mean() > 0.995
    assert abs(predictions.score.mean() - predictions.quality.mean()) < 0.01


def test_classifier_learns_quality_from_vocabulary(spark):
    prose = Prose(1)
    topics = [[prose.new_word() for _ in range(12)] for _ in range(2)]
    texts = [
        " ".join([prose.words(30, 30), *prose.choices(topic_words, k=12)])
        for topic_words in topics * 300
    ]
    docs = make_numbered_df(spark, texts)
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(500)])
    scores = score_documents(
        QualityClassifier.fit(docs, labels, max_examples=400), docs
    )
    assert np.mean([(scores[texts[n]] > 0.5) == n % 2 for n in range(500, 600)]) > 0.95


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, small_data):
    docs, labels = (
        recipe.read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    quality = col("quality")
    flipped_quality = when(recipe.is_held_out(col("doc_id")), 1 - quality).otherwise(
        quality
    )
    classifier = recipe.quality_classifier(
        docs.repartition(3), labels.withColumn("quality", flipped_quality)
    )
    actual_df = docs.select("doc_id", classifier.score(col("text")).alias("score"))
    expected_df = queries.quality_scores(spark, small_data)
    assert keyed(actual_df, "doc_id", "score") == keyed(expected_df, "doc_id", "score")


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    label_rows = [
        (1, 0),
        (4, 1),
        (4, 1),
        (5, 1),
        (6, None),
        (None, 0),
        (7, 0),
        (7, 1),
        (99, 0),
        (2, 7),
    ]
    scores = score_documents(
        QualityClassifier.fit(docs, table(spark, LABELS_SCHEMA, label_rows)), docs
    )
    assert scores[None] == scores[""] < 0.5 and all(
        0 <= score <= 1 for score in scores.values()
    )

    untrained = QualityClassifier.fit(docs, table(spark, LABELS_SCHEMA, []))
    assert {
        row["s"]
        for row in collect_dicts(docs.select(untrained.score(docs.text).alias("s")))
    } == {0.5}
