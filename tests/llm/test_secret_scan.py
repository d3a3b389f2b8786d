"""Tests for secret scanning. All passwords, keys and tokens are fake test values."""

from string import ascii_letters, digits

import numpy as np
import pytest

from linewright.llm import char_cnn, learning
from linewright.llm.secret_scan import (
    BASE_KINDS,
    SecretModel,
    find_candidates,
    recall_threshold,
    scan_secrets,
)
from linewright.llm.starter.findings import (
    generate_labelled_findings,
    starter_secret_model,
)
from linewright.llm.starter.prose import Prose
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_gradients_match_numerical,
    preserves_colliding_columns,
    with_colliding_columns,
)
from tests.support import collect_dicts, table

RANDOM_KEY = Prose(11).characters(ascii_letters + digits, 36)


def compute_recall_and_fpr(model, examples) -> tuple[float, float]:
    """Return the recall and false positive rate on examples that match no base rule."""
    predictions_by_label = {True: [], False: []}
    texts = [before + value + after for before, value, after, _ in examples]
    for (*_, is_secret), findings in zip(examples, model.findings(texts), strict=True):
        if not any(kind in BASE_KINDS for kind, *_ in findings):
            predictions_by_label[is_secret].append(bool(findings))
    return np.mean(predictions_by_label[True]), np.mean(predictions_by_label[False])


def test_char_cnn_gradients_match_numerical():
    texts = ["é" + RANDOM_KEY * 3, "a = short", RANDOM_KEY]
    inputs = np.vstack([char_cnn.encode(text, 4, len(text) - 2) for text in texts])
    labels = np.arange(len(inputs)) % 2
    assert_gradients_match_numerical(
        char_cnn.init_weights(np.random.default_rng(0), 4, 5),
        lambda weights: learning.log_loss(
            char_cnn.compute_logits(weights, inputs), labels
        ),
        lambda weights: char_cnn.compute_gradients(weights, inputs, labels),
    )


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("\U0001f600 API_KEY': 'abcdefghijkl", [("assign", 2, 25)]),
        ("token=abcdefghijk secret\t=abcdefghijkl to\u212aen=abcdefghijkl", []),
        ("token=a.token:abcdefghijkl", []),
        ("passwd=0123456789abcdef", [("assign", 0, 23), ("hex", 7, 23)]),
        ("xAKIA" + "Z" * 14 + " AKIA" + "Z" * 13, [("access", 1, 19)]),
        ("g" + "a" * 15 + "g" + "0" * 16 + "A", [("hex", 17, 33)]),
    ],
)
def test_base_rules_match_expected_spans(text, wanted):
    assert [
        candidate[:3]
        for candidate in find_candidates(text)
        if candidate.kind in BASE_KINDS
    ] == wanted


def test_threshold_meets_target_recall():
    secret_scores = np.arange(1, 101) / 200
    assert np.mean(secret_scores >= recall_threshold(secret_scores, 0.9)) == 0.9
    assert (
        recall_threshold(secret_scores + 0.5, 0.9)
        == recall_threshold(secret_scores[:0], 0.9)
        == 0.5
    )


def test_starter_model_has_high_recall_and_low_fpr_on_held_out_data():
    recall, fpr = compute_recall_and_fpr(
        starter_secret_model(), list(generate_labelled_findings(3000, seed=8))
    )
    assert recall > 0.96 and fpr < 0.02


def test_model_detects_secrets_beyond_base_rules_without_false_positives():
    secrets = {
        f"use ghp_{RANDOM_KEY} for the push": f"ghp_{RANDOM_KEY}",
        f"curl -H 'Authorization: Bearer {RANDOM_KEY}'": RANDOM_KEY,
        "DB_PASSWORD=Tr0ub4d&r!x next": "Tr0ub4d&r!x",
        "postgres://app:k9Zq7wPm2x@db.example/main": "k9Zq7wPm2x",
    }
    benign_texts = [
        "request 3f2b8c1e-9d4a-4b7e-a1c3-5e6f7a8b9c0d failed at 2024-03-01T10:15:00",
        "see https://docs.example.org/guide/chapter12/index.html or ann.34@mail7.example.com",
        "Note: international AbstractSingletonProxyFactoryBean, password: changeme",
    ]
    texts = [*secrets, *benign_texts]
    for text, findings in zip(
        texts, starter_secret_model().findings(texts), strict=True
    ):
        expected = [secrets[text]] if text in secrets else []
        assert [text[start:end] for _, start, end, _ in findings] == expected


def test_handles_edge_case_rows_and_long_candidates(spark):
    long_text = f"{LONG_TEXT} secret={RANDOM_KEY * 3000}"
    docs = with_colliding_columns(
        table(spark, DOCUMENTS_SCHEMA, [*EDGE_CASE_ROWS, (9, long_text, None)])
    )
    rows = collect_dicts(scan_secrets(docs, starter_secret_model()))
    actual = [
        (r["doc_id"], f["kind"], f["start"], f["end"])
        for r in rows
        for f in r["findings"]
    ]
    assert actual == [(9, "assign", len(LONG_TEXT) + 1, len(long_text))]
    assert len(rows) == 12 and preserves_colliding_columns(rows)


def test_secret_model_trains_on_labelled_findings(spark):
    schema = "before string, value string, after string, is_secret boolean"
    labelled_df = table(
        spark, schema, [*generate_labelled_findings(3000), (None, "x", "", True)]
    )
    model = SecretModel.fit(labelled_df, max_examples=2500, recall=0.95, steps=200)
    recall, fpr = compute_recall_and_fpr(
        model, list(generate_labelled_findings(1000, seed=8))
    )
    assert recall > 0.88 and fpr < 0.25
    with pytest.raises(ValueError, match="both"):
        SecretModel.fit(labelled_df.where("is_secret"))
