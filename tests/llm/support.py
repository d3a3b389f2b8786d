"""Small test corpora and shared helpers. All texts are synthetic."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linewright.llm.starter.prose import Prose
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LONG_TEXT = Prose(7).sentences(9000, 9000)

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (None, "a text without any id", "b"),
    (None, None, None),
    (4, "the very same row comes twice", "b"),
    (4, "the very same row comes twice", "b"),
    (5, "one id with a first text", "é"),
    (5, "and the same id once more with another", None),
    (6, "Ünïcode\u00a0ΣΑΣ 漢字 \U0001f600 \x00 end", "B"),
    (7, LONG_TEXT, "a"),
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "id",
    "copy",
    "copies",
    "count",
    "digest_high",
    "_salt",
    "draw",
    "size",
    "a.`b",
)


def make_numbered_df(
    spark, texts, schema: str = "doc_id long, text string"
) -> DataFrame:
    return table(spark, schema, enumerate(texts))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def make_edge_case_documents(spark) -> DataFrame:
    return with_colliding_columns(table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


def preserves_colliding_columns(rows: list[dict]) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def assert_gradients_match_numerical(weights, loss_fn, gradient_fn) -> None:
    """Check each analytic gradient against a central finite difference in a random direction."""
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(0, 0.05, value.shape)
        for name, value in weights.items()
    }
    gradients = gradient_fn(weights)
    assert gradients.keys() == weights.keys()
    for name, value in weights.items():
        step = 1e-8 * rng.normal(size=value.shape)
        loss_delta = loss_fn(weights | {name: value + step}) - loss_fn(
            weights | {name: value - step}
        )
        assert np.isclose(
            loss_delta, 2 * np.sum(gradients[name] * step), rtol=1e-3, atol=1e-14
        ), name
