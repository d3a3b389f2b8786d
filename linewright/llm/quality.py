"""A text quality classifier: a two-layer network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col

from linewright.llm import learning
from linewright.llm.random_indexing import (
    SUMMARY_FEATURES,
    RandomIndexing,
    pooled_vectors,
)
from linewright.llm.records import named
from linewright.llm.workers import apply_text_udf

HIDDEN_UNITS = 48
CALIBRATION_FRACTION = 0.2
TRAINING_STEPS = 2500
# Candidate divisors for scaling down the many vector features, which overfit small training sets.
VECTOR_DAMPINGS = (3, 20, 100)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from the text alone. Create one with `QualityClassifier.fit`."""

    word_vectors: Broadcast[np.ndarray]
    network: CalibratedNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        indexing: RandomIndexing = RandomIndexing(),
        seed: int = 42,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityClassifier:
        """Fit word vectors on all `docs` and train the network on up to `max_examples` of them.

        `labels` maps ids to 1 (good) or 0. Other label values, null ids, ids with conflicting
        labels and ids without a document are ignored, and duplicate labels count once. Unless both
        classes are present, every text gets the same score: the smoothed fraction of positive
        examples, which is 0.5 if there are no examples.
        """
        texts = docs.select(
            named(id_column).alias("id"), named(text_column).alias("text")
        )
        vectors = indexing.word_vectors(texts.select("text"))
        vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
        valid_labels = (
            labels.select(
                named(id_column).alias("id"), named(label_column).alias("label")
            )
            .where(col("label").isin(0, 1))
            .groupBy("id")
            .agg(avg("label").alias("label"))
            .where(col("label").isin(0, 1))
            .join(texts.select("id").distinct(), "id", "semi")
        )
        features = apply_text_udf(
            lambda chunk: list(pooled_vectors(chunk, vectors_bc.value)),
            "array<float>",
            col("text"),
        )
        sampled = texts.join(
            broadcast(learning.bounded_sample(valid_labels, max_examples, seed)), "id"
        )
        # Several documents may share a sampled id, so apply the limit again after the join.
        examples = learning.bounded_sample(
            sampled.select(features.alias("features"), "label"), max_examples, seed
        ).toArrow()
        inputs = examples["features"].combine_chunks().flatten().to_numpy()
        network = CalibratedNetwork.fit(
            inputs.reshape(-1, indexing.dimensions + SUMMARY_FEATURES),
            examples["label"].to_numpy().astype(np.float32),
            np.random.default_rng(seed),
        )
        return cls(vectors_bc, network)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""

        def score_chunk(chunk: list[str]) -> np.ndarray:
            return self.network.probabilities(
                pooled_vectors(chunk, self.word_vectors.value)
            )

        return apply_text_udf(score_chunk, "double", text)


@dataclass(frozen=True)
class CalibratedNetwork:
    """A two-layer network over standardised features, calibrated with temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: learning.Weights
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> CalibratedNetwork:
        """Train with each of `VECTOR_DAMPINGS` and return the network with the best Brier score.

        The examples must already be shuffled. The first `CALIBRATION_FRACTION` of each class is
        held out for temperature calibration and model selection.
        """
        num_features = features.shape[1]
        initial_weights = learning.head_weights(rng, num_features, HIDDEN_UNITS)
        initial_weights["output_bias"][:] = np.log(
            (labels.sum() + 1) / ((1 - labels).sum() + 1)
        )
        if len(np.unique(labels)) < 2:
            initial_weights["output"][:] = 0
            return cls(np.zeros(num_features), np.ones(num_features), initial_weights)

        held_out = np.zeros(len(labels), bool)
        for class_indices in (np.flatnonzero(labels == label) for label in (0, 1)):
            held_out[
                class_indices[: int(CALIBRATION_FRACTION * len(class_indices))]
            ] = True
        eval_mask = held_out if held_out.any() else ~held_out
        train_indices = np.flatnonzero(~held_out)
        batches = learning.shuffled_batches(
            rng, len(train_indices), 128, TRAINING_STEPS
        )
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 1e-3

        def train_network(damping: float) -> CalibratedNetwork:
            scale = std.copy()
            scale[:-SUMMARY_FEATURES] *= damping
            inputs = (features - mean) / scale

            def compute_gradients(
                weights: learning.Weights, batch: np.ndarray
            ) -> learning.Weights:
                indices = train_indices[batch]
                return learning.head_gradients(
                    weights, inputs[indices], labels[indices]
                )[0]

            weights = learning.minimize(
                initial_weights, compute_gradients, batches, rate=0.005, decay=0.2
            )
            logits = learning.head_logits(weights, inputs[held_out])
            return cls(
                mean, scale, weights, learning.fit_temperature(logits, labels[held_out])
            )

        def brier_score(network: CalibratedNetwork) -> float:
            return np.mean(
                (network.probabilities(features[eval_mask]) - labels[eval_mask]) ** 2
            )

        return min(map(train_network, VECTOR_DAMPINGS), key=brier_score)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        inputs = (features.astype(np.float64) - self.centre) / self.scale
        logits = learning.head_logits(self.weights, inputs)
        # Round because the last digits of a matrix product vary with the batch size.
        return learning.sigmoid(logits / self.temperature).round(9)
