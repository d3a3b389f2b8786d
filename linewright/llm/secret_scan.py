"""Detection of passwords, keys and tokens in text.

Three fixed rules produce the *base* findings, which are always reported. Looser patterns generate
more candidates, and a character-level CNN scores every candidate in context. Its probabilities
are calibrated, and each candidate kind has a threshold chosen to reach a target recall on held-out
findings. Each text is processed independently, so there is no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linewright.llm import char_cnn, learning
from linewright.llm.records import named, pack_rows, unpack_rows
from linewright.llm.workers import apply_text_udf

BASE_KINDS = ("assign", "access", "hex")
# "credential" is an assigned value or a password in a URL; "opaque" is a long non-word string.
LEARNED_KINDS = ("credential", "opaque")
KINDS = (*BASE_KINDS, *LEARNED_KINDS)

EMBEDDING, FILTERS = 16, 48
CALIBRATION_FRACTION = 0.2

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_CREDENTIAL = re.compile(
    r"""[:=] (?: //[^\s/:@]*+:([^\s/@]{4,}+)@
               | (?!//) >?\x20*+["']? ([^\s"'`,;:()<>\[\]{}=][^\s"'`,;:()<>\[\]{}]{7,}+) )""",
    re.VERBOSE,
)
_OPAQUE = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}")
_DIGIT_OR_CAMEL_CASE = re.compile("[0-9]|[a-z][A-Z]")
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, probability: double>>"
)
_BATCH_ROWS = 256


class Candidate(NamedTuple):
    """A match span in code points, end exclusive. The potential secret begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_column: str = "text"
) -> DataFrame:
    """Add a `findings` array of `(kind, start, end, probability)`, ordered by start, then `KINDS`.

    Offsets are zero-based code points, with the end exclusive. Null and empty texts have no
    findings, and long texts and candidates are not truncated. Rows are scanned independently, so
    duplicate rows, nulls in other columns and empty tables need no special handling.
    """
    findings = apply_text_udf(model.findings, _FINDINGS_SCHEMA, named(text_column))
    return unpack_rows(
        pack_rows(docs, findings.alias("findings")), findings=col("findings")
    )


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the base findings and then all other candidates, grouped by kind."""
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Candidate("assign", *match.span(), match.start(2))
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for match in pattern.finditer(text):
            yield Candidate(kind, *match.span(), match.start())
    for match in _CREDENTIAL.finditer(text):
        start, end = match.span(match.lastindex)
        yield Candidate("credential", start, end, start)
    for match in _OPAQUE.finditer(text):
        if _DIGIT_OR_CAMEL_CASE.search(match[0]):
            yield Candidate("opaque", *match.span(), match.start())


@dataclass(frozen=True)
class SecretModel:
    """CNN weights, their temperature, and a probability threshold for each of `LEARNED_KINDS`."""

    weights: learning.Weights
    temperature: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 50_000,
        recall: float = 0.98,
        steps: int = 1200,
        seed: int = 42,
    ) -> SecretModel:
        """Train on up to `max_examples` labelled findings.

        Each row has a `value`, the text `before` and `after` it, and an `is_secret` label.
        """
        findings = labelled_df.select("before", "value", "after", "is_secret").dropna()
        sample = learning.bounded_sample(findings, max_examples, seed)
        return cls.from_examples(sample.collect(), recall, steps, seed)

    @classmethod
    def from_examples(
        cls,
        examples: Iterable[tuple[str, str, str, bool]],
        recall: float = 0.98,
        steps: int = 1200,
        seed: int = 42,
    ) -> SecretModel:
        """Train on pre-shuffled findings, holding out the first portion for calibration.

        To match inference, each finding is represented by the candidates that overlap it.
        """
        inputs, kinds, targets = [], [], []
        for before, value, after, is_secret in examples:
            text, start, end = (
                before + value + after,
                len(before),
                len(before) + len(value),
            )
            kinds_by_span = defaultdict(set)
            for candidate in find_candidates(text):
                if candidate.value_start < end and start < candidate.end:
                    kinds_by_span[candidate.value_start, candidate.end].add(
                        candidate.kind
                    )
            inputs += [char_cnn.encode(text, *span) for span in kinds_by_span]
            kinds += kinds_by_span.values()
            targets += [is_secret] * len(kinds_by_span)
        labels = np.array(targets, np.float32)
        if len(np.unique(labels)) < 2:
            raise ValueError("training needs both true and false findings")

        num_held_out = int(CALIBRATION_FRACTION * len(labels))
        rows = np.vstack(inputs[num_held_out:])
        row_labels = np.repeat(
            labels[num_held_out:], list(map(len, inputs[num_held_out:]))
        )
        rng = np.random.default_rng(seed)
        weights = learning.minimize(
            char_cnn.init_weights(rng, EMBEDDING, FILTERS),
            lambda params, batch: char_cnn.compute_gradients(
                params, rows[batch], row_labels[batch]
            ),
            learning.shuffled_batches(rng, len(rows), 48, steps),
            rate=0.006,
        )
        logits = _mean_logits(weights, inputs[:num_held_out])
        temperature = learning.fit_temperature(logits, labels[:num_held_out])
        probabilities = learning.sigmoid(logits / temperature)

        def fit_threshold(kind: str) -> float:
            positive_indices = [
                i for i in range(num_held_out) if labels[i] and kind in kinds[i]
            ]
            return recall_threshold(probabilities[positive_indices], recall)

        return cls(
            weights, temperature, {kind: fit_threshold(kind) for kind in LEARNED_KINDS}
        )

    def findings(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, float]]]:
        """Return each text's base findings, plus accepted candidates not already fully covered."""
        candidates = [
            (i, match)
            for i, text in enumerate(texts)
            for match in find_candidates(text)
        ]
        inputs = [
            char_cnn.encode(texts[i], match.value_start, match.end)
            for i, match in candidates
        ]
        logits = _mean_logits(self.weights, inputs)
        probabilities = learning.sigmoid(logits / self.temperature).round(4).tolist()

        results: list[list] = [[] for _ in texts]
        covered = {i: np.zeros(len(texts[i]), bool) for i in {i for i, _ in candidates}}
        for (i, (kind, start, end, _)), probability in zip(
            candidates, probabilities, strict=True
        ):
            accepted = probability >= self.thresholds.get(kind, math.inf)
            if kind in BASE_KINDS or (accepted and not covered[i][start:end].all()):
                covered[i][start:end] = True
                results[i].append((kind, start, end, probability))
        return [
            sorted(text_findings, key=lambda finding: finding[1])
            for text_findings in results
        ]


def recall_threshold(positive_scores: np.ndarray, recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that achieves `recall` on `positive_scores`."""
    if not len(positive_scores):
        return 0.5
    num_required = max(1, math.ceil(recall * len(positive_scores)))
    return min(0.5, math.floor(np.sort(positive_scores)[-num_required] * 1e4) / 1e4)


def _mean_logits(weights: learning.Weights, inputs: Sequence[np.ndarray]) -> np.ndarray:
    """Return each candidate's logit, averaged over its encoded rows."""
    if not inputs:
        return np.zeros(0)
    rows = np.vstack(inputs)
    sizes = np.array(list(map(len, inputs)))
    batches = np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))
    logits = np.hstack(
        [char_cnn.compute_logits(weights, batch) for batch in batches], dtype=float
    )
    return np.add.reduceat(logits, np.cumsum(sizes) - sizes) / sizes
