"""Extract the main text of web pages by classifying text blocks with a bidirectional LSTM.

Each page is parsed into a sequence of leaf text blocks. The model labels each block as main
content or boilerplate using its tag path, hashed words and shape features. Pages are processed
independently, so no shuffle is needed.

See Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model"
(WWW 2020).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linewright.llm import bilstm, learning
from linewright.llm.html_blocks import Page, parse_page
from linewright.llm.records import named, pack_rows, unpack_rows
from linewright.llm.words import hash_words
from linewright.llm.workers import apply_text_udf

PATH_TERMS = 320
MIN_TERM_USES = 3
WORD_BUCKETS = 96
SHAPE_FEATURES = 15
DENSE_UNITS = 48
STATE_UNITS = 24
PAGES_PER_BATCH = 16

_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with the main content blocks, one per line in document order.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a
    best-effort basis, with no limit on page length or nesting depth. Rows are processed
    independently, so duplicates, nulls in other columns and empty inputs need no special handling.
    """
    text = apply_text_udf(labeller.main_texts, "string", named(html_column))
    return unpack_rows(pack_rows(pages, text.alias("text")), text=col("text"))


@dataclass(frozen=True)
class BlockLabeller:
    """Block classifier holding the model weights and the vocabulary of tags and class tokens."""

    terms: Mapping[str, int]
    weights: learning.Weights

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        max_pages: int = 2000,
        steps: int = 900,
        seed: int = 42,
    ) -> BlockLabeller:
        """Train on up to `max_pages` rows with columns `html` and `text` (the expected output)."""
        sample = learning.bounded_sample(
            train_df.select("html", "text").dropna(), max_pages, seed
        )
        return cls.from_examples(sample.collect(), steps, seed)

    @classmethod
    def from_examples(
        cls, examples: Iterable[tuple[str, str]], steps: int = 900, seed: int = 42
    ) -> BlockLabeller:
        """Train on `(html, main_text)` pairs.

        A block is labelled as main content if it exactly matches a line of `main_text`.
        """
        pages, labels = [], []
        for html, main_text in examples:
            page, lines = parse_page(html), set(main_text.split("\n"))
            if page.blocks:
                pages.append(page)
                labels.append(
                    np.array([b.text in lines for b in page.blocks], np.float32)
                )
        if not pages:
            raise ValueError("no labelled page has any text")
        counts = Counter(
            term for page in pages for e in page.elements for term in (e.tag, *e.names)
        )
        vocab = [
            term
            for term, count in counts.most_common(PATH_TERMS)
            if count >= MIN_TERM_USES
        ]
        term_ids = {term: index for index, term in enumerate(vocab)}
        features = [
            _extract_features([page], term_ids).astype(np.float16) for page in pages
        ]
        rng = np.random.default_rng(seed)

        def grad_fn(weights: learning.Weights, batch: np.ndarray) -> learning.Weights:
            inputs = np.vstack([features[i] for i in batch], dtype=np.float32)
            targets = [labels[i] for i in batch]
            return bilstm.compute_gradients(
                weights, inputs, list(map(len, targets)), np.hstack(targets)
            )

        initial_weights = bilstm.init_weights(
            rng, features[0].shape[1], DENSE_UNITS, STATE_UNITS
        )
        batches = learning.shuffled_batches(rng, len(pages), PAGES_PER_BATCH, steps)
        return cls(
            term_ids,
            learning.minimize(initial_weights, grad_fn, batches, rate=0.01, decay=0.1),
        )

    def main_texts(self, html_docs: Sequence[str]) -> list[str]:
        """Extract the main text of each HTML document."""
        pages = [parse_page(html) for html in html_docs]
        lengths = [len(page.blocks) for page in pages]
        is_main = (
            bilstm.compute_logits(
                self.weights, _extract_features(pages, self.terms), lengths
            )
            > 0
        )
        return [
            "\n".join(block.text for block in compress(page.blocks, mask))
            for page, mask in zip(
                pages, np.split(is_main, np.cumsum(lengths)), strict=False
            )
        ]


def _extract_features(pages: Sequence[Page], term_ids: Mapping[str, int]) -> np.ndarray:
    """Build a feature matrix with one row per block across all pages."""
    shapes = np.reshape(
        [row for page in pages for row in _shape_features(page)], (-1, SHAPE_FEATURES)
    )
    word_vectors = _word_vectors(
        [block.text for page in pages for block in page.blocks]
    )
    return np.hstack(
        [_path_vectors(pages, term_ids), word_vectors, shapes], dtype=np.float32
    )


def _path_vectors(pages: Sequence[Page], term_ids: Mapping[str, int]) -> np.ndarray:
    """Encode each block's tag path as a vector of term weights.

    Terms on the block's own element have weight 1. Ancestor terms decay towards 0.5 with distance.
    """
    vectors = [np.zeros(len(term_ids), np.float32)]
    path_cache: dict[tuple, int] = {}
    block_path_ids = []
    for page in pages:
        path_ids = [0]
        for element in page.elements[1:]:
            cache_key = (path_ids[element.parent], element.tag, element.names)
            if cache_key not in path_cache:
                parent_vector = vectors[cache_key[0]]
                vector = 0.7 * parent_vector + 0.15 * np.sign(parent_vector)
                vector[
                    [
                        term_ids[t]
                        for t in (element.tag, *element.names)
                        if t in term_ids
                    ]
                ] = 1
                path_cache[cache_key] = len(vectors)
                vectors.append(vector)
            path_ids.append(path_cache[cache_key])
        block_path_ids += [path_ids[block.element] for block in page.blocks]
    return np.array([vectors[i] for i in block_path_ids]).reshape(
        len(block_path_ids), len(term_ids)
    )


def _word_vectors(texts: Sequence[str]) -> np.ndarray:
    """Compute hashed term frequencies for each text, smoothed to downweight very short texts."""
    words = hash_words(texts)
    buckets = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.intp)
    flat_indices = words.text_numbers() * WORD_BUCKETS + buckets
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return np.minimum(counts, 2) * (2 / (np.diff(words.borders)[:, None] + 2))


def _shape_features(page: Page) -> Iterable[tuple[float, ...]]:
    """Yield length, link density, punctuation and DOM context features for each block."""
    elements, blocks = page.elements, page.blocks
    prose_chars, link_chars, h1_counts = ([0] * len(elements) for _ in range(3))
    for block in blocks:
        prose_chars[block.element] += max(0, len(block.text) - block.link_chars)
        link_chars[block.element] += block.link_chars
        h1_counts[block.element] += elements[elements[block.element].box].tag == "h1"
    for index in range(len(elements) - 1, 0, -1):
        parent = elements[index].parent
        prose_chars[parent] += prose_chars[index]
        link_chars[parent] += link_chars[index]
        h1_counts[parent] += h1_counts[index]

    next_junctions = [*(block.junction for block in blocks[1:]), 0]
    for block, next_junction in zip(blocks, next_junctions, strict=False):
        container = elements[elements[block.element].box]
        parent = container.parent
        grandparent = elements[container.parent].parent
        yield (
            min(math.log(len(block.text)), 7) / 4,
            min(block.link_chars / len(block.text), 1),
            block.text[-1] in ".!?…。",
            "©" in block.text,
            container.tag == "p",
            container.tag in _HEADINGS,
            min(max(container.depth - block.junction, 0), 4) / 2,
            min(max(container.depth - next_junction, 0), 4) / 2,
            prose_chars[block.element] / (prose_chars[0] + 1),
            prose_chars[parent] / (prose_chars[0] + 1),
            prose_chars[grandparent] / (prose_chars[0] + 1),
            link_chars[parent] / (link_chars[parent] + prose_chars[parent] + 1),
            link_chars[grandparent]
            / (link_chars[grandparent] + prose_chars[grandparent] + 1),
            h1_counts[parent] > 0,
            h1_counts[grandparent] > 0,
        )
