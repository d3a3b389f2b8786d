"""Random-indexing word vectors, learned in a single pass over the corpus.

Each word has a sparse random *index vector* with a few +1 and -1 entries derived from its hash. Its
*context vector* is the sum of the index vectors of the surrounding words over all its occurrences,
so words used in similar contexts get similar vectors. Words are hashed into a fixed number of
slots, so there are no out-of-vocabulary words and the table doesn't grow with the corpus.

See Sahlgren, "An introduction to random indexing" (2005).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linewright.distributed.rows import coalesce_input_splits
from linewright.llm.words import hash_words, mix_hashes
from linewright.llm.workers import prepare_workers, iter_text_chunks

SUMMARY_FEATURES = 4

_LAGS = (1, 2)
_SIGNS = (1, -1, 1, -1)
_NUM_BLOCKS = 1024
_BLOCK_SCHEMA = "block long, sums array<long>"
_WORDS_AT_ONCE = 2048


@dataclass(frozen=True)
class RandomIndexing:
    """Random indexing settings: the vector table's shape and the context window on each side."""

    slots: int = 1 << 15
    dimensions: int = 96
    window: int = 2

    def __post_init__(self) -> None:
        if self.slots % _NUM_BLOCKS:
            raise ValueError(f"slots must be a multiple of {_NUM_BLOCKS}")

    def word_vectors(self, texts: DataFrame) -> np.ndarray:
        """Compute one unit vector per slot from a DataFrame with a single text column.

        Each task computes partial sums, which are merged after a shuffle by block of slots. The
        sums are integers, so merge order doesn't affect the result. Every task emits a full table,
        so the input is coalesced to the fewest tasks that keep all cores busy and retries cheap.
        """
        prepare_workers(texts.sparkSession)
        block_sums = (
            coalesce_input_splits(texts.toDF("text"))
            .select(col("text").cast("string"))
            .mapInArrow(self._count_contexts, _BLOCK_SCHEMA)
            .repartition("block")
            .mapInArrow(self._add_blocks, _BLOCK_SCHEMA)
        )
        contexts = self._sum_of(block_sums.toArrow().to_batches()).reshape(
            self.slots, -1
        )
        contexts = _l2_normalize(contexts.astype(np.float32))
        # Subtract the mean: it reflects the most frequent words and carries no per-word signal.
        contexts = _l2_normalize(contexts - contexts.mean(axis=0))
        # Add each word's own index vector to distinguish words that have the same neighbours.
        slots = np.arange(self.slots)
        for sign, dims in zip(_SIGNS, self._index_places(), strict=True):
            contexts[slots, dims] += sign / len(_SIGNS) ** 0.5
        return _l2_normalize(contexts)

    def _index_places(self) -> np.ndarray:
        """Return the nonzero dimensions of each slot's index vector, one row per `_SIGNS` entry."""
        hashes = mix_hashes(np.arange(1, len(_SIGNS) * self.slots + 1, dtype=np.uint64))
        return (
            (hashes % np.uint64(self.dimensions))
            .astype(np.intp)
            .reshape(len(_SIGNS), -1)
        )

    def _count_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(self.slots * self.dimensions, np.int64)
        nonzero_dims = self._index_places()
        for chunk in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            words = hash_words(chunk, verbatim=True)
            slots = _hashes_to_slots(words.hashes, self.slots)
            text_indices = words.text_numbers()
            for distance in range(1, self.window + 1):
                same_text = text_indices[:-distance] == text_indices[distance:]
                left = slots[:-distance][same_text]
                right = slots[distance:][same_text]
                for word, neighbour in ((left, right), (right, left)):
                    row_offsets = word * self.dimensions
                    for sign, dims in zip(_SIGNS, nonzero_dims, strict=True):
                        np.add.at(sums, row_offsets + dims.take(neighbour), sign)
        yield from _to_block_batches(sums)

    def _add_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _to_block_batches(self._sum_of(batches))

    def _sum_of(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(
            (_NUM_BLOCKS, self.slots * self.dimensions // _NUM_BLOCKS), np.int64
        )
        for batch in batches:
            for block, values in zip(
                batch["block"].to_numpy(), batch["sums"], strict=True
            ):
                sums[block] += values.values.to_numpy()
        return sums


def pooled_vectors(texts: list[str], word_vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean-pooled word vector followed by `SUMMARY_FEATURES` extra features.

    These are the mean vector's L2 norm and the mean word similarity at lags 1 and 2, all high for
    repetitive text, and the log word count. A text with no words yields all zeros.
    """
    words = hash_words(texts, verbatim=True)
    sums = np.zeros((len(texts), word_vectors.shape[1]))
    lag_similarities = np.zeros((len(texts), len(_LAGS)))
    for text_idx, slots in enumerate(
        words.by_text(_hashes_to_slots(words.hashes, len(word_vectors)))
    ):
        for start in range(0, len(slots), _WORDS_AT_ONCE):
            vectors = word_vectors.take(
                slots[start : start + _WORDS_AT_ONCE + max(_LAGS)], axis=0
            )
            sums[text_idx] += vectors[:_WORDS_AT_ONCE].sum(axis=0)
            for lag_idx, lag in enumerate(_LAGS):
                shifted = vectors[lag : lag + _WORDS_AT_ONCE]
                lag_similarities[text_idx, lag_idx] += np.vdot(
                    vectors[: len(shifted)], shifted
                )
    word_counts = np.diff(words.borders)[:, None]
    means = sums / np.maximum(word_counts, 1)
    lag_similarities /= np.maximum(word_counts - _LAGS, 1)
    summary = np.linalg.norm(means, axis=1), lag_similarities, np.log1p(word_counts)
    return np.column_stack([means, *summary]).astype(np.float32)


def _hashes_to_slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (hashes % np.uint64(slots)).astype(np.intp)


def _to_block_batches(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    blocks = sums.reshape(_NUM_BLOCKS, -1)
    nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
    for start in range(0, len(nonzero_block_ids), 64):
        block_ids = nonzero_block_ids[start : start + 64]
        yield pa.record_batch({"block": block_ids, "sums": list(blocks[block_ids])})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
