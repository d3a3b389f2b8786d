"""Detect documents that contain benchmark items, even if the passages are split up and reordered.

1. A *seed* is an n-gram of `min_match` words. A fixed-size Bloom filter stores the items' seeds,
   and one scan reduces each document to the excerpts covered by matching seeds. Most have none.
2. A join on seeds generates candidate pairs of excerpts and items.
3. Greedy string tiling computes the actual item coverage of each pair.

Neither side has to fit in memory, and document text is not shuffled for the search.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
)

from linewright.distributed.keys import key_bitmask, key_block_id
from linewright.distributed.lookup import Lookup
from linewright.llm.records import DIGEST, digest, named, pack_rows, unpack_rows
from linewright.llm.tiling import greedy_tiles
from linewright.llm.words import RollingHash, hash_words, mix_hashes
from linewright.llm.workers import apply_row_udf, apply_text_udf
from linewright.sources.scratch import pin

FILTER_BITS = 1 << 27

_BLOOM_FILTER_SHIFTS = (0, 32)
_GAP = 0
_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for deciding that a document contains a benchmark item.

    Tiles of at least `min_match` words must cover `min_coverage` of the item's words. Since a few
    words can match by chance, tiles must also cover `min_words` words, or all of a shorter item.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )

    def words_needed(self, word_count: Column) -> Column:
        coverage_words = ceil(F.round(word_count * self.min_coverage, 6))
        return least(word_count, greatest(coverage_words, lit(self.min_words)))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag, a `matched_items` count and details of the highest-coverage match.

    `benchmark` has the columns `item_id` and `text`. The details are `item_id`, `coverage` and
    `tiles` (in zero-based word positions), or null, 0 and null for a clean document. Ties are broken
    by the lowest item ID. Words are compared across the full text, ignoring case and punctuation.

    Null and empty documents are clean, as are all documents if the benchmark is empty. An item
    that is null or shorter than a seed never matches. Identical texts get identical results
    regardless of their IDs, and duplicate items count once. Empty input produces empty output.
    """
    text = named(text_column)
    sort_key = struct(
        (1 - col("coverage")).alias("missing"), "item_id", "coverage", "tiles"
    )
    match_summary = (
        _find_matches(docs.select(text.alias("text")), benchmark, overlap)
        .groupBy(*DIGEST)
        .agg(F.count("*").alias("items"), F.min(sort_key).alias("best"))
    )
    return unpack_rows(
        Lookup(match_summary, DIGEST).join(pack_rows(docs, *digest(text)), "left"),
        contaminated=col("items").isNotNull(),
        matched_items=coalesce("items", lit(0)),
        item_id=col("best.item_id"),
        coverage=coalesce("best.coverage", lit(0.0)),
        tiles=col("best.tiles"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents that `flag_contamination` would flag and return the rest unchanged."""
    text = named(text_column)
    matches = _find_matches(docs.select(text.alias("text")), benchmark, overlap)
    contaminated_digests = Lookup(matches.select(*DIGEST).distinct(), DIGEST)
    return unpack_rows(
        contaminated_digests.exclude_from(pack_rows(docs, *digest(text)))
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Return `DIGEST`, `item_id`, `coverage` and `tiles` for text-item pairs meeting `overlap`."""
    items = pin(_prepare_benchmark_items(benchmark, overlap))
    item_seeds = items.select(
        "item", "needed", posexplode("seeds").alias("start", "seed")
    )
    excerpts = pin(_extract_excerpts(docs, item_seeds, overlap.min_match))
    doc_seeds = excerpts.select(*DIGEST, explode("seeds").alias("seed"))

    index = Lookup(
        _prune_common_seeds(item_seeds, doc_seeds, overlap.min_match), ["seed"]
    )
    pairs = index.join(doc_seeds).select(*DIGEST, "item").distinct()
    candidates = Lookup(items.drop("seeds"), ["item"], stored=True).join(
        pairs.join(excerpts.drop("seeds"), list(DIGEST))
    )

    def find_tiles(
        item: list[int], excerpt: list[int], positions: list[int]
    ) -> list[tuple]:
        tiles = greedy_tiles(np.array(item), np.array(excerpt), overlap.min_match)
        return sorted(
            (start, positions[offset], length) for start, offset, length in tiles
        )

    covered_words = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    return (
        candidates.withColumn(
            "tiles",
            apply_row_udf(find_tiles, _TILES_SCHEMA, "words", "excerpt", "places"),
        )
        .where(covered_words >= col("needed"))
        .select(
            *DIGEST,
            "item_id",
            (covered_words / size("words")).alias("coverage"),
            "tiles"
        )
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Deduplicate items and add a surrogate key, word and seed hashes, and the words `needed`."""

    def hash_items(texts: list[str]) -> list[tuple]:
        words = hash_words(texts)
        return [
            (hashes.view(np.int64), _hash_seeds(hashes, overlap.min_match))
            for hashes in words.by_text(words.hashes)
        ]

    hashed = apply_text_udf(
        hash_items, "struct<words: array<long>, seeds: array<long>>", col("text")
    )
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            hashed.alias("parts"),
        )
        .select("item", "item_id", "parts.*")
        .withColumn("needed", overlap.words_needed(size("words")))
    )


def _extract_excerpts(
    docs: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Extract the seeds that pass the Bloom filter and the words they cover, per distinct text.

    Texts without hits are dropped. Every word of a tile is part of a shared seed, so tiling the
    excerpt is equivalent to tiling the full text. One `_GAP` replaces each omitted span, and
    `places` holds the words' positions in the original text.
    """
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )

    def extract_batch(batch: list[str]) -> list[tuple | None]:
        words = hash_words(batch)
        seeds = _hash_seeds(words.hashes, min_match)
        hits = np.arange(len(seeds))
        for shift in _BLOOM_FILTER_SHIFTS:
            bits = seeds[hits] >> shift & (64 * len(bloom_filter.value) - 1)
            hits = hits[(bloom_filter.value[bits >> 6] >> (bits & 63) & 1).astype(bool)]
        doc_indices = np.searchsorted(words.borders, hits, side="right") - 1
        within_doc = hits + min_match <= words.borders[doc_indices + 1]
        hits = hits[within_doc]
        doc_indices = doc_indices[within_doc]

        results: list[tuple | None] = [None] * len(batch)
        for doc_index in np.unique(doc_indices):
            doc_hits = hits[
                slice(*np.searchsorted(doc_indices, [doc_index, doc_index + 1]))
            ]
            positions = np.unique(doc_hits[:, None] + np.arange(min_match))
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            results[doc_index] = (
                np.unique(seeds[doc_hits]),
                np.insert(words.hashes[positions].view(np.int64), gaps, _GAP),
                np.insert(positions - words.borders[doc_index], gaps, -1),
            )
        return results

    schema = "struct<seeds: array<long>, excerpt: array<long>, places: array<long>>"
    text = col("text")
    return (
        docs.select(
            *digest(text), apply_text_udf(extract_batch, schema, text).alias("found")
        )
        .where(col("found").isNotNull())
        .select(*DIGEST, "found.*")
        .dropDuplicates(list(DIGEST))
    )


def _hash_seeds(word_hashes: np.ndarray, min_match: int) -> np.ndarray:
    return mix_hashes(RollingHash(word_hashes).windows(min_match)).view(np.int64)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of `FILTER_BITS` bits. False positives only add seeds to the join."""
    bits = (
        shiftright("seed", shift).bitwiseAND(FILTER_BITS - 1)
        for shift in _BLOOM_FILTER_SHIFTS
    )
    blocks = (
        item_seeds.select(explode(array(*bits)).alias("bit"))
        .groupBy(key_block_id(col("bit")).alias("block"))
        .agg(bit_or(key_bitmask(col("bit"))).alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[blocks["block"].to_numpy()] = blocks["mask"].to_numpy()
    return bitmap


def _prune_common_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return `(seed, item)` pairs with each item's most frequent seeds pruned.

    The pruned seeds alone can't reach the coverage threshold, so a matching document must share a
    remaining seed. This avoids a join explosion on boilerplate phrases without losing matches.
    """
    seed_counts = item_seeds.join(doc_seeds.groupBy("seed").count(), "seed")
    by_frequency = sort_array(collect_list(struct("count", "start", "seed")), asc=False)
    ranked = seed_counts.groupBy("item", "needed").agg(by_frequency.alias("seeds"))
    num_pruned = apply_row_udf(
        _count_prunable_seeds, "int", "seeds.start", lit(min_match), "needed"
    )
    remaining_seeds = F.slice("seeds.seed", col("skipped") + 1, size("seeds"))
    return ranked.withColumn("skipped", num_pruned).select(
        explode(array_distinct(remaining_seeds)).alias("seed"), "item"
    )


def _count_prunable_seeds(starts: Sequence[int], min_match: int, needed: int) -> int:
    """Count the leading seeds that together cover fewer than `needed` words."""
    covered: set[int] = set()
    for count, start in enumerate(starts):
        covered.update(range(start, start + min_match))
        if len(covered) >= needed:
            return count
    return len(starts)
