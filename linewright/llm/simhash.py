"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Detection reads each text once and never shuffles it. Identical fingerprints are deduplicated
first, so a group of copies costs as much as one document. A self-join on Golay-code keys generates
candidate pairs, which are filtered by distance and clustered with connected components.
"""

import math
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from linewright.distributed.components import connected_components
from linewright.distributed.lookup import Lookup
from linewright.llm import golay
from linewright.llm.records import DIGEST, DistinctRowIndex, named, unpack_rows
from linewright.llm.workers import apply_batch_udf, apply_text_udf
from linewright.sources.scratch import pin

HASH_SEED = 42
MAX_SUPPORTED_DISTANCE = 4
CROWDED_BUCKET = 128

_VOTE_BATCH_SIZE = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `fingerprint` and `component_id`.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    `component_id` is the group's minimum id, or null if all its ids are null. Rows that share an
    id are fingerprinted independently, and duplicate rows are preserved. Null, empty and blank
    texts have fingerprint 0 and so form one group. Empty input returns an empty DataFrame.
    """
    index = _build_fingerprint_index(docs, shingle_words, id_column, text_column)
    return (
        _find_group_representatives(index, max_distance)
        .join(index.entries(), "left")
        .select(
            col("id").alias(id_column),
            "fingerprint",
            coalesce("leader.id", "id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, per `near_duplicate_groups` group.

    Null ids sort last, and ties are broken by the row's content digest. Texts are shuffled only
    if there are too many rows to drop to broadcast their keys; see `Lookup.exclude_from`.
    """
    index = _build_fingerprint_index(docs, shingle_words, id_column, text_column)
    members = _find_group_representatives(index, max_distance).join(index.table)
    duplicates = Lookup(members.where(col("leader") != _rank()).select(*DIGEST), DIGEST)
    return unpack_rows(duplicates.exclude_from(index.distinct_rows()))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words`
    words is hashed with XXH64 and weighted by its frequency; a shorter text is a single shingle.
    A bit is set if it is set in more than half of the shingle hashes.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return apply_text_udf(
        lambda texts: [_simhash(t, shingle_words) for t in texts], "long", text
    )


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all distinct `fingerprint` pairs `(a, b)`, with `a < b`, within `max_distance` bits.

    Large near-duplicate clusters skew a few Golay buckets. Fingerprints in those buckets use a
    meet-in-the-middle join instead, keyed by every value within half the distance. That bounds
    the bucket size (65 for a distance of 2), so the work stays linear and no pair is missed.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")

    def compute_golay_keys(values: pa.Array) -> pa.Array:
        keys = golay.fuzzy_keys(values.to_numpy(), max_distance)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    keys = array_distinct(
        apply_batch_udf(compute_golay_keys, "array<long>", "fingerprint")
    )
    keyed = fingerprints.select("fingerprint", explode(keys).alias("key"))
    bucket_sizes = keyed.groupBy("key").count()
    hot_keys = Lookup(
        bucket_sizes.where(col("count") > CROWDED_BUCKET).select("key"), ["key"]
    )
    if hot_keys.is_empty:
        return _verify_candidate_pairs(keyed, max_distance).distinct()

    masks = np.array(golay.flip_masks(64, math.ceil(max_distance / 2)), np.uint64).view(
        np.int64
    )
    rekeyed = (
        pin(hot_keys.join(keyed, "semi").select("fingerprint").distinct())
        .select("fingerprint", explode(lit(masks)).alias("flip"))
        .select("fingerprint", col("fingerprint").bitwiseXOR(col("flip")).alias("key"))
    )
    unskewed_pairs = _verify_candidate_pairs(hot_keys.join(keyed, "anti"), max_distance)
    return unskewed_pairs.unionByName(
        _verify_candidate_pairs(rekeyed, max_distance)
    ).distinct()


def _verify_candidate_pairs(keyed: DataFrame, max_distance: int) -> DataFrame:
    left, right = (keyed.select("key", col("fingerprint").alias(side)) for side in "ab")
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    candidates = left.join(right.hint("merge"), "key")
    return candidates.where((col("a") < col("b")) & (distance <= max_distance)).drop(
        "key"
    )


def _build_fingerprint_index(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DistinctRowIndex:
    return DistinctRowIndex(
        docs,
        id=named(id_column),
        fingerprint=fingerprint(named(text_column), shingle_words),
    )


def _rank() -> Column:
    """Return the sort key for index rows; the minimum in each group is its representative."""
    return struct(col("id").isNull().alias("nameless"), "id", *DIGEST)


def _find_group_representatives(index: DistinctRowIndex, max_distance: int) -> Lookup:
    """Map fingerprints to their representative (`leader`) in groups with multiple distinct rows."""
    fingerprints = pin(
        index.table.groupBy("fingerprint").agg(
            F.min(_rank()).alias("best"), count("*").alias("members")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )
    grouped = pin(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .where(col("component").isNotNull() | (col("members") > 1))
        .select(
            "fingerprint",
            "best",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = Lookup(
        grouped.groupBy("component").agg(F.min("best").alias("leader")), ["component"]
    )
    return Lookup(
        representatives.join(grouped).select("fingerprint", "leader"), ["fingerprint"]
    )


def _simhash(text: str, shingle_words: int) -> int:
    # On bytes, `lower` and `split` only recognize ASCII letters and whitespace.
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = zip(
        *(islice(words, offset, None) for offset in range(width)), strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
