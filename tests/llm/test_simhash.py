import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from linewright.llm import golay, simhash
from linewright.llm.starter.prose import Prose
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    preserves_colliding_columns,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_dicts, table


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def reference_groups(fingerprints) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(groups, 2):
        if distance(a, b) <= 2:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return groups


@pytest.fixture(scope="module")
def drifting_rows():
    """Edge-case rows plus texts mutated one word at a time to form transitive near-duplicates."""
    prose, rows = Prose(3), list(EDGE_CASE_ROWS)
    for _ in range(4):
        words = prose.words(400, 400).split()
        for _ in range(15):
            words[prose.randrange(400)] = prose.new_word()
            rows += [
                (prose.randrange(10, 10**6), " ".join(words), "s") for _ in range(2)
            ]
    return rows


def test_words_within_two_bits_share_a_codeword_index():
    words = np.random.default_rng(0).integers(0, 1 << 23, 300)
    original_indices = golay.nearby_indices(words)
    assert {len(set(indices)) for indices in original_indices} == {1, 6}
    for mask in golay.flip_masks(23, 2):
        flipped_indices = golay.nearby_indices(words ^ mask)
        assert (
            (original_indices[:, :, None] == flipped_indices[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize("max_distance", range(5))
def test_fingerprints_within_max_distance_share_a_blocking_key(max_distance):
    stride = 1 if max_distance < 4 else 17
    masks = np.array(golay.flip_masks(64, max_distance), np.uint64)[::stride]
    fingerprints = np.random.default_rng(0).integers(0, 2**64, len(masks), np.uint64)
    original_keys, flipped_keys = (
        golay.fuzzy_keys(bits, max_distance)
        for bits in (fingerprints, fingerprints ^ masks)
    )
    assert all(
        set(a) & set(b)
        for a, b in zip(original_keys.tolist(), flipped_keys.tolist(), strict=True)
    )


@pytest.mark.parametrize(
    ("max_distance", "crowded"), [(2, 10**6), (2, 6), (3, 10**6), (1, 1)]
)
def test_near_duplicate_pairs_match_brute_force(
    spark, monkeypatch, max_distance, crowded
):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", crowded)
    rng, fingerprints = random.Random(2), {0, -1}
    for base_fingerprint in (0, -1, *(rng.getrandbits(64) for _ in range(20))):
        for _ in range(rng.choice([2, 5, 60])):
            flipped_bits = rng.sample(range(64), rng.randint(0, 3))
            fingerprints.add(
                to_signed_int64(
                    base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
                )
            )
    actual_df = simhash.find_near_duplicate_pairs(
        table(spark, "fingerprint long", zip(fingerprints)), max_distance
    )
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_near_duplicate_groups_match_brute_force(spark, drifting_rows):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text, _ in drifting_rows
    ]
    groups = reference_groups(value for _, value in fingerprints)
    assert (
        max(distance(a, b) for group in groups.values() for a in group for b in group)
        > 2
    )

    def get_min_doc_id(group):
        return min(
            (i for i, value in fingerprints if value in group and i is not None),
            default=None,
        )

    expected = [
        (doc_id, value, get_min_doc_id(groups[value])) for doc_id, value in fingerprints
    ]
    assert_same_rows(
        simhash.near_duplicate_groups(
            with_colliding_columns(table(spark, DOCUMENTS_SCHEMA, drifting_rows))
        ),
        table(spark, "doc_id long, fingerprint long, component_id long", expected),
    )


def test_deduplication_keeps_one_row_per_group(spark, drifting_rows, as_if_huge):
    groups = reference_groups(reference_simhash(text) for _, text, _ in drifting_rows)
    canonical_ids = {}
    for doc_id, text, _ in sorted(
        drifting_rows, key=lambda row: (row[0] is None, row[0])
    ):
        canonical_ids.setdefault(min(groups[reference_simhash(text)]), doc_id)
    deduped_rows = collect_dicts(
        simhash.drop_near_duplicates(
            with_colliding_columns(table(spark, DOCUMENTS_SCHEMA, drifting_rows))
        )
    )
    assert len(deduped_rows) == len(canonical_ids) and preserves_colliding_columns(
        deduped_rows
    )
    assert {
        min(groups[reference_simhash(row["text"])]): row["doc_id"]
        for row in deduped_rows
    } == canonical_ids


def test_deduplication_is_exact_with_bit_filter_fallback(spark, monkeypatch):
    monkeypatch.setattr("linewright.distributed.lookup.BROADCAST_BYTES", 256)
    prose = Prose(3)
    texts = [prose.sentences(3, 3) for _ in range(300)]
    rows = [(n, text, "a") for n, text in enumerate(texts + texts[:90])]
    deduped_df = simhash.drop_near_duplicates(table(spark, DOCUMENTS_SCHEMA, rows))
    assert_same_rows(deduped_df, table(spark, DOCUMENTS_SCHEMA, rows[:300]))
