"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and each of its one-bit neighbours yields either one or six codeword indices. Two words within
Hamming distance 2 have overlapping neighbourhoods, so they share at least one index.

See Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant
indexing" (The Computer Journal, 2000).
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101
TOLERATED_ERRORS = 2


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of keys per fingerprint so that any two within `max_distance` bits share a key.

    The pigeonhole principle applies twice: at least one of `max_distance + 1` blocks matches
    exactly, and at least one of the 23-bit segments after that block differs in at most two bits.
    Each key combines a block's bits with one codeword index of such a segment. A distance of 2
    produces up to 18 distinct keys of at least 33 bits.
    """
    num_blocks = max(3, max_distance + 1)
    num_segments = max_distance // (TOLERATED_ERRORS + 1) + 1
    bits = fingerprints.view(np.uint64)
    keys = []
    for block in range(num_blocks):
        start = 64 * block // num_blocks
        end = 64 * (block + 1) // num_blocks
        block_bits = _cyclic_slice(bits, start, end - start)
        for segment in range(num_segments):
            indices = nearby_indices(
                _cyclic_slice(bits, end + segment * WORD_BITS, WORD_BITS)
            )
            prefix = (block * num_segments + segment) << WORD_BITS | block_bits
            keys.append(prefix[:, None] << INDEX_BITS | indices)
    return np.hstack(keys)


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, all equal if it is within two bits of a codeword."""
    return (words[:, None] ^ _corrections()[_syndromes(words)]) >> CHECK_BITS


def flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all `width`-bit masks with up to `max_flips` bits set, ordered by Hamming weight."""
    return [
        sum(1 << position for position in positions)
        for num_flips in range(max_flips + 1)
        for positions in combinations(range(width), num_flips)
    ]


@cache
def _corrections() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits."""
    masks = np.array(flip_masks(WORD_BITS, 4))
    syndromes = _syndromes(masks)
    return np.array(
        [np.resize(masks[syndromes == s], 6) for s in range(1 << CHECK_BITS)]
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift)) * (GENERATOR << shift)
    return words


def _cyclic_slice(bits: np.ndarray, start: int, width: int) -> np.ndarray:
    rotated = bits >> np.uint64(start % 64) | bits << np.uint64(-start % 64)
    return (rotated & np.uint64((1 << width) - 1)).astype(np.int64)
