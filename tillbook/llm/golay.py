"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word decodes to exactly one of 4,096 codewords. Decoding a word and its 23 one-bit
neighbours yields at most six distinct codewords. Two words within Hamming distance 2 have a common
neighbour, so they share at least one of these codewords (Berkovich and El-Qawasmeh, 2000).
"""

from itertools import combinations

import numpy as np

LENGTH = 23
PARITY_BITS = 11
INDEX_BITS = LENGTH - PARITY_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101

GUARANTEED_DISTANCE = 4
NO_KEY = -1

_MAX_NEARBY_CODEWORDS = 6
_TAIL_BITS = 64 - 2 * LENGTH


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + PARITY_BITS) & 1) * (GENERATOR << shift)
    return words


def _generate_error_patterns(max_weight: int) -> np.ndarray:
    positions = (
        bits for n in range(max_weight + 1) for bits in combinations(range(LENGTH), n)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in positions])


def _build_index_deltas() -> np.ndarray:
    """Map each syndrome to the XOR deltas from a word's top bits to its nearby codeword indices."""
    correctable = _generate_error_patterns(3)
    flips = _generate_error_patterns(1)
    corrections = correctable[np.argsort(_compute_syndromes(correctable))]
    neighbours = np.arange(1 << PARITY_BITS)[:, None] ^ _compute_syndromes(flips)
    table = np.full((1 << PARITY_BITS, _MAX_NEARBY_CODEWORDS), NO_KEY)
    for row, deltas in zip(table, (flips ^ corrections[neighbours]) >> PARITY_BITS):
        unique_deltas = sorted(set(deltas.tolist()))
        row[: len(unique_deltas)] = unique_deltas
    return table


_INDEX_DELTAS = _build_index_deltas()


def find_nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return each word's nearby codeword indices, padded to six entries with ``NO_KEY``."""
    deltas = _INDEX_DELTAS[_compute_syndromes(words)]
    return np.where(deltas == NO_KEY, NO_KEY, deltas ^ (words[:, None] >> PARITY_BITS))


def compute_fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return a row of about 41 keys per fingerprint, with ``NO_KEY`` in unused slots.

    Fingerprints within ``GUARANTEED_DISTANCE`` always share a key. Each is split into two 23-bit
    segments and an 18-bit tail. If both segments differ in at most two bits, a pair of nearby
    codewords matches. Otherwise one differs in three or more, leaving at most one differing bit:
    either the other segment is equal, or it shares a nearby codeword and the tails are equal.
    Unrelated fingerprints collide in about 1 of 20,000 pairs.
    """
    first, second = (
        (fingerprints >> shift) & ((1 << LENGTH) - 1) for shift in (0, LENGTH)
    )
    tail = ((fingerprints >> 2 * LENGTH) & ((1 << _TAIL_BITS) - 1))[:, None]
    first_indices = find_nearby_indices(first)
    second_indices = find_nearby_indices(second)
    key_families = (
        first[:, None],
        second[:, None],
        _combine_keys(tail, first_indices),
        _combine_keys(tail, second_indices),
        _combine_keys(first_indices, second_indices),
    )
    return np.hstack(
        [keys | (family << 32) for family, keys in enumerate(key_families)]
    )


def _combine_keys(prefixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Pack every (prefix, index) pair in a row into a key. ``NO_KEY`` (all bits set) propagates."""
    prefixes = prefixes[:, :, None]
    indices = indices[:, None, :]
    keys = np.where(prefixes == NO_KEY, NO_KEY, prefixes << INDEX_BITS | indices)
    return keys.reshape(len(keys), keys.shape[1] * keys.shape[2])
