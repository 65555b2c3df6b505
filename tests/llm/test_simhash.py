"""Tests for Golay-code blocking keys and SimHash near-duplicate clustering."""

import random
from itertools import combinations
from operator import xor

import numpy as np
import pytest

from tests.builders import make_df
from tests.llm import brute_force
from tillbook.llm import golay
from tillbook.llm.simhash import fingerprint, find_fingerprint_edges
from tillbook.operators.graph import connected_components


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def have_shared_key(left_keys, right_keys):
    keys = np.sort(np.hstack((left_keys, right_keys)))
    return ((keys[:, 1:] == keys[:, :-1]) & (keys[:, 1:] != golay.NO_KEY)).any(axis=1)


def test_words_within_two_bits_share_a_codeword_for_every_syndrome():
    words = np.arange(1 << golay.PARITY_BITS) | 0xABC << golay.PARITY_BITS
    for bits in [
        *combinations(range(golay.LENGTH), 1),
        *combinations(range(golay.LENGTH), 2),
    ]:
        neighbor_indices = golay.find_nearby_indices(
            words ^ sum(1 << bit for bit in bits)
        )
        assert have_shared_key(golay.find_nearby_indices(words), neighbor_indices).all()


def test_similar_fingerprints_always_share_a_key_and_unrelated_ones_rarely_collide():
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(40_000)]
    neighbors = (
        flip_random_bits(rng, value, rng.choice([1, 2, 3, 4, 4, 4]))
        for value in fingerprints
    )
    keys = golay.compute_fuzzy_keys(to_signed_int64(fingerprints))
    assert have_shared_key(
        keys, golay.compute_fuzzy_keys(to_signed_int64(neighbors))
    ).all()
    assert have_shared_key(keys[1:], keys[:-1]).sum() < 10


@pytest.mark.parametrize(
    "text", ["", "One", "A\tb É", "a b c d", "a b c d e", "a " * 70_000], ids=len
)
def test_fingerprint_matches_brute_force_for_short_texts_long_texts_and_ties(text):
    assert fingerprint(text.encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize(
    ("part_size", "max_distance"), [(1 << 15, 4), (16, 4), (16, 2)]
)
def test_components_match_brute_force_with_and_without_bucket_splitting(
    spark, part_size, max_distance
):
    rng = random.Random(2)
    dense_cluster = {
        flip_random_bits(rng, 2**64 - 1, rng.randint(0, 5)) for _ in range(200)
    }
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([2, 4, 4, 5])))
    fingerprints = to_signed_int64({0, *dense_cluster, *chain}).tolist()

    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    edges_df = find_fingerprint_edges(fingerprints_df, max_distance, part_size)
    actual = dict(connected_components(edges_df).collect())
    expected = brute_force.find_connected_components(
        {fp: fp % 2**64 for fp in fingerprints}, max_distance
    )
    assert {value: actual.get(value, value) for value in fingerprints} == expected


@pytest.mark.parametrize("bucket_size", [40, 256, 257])
def test_finds_edges_in_bucket_of_mostly_unrelated_fingerprints(spark, bucket_size):
    rng = random.Random(bucket_size)
    unrelated = [rng.getrandbits(41) << golay.LENGTH for _ in range(bucket_size - 10)]
    # Only the first segment is guaranteed to match, and the sign bit sorts each pair far apart.
    near_duplicates = [value ^ (1 << 63 | 0b111 << 30) for value in unrelated[:10]]
    fingerprints = to_signed_int64(unrelated + near_duplicates).tolist()

    edges_df = find_fingerprint_edges(
        make_df(spark, zip(fingerprints), "fingerprint bigint"), 4, 1 << 15
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if (xor(*pair) % 2**64).bit_count() <= 4
    ]
    assert sorted(map(sorted, edges_df.collect())) == sorted(map(sorted, expected))


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_fingerprint_edges(make_df(spark, [], "fingerprint bigint"), 5, 16)
