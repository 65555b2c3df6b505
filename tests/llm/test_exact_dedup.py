"""Tests for the exact deduplication merge tree and its hash collision checks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_corpus
from tillbook.llm import exact_dedup
from tillbook.llm.exact_dedup import (
    DigestCollisionError,
    MergeTree,
    find_exact_duplicate_groups,
)


@pytest.mark.parametrize(
    ("keep", "tree"), [("smallest", (40, 2)), ("largest", (15, 3))]
)
def test_multilevel_merge_tree_finds_all_duplicate_groups(spark, keep, tree):
    rng = random.Random(1)
    ids = rng.sample(range(-1000, 1000), 300)
    rows = [
        (n, "everywhere" if n % 3 == 0 else f"text {rng.randrange(120)}") for n in ids
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    select_id = min if keep == "smallest" else max
    expected = [
        (n, select_id(groups[t]), len(groups[t]), n == select_id(groups[t]))
        for n, t in rows
    ]

    result_df = find_exact_duplicate_groups(
        make_corpus(spark, rows), keep, MergeTree(*tree)
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sorted(expected)


@pytest.fixture
def colliding(monkeypatch):
    """Force collisions by making the named deduplication key columns constant for all texts."""
    original_identity = exact_dedup._identity

    def force_collisions(*columns):
        def patched_identity(text):
            parts = zip(
                exact_dedup._DEDUP_KEY_COLUMNS,
                original_identity(text),
                original_identity(lit("same")),
            )
            return [
                constant if name in columns else original
                for name, original, constant in parts
            ]

        monkeypatch.setattr(exact_dedup, "_identity", patched_identity)

    return force_collisions


def test_digest_collision_does_not_merge_distinct_texts(spark, colliding):
    colliding("digest")
    result_df = find_exact_duplicate_groups(
        make_corpus(spark, enumerate(["ab", "AB", "ab ", "ab"]))
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 0),
    ]


def test_raises_when_distinct_texts_share_dedup_key(spark, colliding):
    colliding("digest", "checksum")
    with pytest.raises(DigestCollisionError):
        find_exact_duplicate_groups(make_corpus(spark, enumerate(["ab", "AB"])))
