"""Tests comparing context-tree weighting with a reference implementation."""

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, generate_text
from tillbook.llm.lm_scoring import score_texts

TRAINING = ["abab abab\tABAB abba", "the cat, the hat", None, "é a"]
HELD_OUT = ["abab the hat", "unseen \U0001f415", ""]


@pytest.mark.parametrize(("depth", "broadcast_items"), [(4, 12), (2, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, broadcast_items
):
    texts = TRAINING + HELD_OUT
    held_out = col("doc_id") >= len(TRAINING)
    scored_df = score_texts(
        make_corpus(spark, enumerate(texts)), held_out, depth, broadcast_items
    )
    actual = collect_sorted_rows(
        scored_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    base_scores = brute_force.unigram_scores(TRAINING, texts)
    for row, text, unigram_stats in zip(actual, texts, base_scores, strict=True):
        expected_score = brute_force.context_tree_score(TRAINING, text, depth)
        assert row[1:] == pytest.approx((*unigram_stats, expected_score), rel=1e-9)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_texts(make_corpus(spark, [(1, "any text")]), held_out=lit(True)).first()
    assert (row.n_bytes, row.bits_per_byte, row.base_score) == pytest.approx((9, 8, 0))


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    rows = [(n, generate_text(n, 400)) for n in range(20)] + [
        (20, generate_text(19, 400)[::-1])
    ]
    scored_df = score_texts(make_corpus(spark, rows), held_out=col("doc_id") >= 19)
    *_, (_, original_bpb), (_, reversed_bpb) = collect_sorted_rows(
        scored_df, "doc_id", "bits_per_byte"
    )
    assert original_bpb < 2 and reversed_bpb > 3 * original_bpb
