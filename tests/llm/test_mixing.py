"""Tests for raking to multiple marginals and sampling from the fitted mixture."""

import random

import pytest
from pyspark.sql.functions import col, substring

from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_corpus
from tillbook.llm.mixing import Marginal, fit_mixture, lexical_topic


def test_correlated_marginals_match_targets(spark):
    rng = random.Random(1)
    rows = []
    for doc_id in range(6000):
        source = rng.choice(["web", "web", "web", "books"])
        lang = rng.choice(["en", "en", "de"] if source == "web" else ["en", "de"])
        topic = rng.choice("aab" if lang == "en" else "ab")
        rows.append((doc_id, f"{topic} " * rng.randint(5, 15), lang, source))
    targets = {
        "topic": {"a": 1, "b": 1},
        "lang": {"en": 7, "de": 3},
        "source": {"web": 1, "books": 1},
    }
    levels = {
        "topic": substring("text", 1, 1),
        "lang": col("lang"),
        "source": col("source"),
    }
    docs = make_corpus(spark, rows)
    mixture = fit_mixture(
        docs, [Marginal(n, levels[n], targets[n]) for n in targets], 0.3
    )

    decisions = mixture.decisions(docs).toPandas()
    token_budget = 0.3 * decisions.n_tokens.sum()
    for name, shares in targets.items():
        expected = {
            level: token_budget * share / sum(shares.values())
            for level, share in shares.items()
        }
        for weight, tolerance in (
            (decisions.probability, 0.005),
            (decisions.selected, 0.1),
        ):
            actual = (
                (decisions.n_tokens * weight).groupby(decisions[name]).sum().to_dict()
            )
            assert actual == pytest.approx(expected, rel=tolerance)
    selected_ids = [
        (doc_id,) for doc_id in sorted(decisions.doc_id[decisions.selected])
    ]
    assert (
        collect_sorted_rows(mixture.sample(docs.repartition(5)), "doc_id")
        == selected_ids
    )
    assert collect_sorted_rows(mixture.sample(docs, seed=1), "doc_id") != selected_ids


def test_fully_samples_rare_level_and_excludes_levels_without_target(spark):
    sources = ["large"] * 90 + ["scarce"] * 4 + ["unlisted"] * 3 + [None] * 3
    docs = make_corpus(
        spark, [(n, "word", "en", source) for n, source in enumerate(sources)]
    )
    marginal = Marginal("source", col("source"), {"large": 1, "scarce": 1, "absent": 5})
    result_df = (
        fit_mixture(docs, [marginal], 0.36)
        .decisions(docs)
        .select("source", "probability")
    )
    expected = {"large": 0.2, "scarce": 1, "unlisted": 0, None: 0}
    assert dict(result_df.collect()) == pytest.approx(expected)


def test_lexical_topic_uses_dominant_long_word(spark):
    texts = [
        "Volcanoes, volcanoes and glaciers",
        "volcanoes!",
        "no long word",
        "",
        None,
    ]
    topics_df = make_corpus(spark, enumerate(texts)).select(
        "doc_id", lexical_topic(col("text"), 64)
    )
    first, second, *remaining = (topic for _, topic in collect_sorted_rows(topics_df))
    assert first == second and first in range(64) and remaining == [None] * 3
