"""Tests for text metrics, quality rules and host-level filtering."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from tests.builders import make_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, generate_text
from tillbook.llm.host_quality import extract_host, fit_beta_prior, evaluate_documents


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\n", "\r", "|", "\U0001f415 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts.append(f"{generate_text(1, 200_000)} {generate_text(1, 1_000)}")
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_sorted_rows(
        evaluate_documents(make_corpus(spark, enumerate(texts))), *columns
    )
    assert actual == [
        (n, *brute_force.compute_text_metrics(text)) for n, text in enumerate(texts)
    ]


def test_quality_rules_at_thresholds(spark):
    def make_words(count):
        return " ".join(f"w{n}" for n in range(count))

    cases = {
        make_words(9): ["too_short"],
        make_words(10): [],
        f"{make_words(45)} {make_words(5)}": [],
        f"{make_words(44)} {make_words(5)}": ["repetitive"],
        f"{make_words(12)}###": [],
        f"{make_words(12)}####": ["symbols"],
        f"{make_words(12)}\nx\nx\nx": [],
        f"{make_words(12)}\nx\nx\nx\nx": ["duplicate_lines"],
        make_words(10) + "x" * 400: ["long_words"],
    }
    evaluated_df = evaluate_documents(make_corpus(spark, enumerate(cases)))
    actual = collect_sorted_rows(evaluated_df, "doc_id", "failed_rules", "kept")
    assert actual == [
        (n, failed, not failed) for n, failed in enumerate(cases.values())
    ]


def test_drops_low_quality_host_but_keeps_valid_pages_of_small_host(spark):
    hosts = {f"good{n}.example": (18, 2) for n in range(30)}
    hosts |= {"junk.example": (10, 40), "small.example": (1, 2), None: (1, 30)}
    rows = [
        (
            n,
            generate_text(n, 30) if n < n_good else "junk",
            "en",
            host and f"https://www.{host}/{n}",
        )
        for host, (n_good, n_bad) in hosts.items()
        for n in range(n_good + n_bad)
    ]
    retained_counts_df = (
        evaluate_documents(make_corpus(spark, rows))
        .groupBy("host")
        .agg(count_if("kept"))
    )
    expected = {host: n_good for host, (n_good, _) in hosts.items()} | {
        "junk.example": 0
    }
    assert dict(retained_counts_df.collect()) == expected


def test_recovers_beta_prior_from_noisy_failure_rates(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 30, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = make_df(
        spark, zip(doc_counts, failure_counts), "documents bigint, failures bigint"
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


def test_extracts_normalized_host(spark):
    cases = {
        "HTTPS://bob@WWW.Example.org:8080/a.b?c": "example.org",
        "m.news.example.org/": "news.example.org",
        "m.example": "m.example",
        "forum": "forum",
        " ": None,
    }
    result_df = make_corpus(spark, enumerate(cases)).select(
        "text", extract_host(col("text"))
    )
    assert dict(result_df.collect()) == cases
