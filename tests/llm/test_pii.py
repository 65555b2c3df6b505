"""Tests for weakly supervised PII detection. All names and numbers are synthetic."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import make_corpus, generate_text
from tillbook.llm.label_model import fit_label_model
from tillbook.llm.logistic import fit_logistic
from tillbook.llm.pii import CERTAIN_KINDS, find_personal_data
from tillbook.llm.pii_labelers import find_candidates

SPANS_BY_SENTENCE = {
    "Dear Maria Lopez, welcome": [("name", "Maria Lopez")],
    "ask Mrs Olivia Vikmont": [("name", "Olivia Vikmont")],
    "please call (212) 555-0147 today": [("other_phone", "(212) 555-0147")],
    "call +1 (212) 555-0147 today": [("phone", "+1 (212) 555-0147")],
    "write to jo [at] example [dot] org": [
        ("spelled_email", "jo [at] example [dot] org")
    ],
    "amex 3782 822463 10005": [("other_card", "3782 822463 10005")],
    "+1 (212) 555-0147 4111111111111111": [
        ("other_card", "4111111111111111"),
        ("other_phone", "+1 (212) 555-0147"),
    ],
    "4111 1111 1111 1112": [],
    "my ssn is 123-45-6789": [("national_id", "123-45-6789")],
    "iban GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32")],
    "born on 03.04.1980": [("birth_date", "03.04.1980")],
    "lives at 12 Willow Street": [("address", "12 Willow Street")],
    "under the Apache License": [],
    "in New Harbour": [],
    "about Quiet Mornings": [],
    "order 123 456 7890": [],
    "printed on 03.04.1980": [],
    "version 1.2.3.400": [],
}


def detect_spans(spark, texts, **options):
    spans_by_doc = dict(
        find_personal_data(make_corpus(spark, enumerate(texts)), **options).collect()
    )
    return [[span[:3] for span in spans_by_doc[doc_id]] for doc_id in range(len(texts))]


def test_classifier_resolves_ambiguous_pattern_matches(spark):
    cases = [
        (f"{generate_text(n, 9)} {text}.", SPANS_BY_SENTENCE[text])
        for n in range(20)
        for text in SPANS_BY_SENTENCE
    ]
    for (text, expected), spans in zip(
        cases, detect_spans(spark, [text for text, _ in cases])
    ):
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def count_exact_matches(texts, spans, kind, value):
    return sum(
        [(span_kind, text[start:end]) for span_kind, start, end in doc_spans]
        == [(kind, value)]
        for text, doc_spans in zip(texts, spans)
    )


@pytest.mark.parametrize("copied", ["order 123 456 7890", "call (800) 555-0199"])
def test_duplicate_documents_do_not_change_findings(spark, copied):
    pii_texts = [f"{generate_text(n, 9)} call (212) 555-0147" for n in range(10)]
    texts = [*pii_texts, copied, *(generate_text(n, 3) for n in range(20_000))]
    spans = detect_spans(spark, texts + [copied] * 10_000, examples_per_kind=20)
    assert count_exact_matches(pii_texts, spans, "other_phone", "(212) 555-0147") == 10
    assert spans[: len(texts)] == detect_spans(spark, texts, examples_per_kind=20)


def test_rare_vote_patterns_are_sampled_despite_frequent_footer(spark):
    pii_texts = [f"{generate_text(n, 9)} call (212) 555-0147" for n in range(10)]
    footer_texts = [f"{generate_text(n, 9)} order 123 456 7890" for n in range(10_000)]
    spans = detect_spans(spark, pii_texts + footer_texts, examples_per_kind=20)
    assert count_exact_matches(pii_texts, spans, "other_phone", "(212) 555-0147") == 10
    assert not any(spans[len(pii_texts) :])


def test_rare_vote_patterns_are_sampled_despite_frequent_words(spark):
    rng = random.Random(1)
    words = sorted(set(generate_text("words", 600).split()))
    pii_texts = [f"{generate_text(n, 9)} dear Maria Lopez" for n in range(3)]
    title_case_texts = [" ".join(rng.sample(words, 2)).title() for _ in range(1_500)]
    spans = detect_spans(spark, pii_texts + title_case_texts)
    assert count_exact_matches(pii_texts, spans, "name", "Maria Lopez") == 3
    assert not any(spans[len(pii_texts) :])


@pytest.mark.parametrize("bound", [0, None])
def test_votes_determine_labels_with_zero_or_unlimited_word_features(spark, bound):
    texts = ["born on 03.04.1980", "printed on 03.04.1980"]
    texts = [f"{generate_text(n, 9)} {text}" for text in texts for n in range(20)]
    spans = detect_spans(spark, texts, features_per_kind=bound)
    assert count_exact_matches(texts[:20], spans, "birth_date", "03.04.1980") == 20
    assert not any(spans[20:])


def test_weighted_examples_are_equivalent_to_repeated_examples():
    targets = np.array([0.9, 0.2, 0.1])
    counts = np.array([3, 1, 5])
    weighted = fit_logistic({"a": np.arange(2)}, targets, 0.02, 0.1, counts=counts)
    repeated = fit_logistic({"a": np.arange(4)}, targets.repeat(counts), 0.02, 0.1)
    assert weighted.bias == pytest.approx(repeated.bias)
    assert weighted.weights == pytest.approx(repeated.weights)


def test_rule_based_findings_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "1.",
        "255.",
        "256",
        "007",
        "+",
        " ",
        "-",
        "(",
        "é",
    ]
    fragments += ["4111 1111 1111 1111", "\U0001f415", "٣"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "a@b.c_d@e.f"
    ]
    rule_based_spans = [
        [s for s in spans if s[0] in CERTAIN_KINDS]
        for spans in detect_spans(spark, texts)
    ]
    assert rule_based_spans == [brute_force.find_pii_spans(text) for text in texts]
    assert {span[0] for spans in rule_based_spans for span in spans} == set(
        CERTAIN_KINDS
    )


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "a.", "+(", "Aa"])
def test_candidate_search_is_not_quadratic_on_repetitive_input(unit):
    start_time = time.process_time()
    list(find_candidates(f"{unit * 200_000} @ 1 dot "))
    assert time.process_time() - start_time < 10


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    accurate = [[0.6, 0.38, 0.02], [0.02, 0.08, 0.9]]
    noisy = [[0.3, 0.6, 0.1], [0.05, 0.25, 0.7]]
    uninformative = [[0.2, 0.3, 0.5], [0.2, 0.3, 0.5]]
    reliability = np.array([accurate, noisy, noisy, uninformative])
    true_labels = (rng.random(50_000) < 0.3).astype(int)
    votes = (
        rng.random((4, len(true_labels), 1))
        > reliability.cumsum(axis=2)[:, true_labels]
    ).sum(axis=2) - 1
    model = fit_label_model(Counter(map(tuple, votes.T.tolist())))
    assert model.reliability == pytest.approx(reliability, abs=0.03)
    assert model.classes[1] == pytest.approx(0.3, abs=0.02)
