"""Tests for secret scanning. All credentials are synthetic."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import make_corpus
from tillbook.llm.secret_scan import STRONG_KINDS, find_secrets

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
OPAQUE_SECRET = "made/Up+9" * 4
MAX_LINK_DISTANCE = 30
CREDENTIAL_PAIR = [("account", "user: bob"), ("passphrase", "pwd=tiger!")]
LINK_CASES = {
    "user: bob": [],
    "pwd=tiger!": [],
    OPAQUE_SECRET: [],
    "see https://db.example.org": [],
    "user: bob\npwd=tiger!": CREDENTIAL_PAIR,
    f"\U0001f415 {ACCESS_KEY_ID} {OPAQUE_SECRET}": [
        ("access", ACCESS_KEY_ID),
        ("opaque", OPAQUE_SECRET),
    ],
    "host=db.example.org:5432 password=madeup123": [
        ("endpoint", "host=db.example.org:5432"),
        ("assign", "password=madeup123"),
    ],
    "user: bob\n\npwd=tiger!": [],
    "[one]\nuser: bob\n[other]\npwd=tiger!": [],
    "user: bob login: alice https://db.example.org": [],
    f"https://example.org {OPAQUE_SECRET}": [],
    f"user: bob{' ' * MAX_LINK_DISTANCE}pwd=tiger!": CREDENTIAL_PAIR,
    f"pwd=tiger!{' ' * MAX_LINK_DISTANCE}user: bob": CREDENTIAL_PAIR[::-1],
    f"user: bob{' ' * MAX_LINK_DISTANCE} pwd=tiger!": [],
    "token=secret: abcdefghij": [],
    "user: bob pwd=tiger!\n" * 3000: CREDENTIAL_PAIR * 3000,
    "server=postgres://bob:tiger@db.example.org:5432/shop": [
        ("account", "bob"),
        ("passphrase", "tiger"),
        ("endpoint", "db.example.org:5432"),
    ],
    "ping 192.0.2.1": [],
    "on 192.0.2.1 use pwd=tiger!": [
        ("endpoint", "192.0.2.1"),
        ("passphrase", "pwd=tiger!"),
    ],
}


def detect_spans(spark, texts):
    spans_by_doc = dict(
        find_secrets(make_corpus(spark, enumerate(texts)), MAX_LINK_DISTANCE).collect()
    )
    return [list(map(tuple, spans_by_doc[doc_id])) for doc_id in range(len(texts))]


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    for (text, expected), spans in zip(
        LINK_CASES.items(), detect_spans(spark, LINK_CASES)
    ):
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_strong_findings_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "TOKEN",
        "api_key",
        "secret",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "AKIA",
        "ABC12345",
        "\u212a",
    ]
    fragments += ["\U0001f415", "0123456789abcdef", "abc", "user="]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    strong_spans = [
        [s for s in spans if s[0] in STRONG_KINDS]
        for spans in detect_spans(spark, texts)
    ]
    assert strong_spans == [brute_force.find_secret_spans(text) for text in texts]
    assert {span[0] for spans in strong_spans for span in spans} == set(STRONG_KINDS)


def test_rejects_non_positive_link_distance(spark):
    with pytest.raises(ValueError, match="reach"):
        find_secrets(make_corpus(spark, []), reach=0)
