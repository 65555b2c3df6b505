"""Tests for corpus queries on nulls, empty and long texts, duplicates and column name collisions."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.brute_force import digest, format_spans
from tests.llm.corpora import EDGE_CASE_ROWS
from tillbook.llm import queries

QUERIES = (
    queries.source_mixture,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.secret_findings,
    queries.exact_duplicates,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.token_round_trip,
    queries.personal_data_findings,
)
DOCS = [row[:2] for row in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def results(spark, odd_corpus_dir, empty_corpus_dir):
    """Run the queries concurrently on the edge-case and empty corpora and yield their futures."""

    def run_query(query):
        return [
            query(spark, data_dir).toArrow()
            for data_dir in (odd_corpus_dir, empty_corpus_dir)
        ]

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in QUERIES}


@pytest.fixture
def rows(results):
    def get_query_rows(query, *column_names):
        columns = (
            results[query].result()[0].select(["doc_id", *column_names]).to_pydict()
        )
        return sort_rows(zip(*columns.values()))

    return get_query_rows


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_hash_bucket(doc_id, num_buckets):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_buckets


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row_and_handles_empty_input(
    results, rows, query
):
    edge_case_table, empty_table = results[query].result()
    assert rows(query) == sort_rows((doc_id,) for doc_id, _ in DOCS)
    assert (len(empty_table), empty_table.schema.names) == (
        0,
        edge_case_table.schema.names,
    )


def test_secret_findings_match_brute_force(rows):
    def build_expected_row(doc_id, text):
        base_spans = brute_force.find_secret_spans(text)
        linked_spans = [
            ("endpoint", *match.span())
            for match in re.finditer(r"10\.0\.0\.7", text or "")
        ]
        return (
            doc_id,
            digest(format_spans(base_spans)),
            format_spans(base_spans + linked_spans),
        )

    actual = rows(queries.secret_findings, "base_sha256", "spans")
    assert actual == sort_rows(build_expected_row(*doc) for doc in DOCS)
    assert (5, 1, 0, 0) in rows(
        queries.secret_findings, "n_assign", "n_access", "n_hex"
    )


def test_pii_findings_match_brute_force(rows):
    actual = rows(queries.personal_data_findings, "base_sha256", "spans")
    expected_spans = [
        (doc_id, format_spans(brute_force.find_pii_spans(text)))
        for doc_id, text in DOCS
    ]
    assert actual == sort_rows(
        (doc_id, digest(text), text) for doc_id, text in expected_spans
    )
    assert (5, 1, 1, 0) in rows(
        queries.personal_data_findings, "n_email", "n_ip", "n_card"
    )


def test_source_mixture_samples_only_documents_with_tokens(rows):
    actual = rows(queries.source_mixture, "n_tokens", "probability", "selected")
    assert [row[:2] for row in actual] == sort_rows(
        (n, len(brute_force.split_words(t))) for n, t in DOCS
    )
    for _, n_tokens, probability, selected in actual:
        assert (
            0 < probability <= 1 if n_tokens else (probability, selected) == (0, False)
        )


def test_near_duplicates_match_brute_force(rows):
    fingerprints = [brute_force.simhash(text) for _, text in DOCS]
    components = brute_force.find_connected_components(dict(enumerate(fingerprints)))

    def get_component_id(index):
        ids = (
            doc_id
            for i, (doc_id, _) in enumerate(DOCS)
            if components[i] == components[index]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (n, f"{fingerprints[i]:016x}", get_component_id(i))
        for i, (n, _) in enumerate(DOCS)
    ]
    assert rows(queries.near_duplicates, "fingerprint", "component_id") == sort_rows(
        expected
    )
    assert {(4, 2), (9, 5), (None, None)} < set(
        rows(queries.near_duplicates, "component_id")
    )


def test_language_model_scores_match_brute_force(rows):
    train_texts = [text for doc_id, text in DOCS if get_hash_bucket(doc_id, 7) != 2]
    scores = brute_force.unigram_scores(train_texts, [text for _, text in DOCS])
    expected_rows = sort_rows(
        (n, get_hash_bucket(n, 7) == 2, *score) for (n, _), score in zip(DOCS, scores)
    )
    columns = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for actual, expected in zip(
        rows(queries.language_model_scores, *columns), expected_rows
    ):
        assert (
            actual[:5] == expected[:5]
            and actual[5] == pytest.approx(expected[5])
            and actual[6] < 0
        )


def test_toxicity_predictions_match_labels(rows):
    for doc_id, held_out, score, predicted in rows(
        queries.toxicity_scores, "held_out", "score", "predicted"
    ):
        assert held_out == (get_hash_bucket(doc_id, 5) == 0) and 0 <= score <= 1
        assert predicted == (score >= 0.5) == (doc_id in range(101, 160, 2))


def test_quality_metrics_match_brute_force(rows):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = rows(queries.quality_verdicts, *columns, "base_failed", "kept")
    metrics = (
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in DOCS
    )
    assert actual == sort_rows((*row, row[1] < 10, row[1] >= 10) for row in metrics)


def test_token_round_trip(rows):
    encoding = brute_force.build_reference_encoding()
    encoded = (
        (n, text or "", encoding.encode_ordinary(text or "")) for n, text in DOCS
    )
    assert rows(
        queries.token_round_trip, "n_tokens", "ids_sha256", "decoded_sha256"
    ) == sort_rows(
        (n, len(ids), digest(",".join(map(str, ids))), digest(text))
        for n, text, ids in encoded
    )


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "small_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL, id="exact"
        ),
        pytest.param(
            queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, id="passages"
        ),
    ],
)
def test_query_matches_reference_sql(request, spark, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0
