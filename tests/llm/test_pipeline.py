"""Tests for the corpus pipeline, end to end and per stage on edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_ROWS
from tillbook.llm.documents import select_one_row_per_key, row_key
from tillbook.llm.queries import read_documents
from tillbook.storage.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)
TOXIC_IDS = range(101, 160, 2)


@pytest.fixture(scope="module")
def outputs(spark, odd_corpus_dir, empty_corpus_dir):
    def run_stage(stage):
        data_dirs = (odd_corpus_dir, empty_corpus_dir)
        return [
            stage(spark, read_documents(spark, data_dir), data_dir).toArrow()
            for data_dir in data_dirs
        ]

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_stage, stage) for name, stage in STAGES.items()}


def get_stage_rows(outputs, stage):
    return [tuple(row.values())[:4] for row in outputs[stage].result()[0].to_pylist()]


@pytest.mark.parametrize("stage", list(STAGES)[:-1])
def test_filter_stages_preserve_columns_and_row_values(outputs, stage):
    edge_case_table, empty_table = outputs[stage].result()
    columns = ["doc_id", "text", "lang", "source", *CLASHING_COLUMNS]
    assert (
        edge_case_table.schema.names == empty_table.schema.names == columns
        and len(empty_table) == 0
    )
    assert all(
        set(edge_case_table[name].to_pylist()) == {name} for name in CLASHING_COLUMNS
    )
    assert set(get_stage_rows(outputs, stage)) < set(EDGE_CASE_ROWS)


def test_only_toxic_documents_are_rejected(outputs):
    non_toxic_rows = [row for row in EDGE_CASE_ROWS if row[0] not in TOXIC_IDS]
    assert sorted(get_stage_rows(outputs, "toxicity"), key=repr) == sorted(
        non_toxic_rows, key=repr
    )


def test_exact_dedup_keeps_one_row_per_text(outputs):
    deduped_rows = get_stage_rows(outputs, "exact_dedup")
    assert sorted(row[1] or "" for row in deduped_rows) == sorted(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )
    assert {3, 8} < {row[0] for row in deduped_rows}


def test_near_dedup_keeps_one_row_per_component(outputs):
    ids = [row[0] for row in get_stage_rows(outputs, "simhash_near_dedup")]
    expected = [-(2**63), None, 1, 2, 5, 6, 7, 7, *range(100, 160)]
    assert sorted(ids, key=repr) == sorted(expected, key=repr)


def test_select_one_row_per_key_shuffles_each_side_once(
    spark, odd_corpus_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs = read_documents(spark, odd_corpus_dir)
    select_one_row_per_key(docs, materialize(docs.select(row_key()))).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_every_row_is_encoded(outputs):
    assert [len(table) for table in outputs["byte_level_bpe"].result()] == [
        len(EDGE_CASE_ROWS),
        0,
    ]


def test_pipeline_applies_all_stages(spark, odd_corpus_dir):
    encoding = brute_force.build_reference_encoding()
    result = corpus_pipeline.run(spark, odd_corpus_dir).collect()
    decoded_docs = [(row.doc_id, encoding.decode(row.ids)) for row in result]
    eligible_docs = {
        row[:2] for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 4, 9, *TOXIC_IDS)
    }
    assert (
        len(decoded_docs) == len(set(decoded_docs)) > 0
        and set(decoded_docs) < eligible_docs
    )
    assert [row.decoded_sha256 for row in result] == [
        brute_force.digest(t) for _, t in decoded_docs
    ]
