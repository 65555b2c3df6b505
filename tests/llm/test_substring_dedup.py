"""Tests for the count-min sketch and substring deduplication."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, generate_text
from tillbook.llm.count_min import PIECE_SCHEMA, ShardedSketch
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.text_blocks import assign_blocks


def test_merged_sketch_has_no_false_negatives_and_few_false_positives(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    blocks = [
        np.arange(0, 20_000),
        np.arange(19_000, 39_000),
        np.array([50_000, 50_000, 50_001]),
    ]
    blocks = [keys.astype(np.uint64) for keys in blocks]
    sketch = ShardedSketch(shards=5, width=1 << 16)
    partial_sketches = pa.concat_tables(
        sketch.pieces(block, keys) for block, keys in enumerate(blocks)
    )
    merged_rows = sketch.merged(
        spark.createDataFrame(partial_sketches, PIECE_SCHEMA)
    ).collect()
    for block, keys in enumerate(blocks):
        cells = np.concatenate([row.cells for row in merged_rows if row.block == block])
        is_candidate = sketch.may_repeat(keys, cells)
        is_duplicate = (keys == 50_000) | (keys >= 19_000) & (keys < 20_000)
        assert (
            is_candidate[is_duplicate].all()
            and is_candidate[~is_duplicate].mean() < 0.01
        )


@pytest.mark.parametrize(
    ("window", "sketch"),
    [(1, None), (4, ShardedSketch(3, width=2)), (7, ShardedSketch(4)), (50, None)],
)
def test_dedup_matches_brute_force_across_blocks_and_sketch_sizes(
    spark, window, sketch
):
    rng = random.Random(window)
    shared_words = generate_text("shared", 300).split()

    def generate_fragment():
        start = rng.randrange(200)
        passage = rng.choice(" \n\t").join(
            shared_words[start : start + window + rng.randint(-2, 9)]
        )
        return rng.choice(
            [
                passage,
                passage,
                generate_text(rng.random(), 20),
                "again " * rng.randrange(70),
            ]
        )

    texts = {
        n: "  ".join(generate_fragment() for _ in range(rng.randrange(4)))
        for n in range(-20, 100)
    }
    deduped_df = remove_repeated_passages(
        make_corpus(spark, texts.items()), window, 3000, sketch
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed", "text") == [
        (
            doc_id,
            len(brute_force.split_words(texts[doc_id])) - len(retained_words),
            " ".join(retained_words),
        )
        for doc_id, retained_words in brute_force.remove_repeated_spans(
            texts, window
        ).items()
    ]


def test_heavily_duplicated_row_does_not_skew_block_sizes(spark):
    passage = generate_text("passage", 10)
    suffix = generate_text("own", 5)
    rows = [(0, passage), *((n, generate_text(n, 15)) for n in range(1, 2000))]
    docs = make_corpus(spark, rows + [(None, f"{passage} {suffix}")] * 1001).select(
        "doc_id", "text"
    )

    assigned_df, total_bytes = assign_blocks(docs, block_bytes=10_000)
    block_sizes = Counter()
    for _, text, block in assigned_df.collect():
        block_sizes[block] += len(text.encode()) + 8
    assert block_sizes.total() == total_bytes and max(block_sizes.values()) < 20_000

    deduped_df = remove_repeated_passages(docs, window=10, block_bytes=10_000)
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(
        rows + [(None, suffix)] * 1001
    )


def test_texts_are_shuffled_once(spark, odd_corpus_dir, capsys):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall("FileScan", final_plan)) == 1
