"""Tests comparing chunked BPE encoding with tiktoken on unchunked text."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_corpus
from tillbook.llm.bpe import BytePairCodec


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(4, 1), (5, 5), (13, 8), (64, 32)]
)
def test_chunked_encoding_matches_unchunked_encoding(spark, chunk_chars, overlap):
    rng = random.Random(chunk_chars)
    fragments = [
        "'",
        "'",
        "ll",
        "l",
        "s",
        "re",
        " ",
        " ",
        "\n",
        "!",
        "7",
        "word",
        "日本",
        "\U0001f415",
    ]
    fragments += [
        "\u0301",
        "\u088f",
        "\x85",
        "\x1c",
        "<|endoftext|>",
        " " * 40,
        "x" * 40,
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(150)
    ]
    rows += [rows[-1], (149, "the same id " * 20), (None, "no id " * 30)]
    codec = BytePairCodec(spark, brute_force.get_rank_file_path(), chunk_chars, overlap)
    actual = collect_sorted_rows(
        codec.encode(make_corpus(spark, rows), round_trip=True)
    )
    reference_encoding = brute_force.build_reference_encoding()
    expected = [
        (n, reference_encoding.encode_ordinary(text), text.encode()) for n, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_duplicate_long_rows_are_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    text = "one row that is longer than a chunk " * 3
    codec = BytePairCodec(
        spark, brute_force.get_rank_file_path(), chunk_chars=32, overlap=16
    )
    encoded_df = codec.encode(make_corpus(spark, [(7, text)] * 1003))
    actual = encoded_df.withColumn("task", spark_partition_id()).collect()
    expected_ids = brute_force.build_reference_encoding().encode_ordinary(text)
    assert [(row.doc_id, row.ids) for row in actual] == [(7, expected_ids)] * 1003
    assert max(Counter(row.task for row in actual).values()) < 600


def test_decode_returns_raw_bytes_or_null(spark):
    codec = BytePairCodec(spark, brute_force.get_rank_file_path())
    partial_utf8_token = brute_force.build_reference_encoding().encode_single_token(
        b"\xc3"
    )
    token_id_lists = [[partial_utf8_token], [], None, [1, None], [-1], [50_256]]
    df = spark.createDataFrame(enumerate(token_id_lists), "place int, ids array<int>")
    decoded = [
        value
        for _, value in collect_sorted_rows(
            df.select("place", codec.decode(col("ids")))
        )
    ]
    assert decoded == [b"\xc3", b"", None, None, None, None]
