"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input schema. Null text is treated as empty and is retained
until the mixing stage, which never samples documents without words. Exact deduplication also
removes duplicate rows. Rows with a null id, source or language are processed like any other row,
and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import queries
from tillbook.llm.batches import set_default_arrow_batch_size
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.session import build_session
from tillbook.storage.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``."""
    set_default_arrow_batch_size(spark)
    return queries.train_toxicity_classifier(docs, sf_dir).drop_toxic(
        docs, queries.TOXIC_SCORE
    )


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each group."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to get a balanced mixture of sources, languages and topics."""
    return queries.build_balanced_mixture(docs).sample(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and a digest of the decoded text for round-trip checks."""
    set_default_arrow_batch_size(spark)
    return queries.tokenize_round_trip(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_duplicates),
    ("simhash_near_dedup", without_near_duplicates),
    ("source_mixing", mixed_to_targets),
    ("byte_level_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and write the token ids."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
