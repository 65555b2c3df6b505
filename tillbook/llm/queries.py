"""Each corpus operator with its production settings, on a folder with ``documents.parquet``.

The queries return a row for each document. Large outputs are given as SHA-256 digests, so that
two runs can be compared cheaply; the operators themselves return the texts, spans and ids.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillbook.llm.batches import set_default_arrow_batch_size
from tillbook.llm.bpe import BytePairCodec
from tillbook.llm.documents import doc_id, in_fold, text_or_empty
from tillbook.llm.exact_dedup import find_exact_duplicate_groups
from tillbook.llm.host_quality import evaluate_documents
from tillbook.llm.lm_scoring import score_texts
from tillbook.llm.mixing import Marginal, Mixture, fit_mixture, lexical_topic
from tillbook.llm.pii import CERTAIN_KINDS, find_personal_data
from tillbook.llm.secret_scan import STRONG_KINDS, find_secrets
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.toxicity import ToxicityClassifier, fit_toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOXIC_SCORE = 0.5

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
           coalesce(doc_id, 9223372036854775807) AS rank,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row, rank, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT row, place, word,
           place + 49 <= n_words AND rank > min(rank) OVER (PARTITION BY passage) AS repeats
    FROM passages
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), totals AS (
    SELECT row, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def train_toxicity_classifier(docs: DataFrame, data_dir: str) -> ToxicityClassifier:
    """A classifier fitted to ``labels.parquet``, of which a fifth is held out for measuring it."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return fit_toxicity(docs, labels.filter(~_is_toxicity_holdout()))


def build_balanced_mixture(docs: DataFrame) -> Mixture:
    """Fit a mixture of half the tokens that downweights large sources, languages and topics."""
    marginals = (
        Marginal("topic", lexical_topic(text_or_empty()), exponent=0.7),
        Marginal("lang", col("lang"), exponent=0.7),
        Marginal("source", col("source"), exponent=0.5),
    )
    return fit_mixture(docs, marginals, token_share=0.5)


def tokenize_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded text.

    ``tokenizer_dir`` holds the rank file and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    rank_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    codec = BytePairCodec(docs.sparkSession, rank_file)
    ids = col("ids")
    return codec.encode(docs, round_trip=True).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        ids,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document, including associated weak matches."""
    return _summarize_spans(find_secrets(read_documents(spark, data_dir)), STRONG_KINDS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability and sampling decision in the balanced mix."""
    docs = read_documents(spark, data_dir)
    return build_balanced_mixture(docs).decisions(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    groups = find_exact_duplicate_groups(
        read_documents(spark, data_dir), keep="largest"
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on six of seven folds."""
    return score_texts(read_documents(spark, data_dir), held_out=in_fold(2, folds=7))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    deduped = remove_repeated_passages(read_documents(spark, data_dir), window=50)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    score = (
        train_toxicity_classifier(docs, data_dir).score(text_or_empty()).alias("score")
    )
    scored = docs.select(doc_id(), _is_toxicity_holdout().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= TOXIC_SCORE).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether its source is rejected."""
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repetitive"]))
    return evaluate_documents(read_documents(spark, data_dir), address="source").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_round_trip(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII detected in each document."""
    return _summarize_spans(
        find_personal_data(read_documents(spark, data_dir)), CERTAIN_KINDS
    )


def _is_toxicity_holdout() -> Column:
    return in_fold(0, folds=5)


def _summarize_spans(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of ``base_kinds`` spans, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", labels)

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
