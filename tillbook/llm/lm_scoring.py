"""Score the likelihood of each text under language models trained on the corpus itself."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
)

from tillbook.llm.batches import slice_batches
from tillbook.llm.context_tree import (
    BOUNDARY,
    extract_byte_ngrams,
    add_ngram_probabilities,
)
from tillbook.llm.documents import doc_id, text_or_empty
from tillbook.llm.item_tables import (
    FrequentLookup,
    count_items,
    collect_frequent_items,
    lookup_rare_items,
)
from tillbook.storage.scratch import materialize

_PARTIAL_SCORE_TYPES = {
    "doc_id": "long",
    "held_out": "boolean",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "rare_tokens": "array<binary>",
    "n_bytes": "long",
    "score": "double",
    "rare_grams": "array<long>",
}
_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, broadcast_items: int = 1 << 19
) -> DataFrame:
    """Score every row using models trained on the rows that are not ``held_out``.

    Each text is tokenized into ASCII-lowercased words plus an end token. ``score`` is the log10
    probability of the space-joined tokens under context-tree weighting with ``depth`` bytes of
    context; ``bits_per_byte`` is the equivalent code length divided by ``n_bytes``. ``base_score``
    is the log10 probability under a unigram baseline with add-one smoothing. ``n_known`` counts how
    many of the ``n_tokens`` occur among the ``train_tokens``. ``broadcast_items`` limits memory use
    and does not affect the results.

    Null or empty text consists of just the end token. A null ``held_out`` is treated as false.
    Duplicate rows are each trained on and scored, regardless of their ids. With no training data,
    each byte costs eight bits. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        doc_id(),
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().cast("binary").alias("text"),
    )
    split_ngrams = partial(_split_ngrams, depth=depth)
    ngrams = materialize(
        add_ngram_probabilities(count_items(texts, split_ngrams, "long"), depth)
    )
    tokens, train_tokens = _fit_unigram_model(
        count_items(texts, _split_tokens, "binary")
    )
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (
            collect_frequent_items(tokens, ["n_known", "base_score"], broadcast_items),
            collect_frequent_items(ngrams, ["log10_p"], broadcast_items),
        )
    )

    def score_frequent_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = [FrequentLookup(table) for table in broadcast_tables.value]
        for batch in slice_batches(batches):
            columns = [batch["doc_id"], batch["held_out"]]
            batch_texts = batch["text"].to_pylist()
            for split, lookup in zip((_split_tokens, split_ngrams), lookups):
                items, lengths = split(batch_texts)
                columns += [lengths, *lookup.sums(items, lengths)]
            yield pa.record_batch(columns, names=list(_PARTIAL_SCORE_TYPES))

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _PARTIAL_SCORE_TYPES.items()
    )
    partial_scores = materialize(
        texts.mapInArrow(score_frequent_items, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_tokens = lookup_rare_items(partial_scores, "rare_tokens", tokens).select(
        "row", "n_known", "base_score"
    )
    rare_ngrams = lookup_rare_items(partial_scores, "rare_grams", ngrams).selectExpr(
        "row", "log10_p AS score"
    )
    rare_scores = (
        rare_tokens.unionByName(rare_ngrams, allowMissingColumns=True)
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    return (
        partial_scores.join(rare_scores, "row", "left")
        .withColumns(
            {name: expr(f"{name} + ifnull(rare_{name}, 0)") for name in _SUM_COLUMNS}
        )
        .withColumn("train_tokens", lit(train_tokens).cast("long"))
        .withColumn("bits_per_byte", -col("score") * math.log2(10) / col("n_bytes"))
        .select(
            *(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                "train_tokens",
                "base_score",
            ),
            *("score", "n_bytes", "bits_per_byte"),
        )
    )


def _fit_unigram_model(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each token's ``n_known`` and ``base_score``, and the total training token count."""
    is_known = col("trained") > 0
    total, vocab_size = counts.agg(
        coalesce(F.sum("trained"), lit(0)), count_if(is_known)
    ).first()
    log10_p = log10((col("trained") + 1) / (total + vocab_size + 1))
    return (
        counts.withColumns({"n_known": is_known.cast("long"), "base_score": log10_p}),
        total,
    )


def _split_tokens(texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
    tokens = [[*text.lower().split(), BOUNDARY] for text in texts]
    lengths = [len(text_tokens) for text_tokens in tokens]
    return np.fromiter(chain.from_iterable(tokens), object, sum(lengths)), lengths


def _split_ngrams(texts: list[bytes], depth: int) -> tuple[np.ndarray, list[int]]:
    normalised = [b" ".join(text.lower().split()) + BOUNDARY for text in texts]
    return extract_byte_ngrams(normalised, depth), [len(text) for text in normalised]
