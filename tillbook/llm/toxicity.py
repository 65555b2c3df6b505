"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

Abusive text often names groups of people, so a naive classifier learns the identity terms and flags
neutral mentions. Here every labelled sentence with an identity term is paired with counterfactuals
that substitute another term from the same category, and the squared difference between the logits
is penalised (counterfactual logit pairing, Garg et al., 2019).

The model is a logistic regression on the presence of words and word stems that are more common in
toxic texts, so padding a text with any amount of benign content does not dilute its score.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    log,
    sort_array,
    when,
    xxhash64,
)

from tillbook.llm.batches import slice_batches
from tillbook.llm.documents import doc_id, text_or_empty
from tillbook.llm.logistic import LinearModel, fit_logistic
from tillbook.storage.scratch import materialize

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "transgender", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "arab", "latino", "hispanic", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "turkish",
        "german",
        "french",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)
STEM_LENGTHS = range(3, 9)

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
# Longer words contribute only their stems, which bounds the model size.
_MAX_WORD_LENGTH = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    Training uses at most ``max_examples`` distinct labelled texts, sampled by hash, and at most
    ``max_features`` features. ``counterfactual_weight`` is the penalty weight for each sentence
    with an identity term, relative to one example's loss; 0 disables the penalty.
    """

    max_examples: int = 30_000
    max_features: int = 1_024
    counterfactual_weight: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    l1: float = 0.3
    l2: float = 0.02


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted classifier. Scores depend only on the text and need no shuffle.

    Null or empty text is scored as text with no known features. Duplicate rows get the same score,
    and an empty input produces an empty result.
    """

    model: LinearModel

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic."""
        model, prefix_len = self.model, STEM_LENGTHS[0]
        prefixes = {feature[:prefix_len] for feature in model.weights}

        def score_text(text: str) -> float:
            words = {
                word
                for word in _WORD.findall(text.lower())
                if word[:prefix_len] in prefixes
            }
            return model.probability(features_of(words) & model.weights.keys())

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                [score_text(text.as_py() or "") for text in texts], pa.float64()
            )

        return toxicity(text)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.score(text_or_empty()) < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityClassifier:
    """Fit a classifier on the documents whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    Null ids and labels are skipped. Duplicate texts form one example, which is toxic if any copy
    is labelled toxic. With no toxic examples, nothing is classified as toxic. Other columns of
    either input are ignored.
    """
    examples, targets = _sample_examples(docs, labels, config.max_examples)
    features = examples.mapInArrow(
        _extract_features, "example int, toxic int, features array<string>"
    )
    occurrences = features.select(
        "example", "toxic", explode("features").alias("feature")
    )
    vocab = _select_features(occurrences, targets, config.max_features)

    postings = (
        occurrences.filter(col("feature").isin(vocab))
        .groupBy("feature")
        .agg(sort_array(collect_list("example")))
        .toArrow()
    )
    inverted_index = {
        name.as_py(): rows.values.to_numpy() for name, rows in zip(*postings.columns)
    }
    penalty = _counterfactual_penalty(examples, set(vocab), config)
    ranked_index = {feature: inverted_index[feature] for feature in vocab}
    return ToxicityClassifier(
        fit_logistic(ranked_index, targets, config.l1, config.l2, penalty)
    )


def features_of(words: Collection[str]) -> set[str]:
    """Return whole-word features and prefix features, the latter marked with a trailing ``*``."""
    stems = {f"{word[:n]}*" for word in words for n in STEM_LENGTHS if n <= len(word)}
    return stems.union(word for word in words if len(word) <= _MAX_WORD_LENGTH)


def generate_counterfactuals(
    words: set[str], groups: Iterable[Sequence[str]]
) -> list[set[str]]:
    """Return one word set for each substitution of an identity term by another in its group."""
    return [
        words - {term} | {replacement}
        for group in groups
        for term in words.intersection(group)
        for replacement in group
        if replacement != term
    ]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a sample of distinct labelled texts, indexed by ``example``, and their labels."""
    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "text_hash", xxhash64("text")
    )
    valid_labels = labels.select(doc_id(), col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sample = (
        texts.join(materialize(valid_labels.distinct()), "doc_id")
        .groupBy("text_hash")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy("text_hash")
        .limit(limit)
        .toArrow()
    )
    indexed = sample.append_column("example", pa.array(range(len(sample)), pa.int32()))
    sampled_texts = texts.join(
        broadcast(docs.sparkSession.createDataFrame(indexed)), "text_hash"
    )
    examples = materialize(sampled_texts.select("example", "toxic", "text").distinct())
    return examples, sample["toxic"].to_numpy().astype(float)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = (set(_WORD.findall(text.lower())) for text in batch["text"].to_pylist())
        features = pa.array(map(features_of, words), pa.list_(pa.string()))
        yield batch.drop_columns("text").append_column("features", features)


def _select_features(
    occurrences: DataFrame, targets: np.ndarray, limit: int
) -> list[str]:
    """Return the top features with an above-average toxic rate, ranked by log-likelihood ratio."""
    base_rate = (targets.sum() + 0.5) / (len(targets) + 1)
    n_toxic, n_texts = col("toxic"), col("texts")

    def llr_term(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (n_texts * float(rate)))).otherwise(
            0.0
        )

    log_likelihood_ratio = llr_term(n_toxic, base_rate) + llr_term(
        n_texts - n_toxic, 1 - base_rate
    )
    ranked = (
        occurrences.groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
        .filter((n_toxic > 1) & (n_toxic > n_texts * float(base_rate)))
        .orderBy(log_likelihood_ratio.desc(), "feature")
    )
    return [row.feature for row in ranked.limit(limit).collect()]


def _counterfactual_penalty(
    examples: DataFrame, vocab: set[str], config: TrainingConfig
) -> dict[str, dict[str, float]]:
    """Build the matrix whose quadratic form sums each sentence's mean squared logit difference."""
    terms = {term for group in config.identity_terms for term in group}

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[tuple[str, str]] = Counter()
        texts = (text.as_py().lower() for batch in batches for text in batch["text"])
        for sentence in (
            sentence for text in texts for sentence in _SENTENCE.findall(text)
        ):
            if terms.isdisjoint(words := set(_WORD.findall(sentence))):
                continue
            original = features_of(words) & vocab
            for variant in (
                variants := generate_counterfactuals(words, config.identity_terms)
            ):
                for left, right in product(
                    original ^ (features_of(variant) & vocab), repeat=2
                ):
                    sign = 1 if (left in original) == (right in original) else -1
                    sums[left, right] += sign / len(variants)
        if sums:
            columns = [*map(list, zip(*sums)), list(sums.values())]
            yield pa.record_batch(columns, names=["one", "other", "product"])

    pairs = examples.select("text").mapInArrow(
        sum_products, "one string, other string, product double"
    )
    matrix: dict[str, dict[str, float]] = defaultdict(dict)
    for left, right, total in sorted(
        pairs.groupBy("one", "other").sum("product").collect()
    ):
        matrix[left][right] = 2 * config.counterfactual_weight * total
    return matrix
