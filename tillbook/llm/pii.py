"""Detect personal data (PII) using weak supervision, without labelled examples.

Three labelers vote on every candidate span. Spark counts the vote patterns across the corpus, and
expectation-maximisation uses the counts to estimate each labeler's reliability for each kind. The
resulting soft labels train a classifier that also uses a span's words, shape and context to make
the final prediction. The texts are read once and never shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillbook.llm.batches import slice_batches
from tillbook.llm.documents import doc_id, text_or_empty
from tillbook.llm.label_model import AGAINST, LabelModel, fit_label_model
from tillbook.llm.logistic import LinearModel, fit_logistic
from tillbook.llm.pii_labelers import KINDS, LABELERS, find_candidates, is_vote_feature
from tillbook.storage.scratch import materialize

CERTAIN_KINDS = tuple(kind.name for kind in KINDS if kind.certain)

_KIND_ORDER = {kind.name: index for index, kind in enumerate(KINDS)}
_POSITION_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_CANDIDATE_TYPE = pa.struct(
    [
        *_POSITION_FIELDS,
        ("votes", pa.list_(pa.int32())),
        ("features", pa.list_(pa.string())),
    ]
)
_SPAN_TYPE = pa.struct([*_POSITION_FIELDS, ("probability", pa.float64())])
_CANDIDATE_SCHEMA = """doc_id long, candidates array<struct<
    kind: string, start: long, end: long, votes: array<int>, features: array<string>>>"""


class _Example(NamedTuple):
    """A sampled candidate. ``stands_for`` is its sample weight within its (kind, votes) stratum."""

    kind: str
    votes: tuple[int, ...]
    features: list[str]
    stands_for: float


def find_personal_data(
    docs: DataFrame,
    threshold: float = 0.5,
    examples_per_kind: int = 2_000,
    features_per_kind: int | None = 200,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``(kind, start, end, probability)``.

    Well-formed matches of the ``CERTAIN_KINDS`` are always accepted. Other candidates are accepted
    if their probability is at least ``threshold`` and they overlap no accepted span; they are
    considered by descending probability, then by start. Offsets are zero-based code point positions
    with an exclusive end. Spans are sorted in ``KINDS`` order, then by start.

    Candidates with identical votes and features are deduplicated before counting and training. The
    classifier is trained on all candidates of a kind, or on a sample of ``examples_per_kind`` if
    there are more. The sample is stratified to cover every vote pattern, weighted by stratum size.

    The classifier always uses a candidate's kind and votes. ``features_per_kind`` limits only the
    word and shape features, whose number drives training time; ``None`` keeps them all. The most
    common features of each vote pattern are selected round-robin.

    Null or empty text has no spans. Duplicate rows each produce an output row, regardless of their
    ids, and do not affect other rows. Other columns are ignored, and empty input returns no rows.
    """
    candidates = materialize(
        docs.select(doc_id(), text_or_empty()).mapInArrow(
            _extract_candidate_batches, _CANDIDATE_SCHEMA
        )
    )
    distinct_candidates = (
        candidates.select(inline("candidates"))
        .select("kind", "votes", "features")
        .distinct()
    )
    pattern_counts = count_vote_patterns(distinct_candidates)
    label_models = {
        kind: fit_label_model(counts) for kind, counts in pattern_counts.items()
    }
    sample = _sample_candidates(distinct_candidates, pattern_counts, examples_per_kind)
    classifier = _fit_classifier(sample, label_models, features_per_kind)

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, probability: double>>"
    )
    def predict_spans(candidate_lists: pa.Array) -> pa.Array:
        span_lists = [
            _classify_candidates(doc_candidates.as_py(), classifier, threshold)
            for doc_candidates in candidate_lists
        ]
        return pa.array(span_lists, pa.list_(_SPAN_TYPE))

    return candidates.select("doc_id", predict_spans("candidates").alias("spans"))


def count_vote_patterns(candidates: DataFrame) -> dict[str, dict[tuple[int, ...], int]]:
    """Count the occurrences of each of the 27 possible ``votes`` patterns per ``kind``."""
    pattern_counts: dict[str, dict[tuple[int, ...], int]] = defaultdict(dict)
    for kind, votes, count in sorted(
        candidates.groupBy("kind", "votes").count().collect()
    ):
        pattern_counts[kind][tuple(votes)] = count
    return pattern_counts


def _extract_candidate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        candidate_lists = [
            list(find_candidates(text)) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "candidates": pa.array(candidate_lists, pa.list_(_CANDIDATE_TYPE)),
            }
        )


def _sample_candidates(
    distinct_candidates: DataFrame,
    pattern_counts: Mapping[str, Mapping[tuple[int, ...], int]],
    examples_per_kind: int,
) -> list[_Example]:
    """Fill the quota of each (kind, votes) stratum with its lowest-hash candidates."""
    quotas = {
        (kind, votes): quota
        for kind, sizes in pattern_counts.items()
        for votes, quota in _allocate_quotas(sizes, examples_per_kind).items()
    }
    rate = when(lit(False), 0.0)
    for (kind, votes), quota in quotas.items():
        in_stratum = (col("kind") == kind) & (col("votes") == lit(list(votes)))
        # Oversample so that random variation does not leave a stratum below its quota.
        rate = rate.when(
            in_stratum,
            (quota + 6 * math.sqrt(quota) + 30) / pattern_counts[kind][votes],
        )
    uniform_hash = shiftrightunsigned(xxhash64("features"), 11) / float(1 << 53)
    samples = defaultdict(list)
    for _, kind, votes, features in sorted(
        distinct_candidates.filter(uniform_hash < rate)
        .select(uniform_hash, "*")
        .collect()
    ):
        stratum = kind, tuple(votes)
        if len(samples[stratum]) < quotas[stratum]:
            samples[stratum].append(features)
    return [
        _Example(
            kind, votes, features, pattern_counts[kind][votes] / len(stratum_sample)
        )
        for (kind, votes), stratum_sample in samples.items()
        for features in stratum_sample
    ]


def _allocate_quotas(
    sizes: Mapping[tuple[int, ...], int], budget: int
) -> dict[tuple[int, ...], int]:
    """Split the budget evenly, at least one per stratum, passing unused quota to larger strata."""
    quotas = {}
    for votes in sorted(sizes, key=sizes.get):
        quotas[votes] = min(sizes[votes], max(1, budget // (len(sizes) - len(quotas))))
        budget -= quotas[votes]
    return quotas


def _fit_classifier(
    sample: Sequence[_Example],
    label_models: Mapping[str, LabelModel],
    features_per_kind: int | None,
) -> LinearModel:
    """Fit a classifier to the soft labels, using the features selected for each kind."""
    targets, rows_by_feature = [], defaultdict(list)
    for row_index, (kind, votes, features, _) in enumerate(sample):
        targets.append(label_models[kind].posterior(np.array([votes]))[0])
        for feature in features:
            rows_by_feature[feature].append(row_index)
    feature_columns = {
        feature: np.array(rows_by_feature[feature])
        for kind in label_models
        for feature in _select_features(
            (example for example in sample if example.kind == kind), features_per_kind
        )
    }
    sample_weights = np.array([example.stands_for for example in sample])
    return fit_logistic(
        feature_columns, np.array(targets), l1=0.02, l2=0.1, counts=sample_weights
    )


def _select_features(
    examples: Iterable[_Example], max_features: int | None
) -> list[str]:
    """Select all vote features and up to ``max_features`` word and shape features.

    Selection is round-robin across vote patterns so that rare patterns are represented.
    """
    vote_features = set()
    feature_counts = defaultdict(Counter)
    for _, votes, features, _ in examples:
        vote_features.update(filter(is_vote_feature, features))
        feature_counts[votes].update(
            feature for feature in features if feature not in vote_features
        )
    rounds = zip_longest(*(counts.most_common() for counts in feature_counts.values()))
    ranked = dict.fromkeys(
        feature for feature, _ in filter(None, chain.from_iterable(rounds))
    )
    return sorted(vote_features) + list(ranked)[:max_features]


def _classify_candidates(
    candidates: list[dict], classifier: LinearModel, threshold: float
) -> list[dict]:
    """Classify one text's candidates and return the accepted spans with their probabilities."""
    spans, uncertain = [], []
    for candidate in candidates:
        kind = KINDS[_KIND_ORDER[candidate["kind"]]]
        is_malformed = candidate["votes"][LABELERS.index("regex")] == AGAINST
        if not (is_malformed and (kind.certain or kind.has_checksum)):
            candidate["probability"] = classifier.probability(candidate["features"])
            (spans if kind.certain else uncertain).append(candidate)

    covered_offsets = {
        offset for span in spans for offset in range(span["start"], span["end"])
    }
    for candidate in sorted(
        uncertain, key=lambda span: (-span["probability"], span["start"])
    ):
        offsets = range(candidate["start"], candidate["end"])
        if candidate["probability"] >= threshold and covered_offsets.isdisjoint(
            offsets
        ):
            spans.append(candidate)
            covered_offsets.update(offsets)
    return sorted(spans, key=lambda span: (_KIND_ORDER[span["kind"]], span["start"]))
