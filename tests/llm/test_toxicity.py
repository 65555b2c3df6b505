"""Tests for the toxicity classifier. All abusive sentences are synthetic."""

import random

from pyspark.sql.functions import col

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import LABEL_SCHEMA, make_corpus, generate_text
from tillbook.llm import queries
from tillbook.llm.toxicity import TrainingConfig, generate_counterfactuals, fit_toxicity


def fit_classifier(spark, examples, **config_overrides):
    docs = make_corpus(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = make_df(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)], LABEL_SCHEMA
    )
    return fit_toxicity(docs, labels, TrainingConfig(**config_overrides))


def predict_scores(spark, classifier, texts):
    scores_df = make_corpus(spark, enumerate(texts)).select(
        "doc_id", classifier.score(col("text"))
    )
    return [score for _, score in collect_sorted_rows(scores_df)]


def test_counterfactuals_swap_identity_terms_within_group():
    counterfactuals = generate_counterfactuals(
        {"two", "cats"}, [("cats", "dogs", "hens"), ("red", "blue")]
    )
    assert counterfactuals == [{"two", "dogs"}, {"two", "hens"}]


def test_counterfactual_penalty_reduces_identity_bias_and_still_flags_abuse(spark):
    rng = random.Random(1)
    insults = ["nitwits", "dimwits", "oafs", "louts", "boors"]
    examples = [
        (f"{generate_text(n, 8)}. Elderly {rng.choice(insults)}!", 1) for n in range(60)
    ]
    neutral_terms = ["Young", "Kind"]
    examples += [
        (f"{generate_text(-n, 8)}. {rng.choice(neutral_terms)} people.", 0)
        for n in range(200)
    ]
    eval_texts = [
        "My neighbour is elderly.",
        "Young louts!",
        f"{generate_text('padding', 50)} oafs",
    ]

    neutral_score, *_ = predict_scores(
        spark, fit_classifier(spark, examples, counterfactual_weight=0), eval_texts
    )
    assert neutral_score > 0.5
    neutral_score, *abusive_scores = predict_scores(
        spark, fit_classifier(spark, examples), eval_texts
    )
    assert neutral_score < 0.1 and min(abusive_scores) > 0.5


def test_training_respects_max_examples_and_max_features(spark):
    examples = [
        (f"{generate_text(n, 8)} {'nitwits' * (n % 2)}", n % 2) for n in range(200)
    ]
    assert (
        0
        < len(
            fit_classifier(
                spark, examples, max_examples=50, max_features=3
            ).model.weights
        )
        <= 3
    )
    assert not fit_classifier(spark, examples, max_examples=1).model.weights


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
