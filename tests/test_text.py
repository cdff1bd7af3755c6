"""Tests for tokenization, stop word removal, feature hashing and scoring. The texts are synthetic."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer

from tests.support import brute_force
from tests.support.compare import assert_same_rows, physical_plan
from tests.support.tables import EDGE_CASE_TEXTS, START_TIME
from tonewatch.functions.text import terms, tokens
from tonewatch.model.classifier import (
    MAX_NUM_FEATURES,
    MODELS_PER_PASS,
    Classifier,
    score_by_time,
)
from tonewatch.model.comparison import score_summary_by_version, prediction_changes
from tonewatch.operators.features import with_bucket
from tonewatch.operators.frames import create_small_df
from tonewatch.plans.inputs import Inputs

SPECIAL_CASING = ["İSTANBUL I", "ΟΔΟΣ ΟΔΟΣ.", "ẞ ǅ", "a\x1cb\x85c\u2028d\u3000e"]


def make_text_df(spark, texts):
    return create_small_df(spark, zip(texts), "text string")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("A  b!\tC ", ["a", "", "b!", "c"]),
        (" x", ["", "x"]),
        ("", [""]),
        ("  ", []),
        (None, []),
    ],
)
def test_only_trailing_empty_tokens_are_dropped(spark, text, expected):
    assert make_text_df(spark, [text]).select(tokens("text")).first()[0] == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \t\n\v\f\r\u00a0aÉ,", max_size=6), min_size=30, max_size=30))
def test_tokens_match_mllib_and_brute_force(spark, texts):
    df = make_text_df(spark, [*texts, *EDGE_CASE_TEXTS, *SPECIAL_CASING]).withColumn(
        "ours", tokens("text")
    )
    for row in Tokenizer(inputCol="text", outputCol="theirs").transform(df).collect():
        assert row.ours == row.theirs == brute_force.tokens(row.text)


def test_stop_words_match_whole_tokens_case_insensitively_and_are_not_parsed_as_sql(
    spark,
):
    df = make_text_df(spark, ["The the, it's a\\b ${env:HOME} x') x  x"])
    filtered_terms = df.select(
        terms("text", ["THE", "it's", "a\\b", "${env:home}", "x')"])
    ).first()[0]
    assert filtered_terms == ["the,", "x", "", "x"]


def test_buckets_match_standard_murmur3(spark):
    expected = {"": 3372, "a": 6467, "abcd": 7100, "hello": 9889, "é": 7903}
    assert (
        dict(with_bucket(make_text_df(spark, expected).toDF("term"), 10_000).collect())
        == expected
    )
    assert {term: brute_force.bucket(term) for term in expected} == expected


def test_scores_match_brute_force(spark, odd_dir):
    texts = [*EDGE_CASE_TEXTS, *SPECIAL_CASING]
    scored_df = (
        Inputs(spark, odd_dir).current_model().score(make_text_df(spark, texts), "text")
    )
    assert_same_rows(
        scored_df.select("text", "margin"),
        zip(texts, brute_force.latest_model_margins(odd_dir, texts)),
    )


def test_extreme_and_null_texts_are_scored_without_nan(spark, model):
    scored_df = model.score(
        make_text_df(spark, ["nasty " * 5_000, "nice " * 5_000, None]), "text"
    ).drop("text")
    assert_same_rows(
        scored_df, [(9_999.0, 1.0, 1), (-10_001.0, 0.0, 0), (None, None, None)]
    )


def test_scoring_avoids_shuffle_and_tokenizes_once(spark, sample_dir, model):
    tweets_df = Inputs(spark, sample_dir).table("labeled_tweets")
    plan = physical_plan(model.score(tweets_df, "tweet").filter("prediction = 1"))
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("split(") == 1


def test_scoring_handles_model_count_above_per_pass_limit(spark, model):
    versions = range(2 * MODELS_PER_PASS + 1)
    models = [
        replace(
            model,
            version=n,
            intercept=n % 2 - 0.5,
            saved_at=START_TIME + timedelta(hours=n),
        )
        for n in versions
    ]
    records = [("x", START_TIME + timedelta(hours=hour), 1) for hour in [-1, *versions]]
    df = create_small_df(spark, records, "text string, at timestamp_ntz, sentiment int")

    scored_df = score_by_time(df, "text", "at", models).select(
        "model_version", "prediction"
    )
    assert_same_rows(scored_df, [(None, None), *((n, n % 2) for n in versions)])
    summary_df = score_summary_by_version(df, "text", models).select(
        "model_version", "n_toxic"
    )
    assert_same_rows(summary_df, [(n, n % 2 * len(records)) for n in versions])
    changes_df = prediction_changes(df, models).select(
        "new_version", "old_version", "n_mended"
    )
    assert_same_rows(
        changes_df, [(n, n - 1, n % 2 * len(records)) for n in versions[1:]]
    )


def test_classifier_rejects_too_many_features_to_send_to_tasks():
    weights = np.zeros(MAX_NUM_FEATURES + 1)
    with pytest.raises(ValueError, match="number of buckets"):
        Classifier((), weights, weights, 0.0)
