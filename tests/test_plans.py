"""Test that query plans avoid recomputation and filter rows early."""

import re

import numpy as np

from tests.support.compare import assert_same_rows, physical_plan
from tonewatch.jobs.datasets import read_dataset
from tonewatch.model.classifier import Classifier
from tonewatch.model.explain import explain_flagged
from tonewatch.operators.frames import create_small_df
from tonewatch.plans import jobs, scoring, steps
from tonewatch.plans.inputs import Inputs


def test_dataset_is_not_reparsed_on_reuse(spark, work, odd_dir):
    (path,) = work.dataset_folders(corpus=Inputs(spark, odd_dir).corpus())
    assert "Scan csv" not in physical_plan(read_dataset(spark, path))


def test_holdout_is_not_rescored_after_training(spark, odd_dir):
    plan = physical_plan(jobs.train_classifier(spark, odd_dir))
    assert "Scan csv" not in plan and "UDF" not in plan


def test_only_rows_within_class_quota_are_numbered(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(steps, "DEFAULT_CAP", 5)
    assert (
        spark.read.parquet(
            *steps.filter_class_quota(spark, sample_dir).inputFiles()
        ).count()
        == 10
    )


def test_top_weighted_terms_filters_buckets_before_aggregation(spark, odd_dir):
    plan = physical_plan(scoring.top_weighted_terms(spark, odd_dir))
    assert re.search(r"Condition : .*indices.* INSET", plan).start() < plan.index(
        "partial_count"
    )


def test_predictions_are_explained_without_shuffle(spark):
    model = Classifier(("the",), np.ones(16), np.ones(16), intercept=1.0)
    texts = ["d c b a D the the the", "the", None, "z " * 5_000 + "y"]
    explained_df = explain_flagged(
        create_small_df(spark, enumerate(texts), "msg_offset bigint, text string"),
        model,
        places=3,
    )
    expected = [
        (0, 1, "d", 2),
        (0, 2, "a", 1),
        (0, 3, "b", 1),
        (3, 1, "z", 5_000),
        (3, 2, "y", 1),
    ]
    assert_same_rows(explained_df.drop("contribution"), expected)
    assert explained_df.count() == 5 and "Exchange" not in physical_plan(explained_df)
    assert_same_rows(
        explained_df.filter("term = 'b'").groupBy("place").count(), [(3, 1)]
    )


def test_preview_returns_rows_with_non_null_ids(spark, sample_dir):
    assert (
        steps.preview_rows(spark, sample_dir).filter("tweet_id IS NOT NULL").count()
        == 10
    )
