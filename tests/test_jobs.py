"""Tests for end-to-end jobs that have no exact expected output."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tonewatch.plans import jobs


def test_trained_classifier_meets_min_auc_on_test_set(spark, sample_dir):
    result = jobs.train_classifier(spark, sample_dir).toArrow()
    test_rows = brute_force.filter_by_hash_buckets(
        brute_force.corpus(sample_dir), range(3)
    )
    assert_same_rows(result.select(["tweet_id", "label", "tweet"]), test_rows)
    scored = result.to_pandas()
    auc = brute_force.roc_auc(scored.margin.to_numpy(), scored.label)
    assert auc >= 0.75 and np.allclose(scored.roc_auc, auc)
    assert np.allclose(scored.probability, (1 + np.tanh(scored.margin / 2)) / 2)
    assert (scored.prediction == (scored.margin > 0)).all()


def test_exported_model_scores_match_across_plain_spark_batch_and_streaming(
    spark, sample_dir
):
    scored = jobs.standard_model_handover(spark, sample_dir).toArrow().to_pandas()
    n_test = len(
        brute_force.filter_by_hash_buckets(brute_force.corpus(sample_dir), range(3))
    )
    assert scored.model.value_counts().to_dict() == {
        "current": n_test,
        "trained": n_test,
    }
    assert np.allclose(scored.margin, scored.plain_margin) and np.allclose(
        scored.margin, scored.batch_margin
    )
    assert (scored.stream_prediction == (scored.batch_margin > 0)).all()
    trained_scores = scored[scored.model == "trained"]
    assert (
        brute_force.roc_auc(trained_scores.margin.to_numpy(), trained_scores.label)
        >= 0.75
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_published_messages_are_sampled_uniformly_from_test_set(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    test_rows = brute_force.filter_by_hash_buckets(
        brute_force.corpus(data_dir), range(3)
    )
    counts = Counter((key, text, label) for key, label, text in test_rows)
    rows = jobs.publish_sample(spark, data_dir).collect()
    n = counts.total()
    sampled = {row[:3] for row in rows}
    tolerance = 2.5 * math.sqrt(n)

    assert len(rows) == n and sampled <= set(counts)
    assert all(datetime.strptime(row.sent_at, "%Y-%m-%d %H:%M:%S") for row in rows)
    assert sum(row.sentiment for row in rows) == pytest.approx(
        sum(row[2] for row in counts.elements()), abs=tolerance
    )
    assert len(sampled) == pytest.approx(
        sum(1 - (1 - count / n) ** n for count in counts.values()), abs=tolerance
    )


def test_run_all_jobs_scores_every_test_row_once(spark, sample_dir):
    sorted_rows = sorted(
        brute_force.corpus(sample_dir),
        key=lambda row: (row[2].encode(), row[0] is not None, row[0]),
    )
    capped_by_class = [
        [row for row in sorted_rows if row[1] == label][:10_000] for label in (0, 1)
    ]
    test_rows = [row for rows in capped_by_class for row in rows[: len(rows) * 3 // 10]]

    result = jobs.run_all_jobs(spark, sample_dir).toArrow()
    expected = [
        ("" if key is None else str(key), text, label) for key, label, text in test_rows
    ]
    assert_same_rows(result.select(["id", "text", "sentiment"]), expected)
    predictions = result.to_pandas()
    assert predictions.groupby("text").toxicity_prediction.nunique().max() == 1
    assert (predictions.toxicity_prediction == predictions.sentiment).groupby(
        predictions.sentiment
    ).mean().mean() >= 0.55
