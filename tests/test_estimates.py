"""Test exact metrics on known inputs and approximate queries against brute-force references."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import physical_plan
from tonewatch.model.calibration import fit_calibration
from tonewatch.operators import metrics
from tonewatch.operators.frames import create_small_df
from tonewatch.operators.vocabulary import frequent_terms
from tonewatch.plans import messages, quality


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def labelled_messages(data_dir):
    return [
        message
        for message in brute_force.messages(data_dir)
        if message["sentiment"] is not None
    ]


def test_roc_auc_gives_half_weight_to_tied_margins(spark):
    scored_df = create_small_df(
        spark, [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "margin double, label int"
    )
    assert tuple(metrics.roc_auc(scored_df).first()) == (2, 2, 0.875)
    assert metrics.roc_auc(scored_df.filter("label = 1")).first().roc_auc is None


def test_classification_metrics_match_known_confusion_matrix(spark):
    df = create_small_df(
        spark,
        [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 3,
        "label int, prediction int",
    )
    assert metrics.classification_metrics(df).first()[5:] == pytest.approx(
        (5 / 8, 2 / 3, 1 / 2, 4 / 7)
    )
    assert (
        metrics.classification_metrics(df.filter("prediction = 0")).first().precision
        == 0
    )


def test_threshold_curve_avoids_single_partition(spark):
    scored_df = spark.range(1_000).selectExpr(
        "id / 100 AS margin", "int(id % 2) AS label"
    )
    curve_df = metrics.threshold_curve(scored_df).drop("is_best")
    assert "SinglePartition" not in physical_plan(
        curve_df
    ) and "hashpartitioning(slice" in physical_plan(curve_df)


def test_daily_roc_auc(spark, data_dir):
    messages_by_day = group_rows(
        labelled_messages(data_dir), lambda message: message["day"]
    )
    rows = quality.roc_auc_approx(spark, data_dir).collect()
    assert sorted(row.day for row in rows) == sorted(messages_by_day)
    for row in rows:
        margins, labels = zip(
            *(
                (message["margin"], message["sentiment"])
                for message in messages_by_day[row.day]
            )
        )
        assert (row.n_toxic, row.n_clean) == (labels.count(1), labels.count(0))
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(margins, labels), abs=0.005
        )


def test_approx_roc_auc_is_accurate_on_large_skewed_input(spark):
    label = (F.col("id") % 5 == 0).cast("int")
    margin = F.when(F.col("id") % 3 == 0, 0.25).otherwise(F.randn(1) + label)
    df = spark.range(300_000, numPartitions=6).select(
        label.alias("label"), margin.alias("margin")
    )
    assert metrics.approx_roc_auc(df).first() == pytest.approx(
        tuple(metrics.roc_auc(df).first()), abs=0.005
    )


def test_distinct_texts(spark, data_dir):
    valid_messages = brute_force.messages(data_dir)
    groups = group_rows(
        valid_messages, lambda message: (str(message["day"]), message["margin"] > 0)
    )
    groups |= group_rows(valid_messages, lambda message: ("all", message["margin"] > 0))
    rows = messages.approx_distinct_texts(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        texts = [message["text"] for message in groups[row[:2]]]
        assert 1 <= row.distinct_texts <= row.n_messages == len(texts)
        assert row.distinct_texts == pytest.approx(len(set(texts)), rel=0.05, abs=2)


def test_frequent_toxic_terms(spark, data_dir):
    flagged_texts = [
        message["text"]
        for message in brute_force.messages(data_dir)
        if message["margin"] > 0
    ]
    stop_words = brute_force.stop_words(data_dir) | {""}
    counts = Counter(
        term for text in flagged_texts for term in brute_force.terms(text, stop_words)
    )
    assert_heavy_hitters(
        messages.approx_frequent_toxic_terms(spark, data_dir).collect(), counts
    )


def test_frequent_terms_when_vocabulary_exceeds_sketch_size(spark):
    text_expr = "if(id % 2 = 0, concat('rare', id), concat('common', int(1 / rand(1))))"
    df = spark.range(400_000, numPartitions=5).selectExpr(f"{text_expr} AS text")
    counts = Counter(df.toArrow()["text"].to_pylist())
    assert_heavy_hitters(
        frequent_terms(df, "text", [], share=0.005, error=0.001).collect(), counts
    )


def assert_heavy_hitters(rows, counts):
    total = counts.total()
    assert {term for term, n in counts.items() if n >= 0.005 * total} <= {
        row.term for row in rows
    }
    for row in rows:
        assert row.total_occurrences == total and counts[row.term] >= 0.004 * total
        assert abs(row.estimated_occurrences - counts[row.term]) <= 0.001 * total


def test_message_lag(spark, data_dir):
    timestamped_messages = [
        message for message in brute_force.messages(data_dir) if message["sent_at"]
    ]
    messages_by_day = group_rows(timestamped_messages, lambda message: message["day"])
    rows = messages.approx_message_lag(spark, data_dir).collect()
    assert sorted(row.day for row in rows) == sorted(messages_by_day)
    for row in rows:
        lags = sorted(
            (msg["appended_at"] - msg["sent_at"]).total_seconds()
            for msg in messages_by_day[row.day]
        )
        assert (row.n, row.n_negative) == (len(lags), bisect_left(lags, 0))
        for value, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            min_rank = bisect_left(lags, value) + 1
            max_rank = bisect_right(lags, value)
            tolerance = 0.002 * row.n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )


def test_confidence_intervals_match_row_level_bootstrap(spark, data_dir):
    _, labels, texts = zip(*brute_force.corpus(data_dir))
    confusion_cells = 2 * np.array(labels) + (
        brute_force.latest_model_margins(data_dir, texts) > 0
    )
    rng = np.random.default_rng(0)
    samples = [
        confusion_cells,
        *(rng.choice(confusion_cells, len(confusion_cells)) for _ in range(1_000)),
    ]
    tn, fp, fn, tp = np.array(
        [np.bincount(sample, minlength=4) for sample in samples]
    ).T
    values = {
        "accuracy": (tp + tn) / len(confusion_cells),
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
    }
    values["f1"] = 2 * tp / (2 * tp + fp + fn)

    rows = quality.metric_confidence_intervals(spark, data_dir).collect()
    assert sorted(row.metric for row in rows) == sorted(values)
    for row in rows:
        lower, upper = np.quantile(values[row.metric][1:], [0.025, 0.975])
        assert (row.n, row.estimate) == (
            len(confusion_cells),
            pytest.approx(values[row.metric][0]),
        )
        assert row[3:] == pytest.approx(
            (lower, upper), abs=(upper - lower) / 4 + 1 / row.n
        )


def test_calibration_converges_to_optimum(spark, data_dir):
    margins, labels = np.array(
        [
            (message["margin"], message["sentiment"])
            for message in labelled_messages(data_dir)
        ]
    ).T
    n = len(margins)
    optimal_params, loss = brute_force.fit_logistic_regression(
        brute_force.SparseFeatureMatrix(np.arange(n), np.zeros(n, int), margins, n, 1),
        labels,
    )
    row = quality.calibrate_scores(spark, data_dir).first()
    assert (row.n, row.slope, row.shift) == pytest.approx(
        (n, *optimal_params), abs=0.001
    )
    assert row[3:] == pytest.approx((brute_force.log_loss(margins, labels), loss))


@pytest.mark.parametrize(
    "points",
    [[(1.0, 1), (2.0, 1)], [(0.0, 0), (1.0, 1)], [(0.0, 0), (1.0, 0), (1.0, 1)]],
)
def test_calibration_is_null_without_finite_optimum(spark, points):
    fitted = fit_calibration(create_small_df(spark, points, "margin double, label int"))
    assert (
        fitted.slope is fitted.shift is fitted.log_loss_after is None
        and fitted.log_loss_before > 0
    )
