"""Tests of fitted models against a brute-force solver and on held-out data. The short texts are synthetic."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import (
    SparseFeatureMatrix,
    fit_logistic_regression,
    filter_by_hash_buckets,
)
from tests.support.compare import assert_same_rows
from tonewatch.model import selection
from tonewatch.model.online import update_classifier
from tonewatch.model.training import fit_classifier, fit_multiclass
from tonewatch.operators.corpus import CORPUS_SCHEMA
from tonewatch.operators.frames import create_small_df
from tonewatch.plans import training

TEST_SLOTS, TRAIN_SLOTS = range(3), range(3, 10)
EXAMPLES = [
    (n, n % 2, f"{'nasty' if n % 2 else 'nice'} {'the ' * n}") for n in range(60)
]


def tfidf(data_dir, rows, num_features=10_000, idf=None):
    counts = SparseFeatureMatrix.of_terms(
        [text for _, _, text in rows], brute_force.stop_words(data_dir), num_features
    )
    idf = counts.idf() if idf is None else idf
    return counts.scaled(idf), [label for _, label, _ in rows], idf


def extract_weights(model_pdf):
    return np.append(model_pdf.coefficient, model_pdf.intercept[0])


def mean_recall(labels, predictions):
    return (labels == predictions).groupby(labels).mean().mean()


def test_unregularized_fit_approaches_minimum_loss(spark, sample_dir):
    features, labels, idf = tfidf(sample_dir, brute_force.corpus(sample_dir))
    model_pdf = training.logistic_fit(spark, sample_dir).orderBy("bucket_no").toPandas()
    loss = brute_force.log_loss(features.margins(extract_weights(model_pdf)), labels)

    assert list(model_pdf.bucket_no) == list(range(10_000)) and set(
        model_pdf.n_train
    ) == {len(labels)}
    assert np.allclose(model_pdf.idf, idf) and np.allclose(model_pdf.log_loss, loss)
    assert not np.delete(model_pdf.coefficient, features.columns).any()
    assert 0 <= loss - fit_logistic_regression(features, labels)[1] <= 0.02


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_ridge_fit_converges_to_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features, labels, _ = tfidf(data_dir, brute_force.corpus(data_dir))
    optimal_weights, min_objective = fit_logistic_regression(
        features, labels, penalty=0.01
    )
    model_pdf = (
        training.logistic_fit_ridge(spark, data_dir).orderBy("bucket_no").toPandas()
    )
    assert model_pdf.objective[0] == pytest.approx(min_objective, rel=1e-4)
    assert np.abs(extract_weights(model_pdf) - optimal_weights)[:-1].max() <= 0.01


def test_mllib_pipeline_meets_auc_threshold_on_test_set(spark, sample_dir):
    scored_pdf = training.train_mllib_model(spark, sample_dir).toPandas()
    assert len(scored_pdf) == len(
        filter_by_hash_buckets(brute_force.corpus(sample_dir), TEST_SLOTS)
    )
    assert brute_force.roc_auc(scored_pdf.margin.to_numpy(), scored_pdf.label) >= 0.75


def test_cross_validation_scores_every_row_out_of_fold(spark, sample_dir):
    result = training.cross_validate_classifier(spark, sample_dir).toArrow()
    expected = [
        (brute_force.md5_hash32(row[2]) % 5, *row)
        for row in brute_force.corpus(sample_dir)
    ]
    assert_same_rows(result.select(["fold", "tweet_id", "label", "tweet"]), expected)
    scored_pdf = result.to_pandas()
    for _, fold in scored_pdf.groupby("fold"):
        assert np.allclose(
            fold.fold_auc, brute_force.roc_auc(fold.margin.to_numpy(), fold.label)
        )
    assert scored_pdf.groupby("fold").fold_auc.first().mean() >= 0.75


def test_cross_validation_has_no_label_leakage(spark):
    flipped_examples = [
        (n, label ^ (brute_force.md5_hash32(text) % 2 == 0), text)
        for n, label, text in EXAMPLES
    ]
    baseline_df, flipped_df = (
        selection.cross_validate(
            create_small_df(spark, rows, CORPUS_SCHEMA), ["the"], folds=2
        ).where("fold = 0")
        for rows in (EXAMPLES, flipped_examples)
    )
    assert_same_rows(
        baseline_df.select("tweet_id", "margin"),
        flipped_df.select("tweet_id", "margin"),
    )


def test_tuning_matches_reference_auc_and_evaluates_only_best_model_on_test_set(
    spark, sample_dir
):
    corpus = brute_force.corpus(sample_dir)
    train, validation, test = (
        filter_by_hash_buckets(corpus, buckets)
        for buckets in (range(5, 10), range(3, 5), TEST_SLOTS)
    )
    rows = sorted(training.tune_classifier(spark, sample_dir).collect())
    best = max(rows, key=lambda row: row.validation_auc)
    assert [row[1:3] for row in rows] == [
        (num_features, penalty)
        for num_features in (1_000, 10_000)
        for penalty in (0.001, 0.01, 0.1)
    ]
    for row in rows:
        features, labels, idf = tfidf(sample_dir, train, row.num_features)
        weights, _ = fit_logistic_regression(features, labels, row.penalty)
        held_out = (
            tfidf(sample_dir, split, row.num_features, idf)
            for split in (validation, test)
        )
        validation_auc, test_auc = (
            brute_force.roc_auc(x.margins(weights), y) for x, y, _ in held_out
        )
        assert (row.n_train, row.n_validation, row.is_best) == (
            len(train),
            len(validation),
            row is best,
        )
        assert row.validation_auc == pytest.approx(validation_auc, abs=0.005)
        assert row.test_auc == pytest.approx(
            test_auc if row is best else None, abs=0.005
        )


def test_class_weighting_balances_classes(spark, sample_dir):
    metrics_pdf = (
        training.train_class_weighted(spark, sample_dir)
        .toPandas()
        .set_index(["split", "label"])
        .sort_index()
    )
    class_counts = Counter(
        label
        for _, label, _ in filter_by_hash_buckets(
            brute_force.corpus(sample_dir), TRAIN_SLOTS
        )
    )
    assert metrics_pdf.n["train"].to_dict() == class_counts
    assert metrics_pdf.mean_probability["train"].sum() == pytest.approx(1, abs=0.01)
    assert metrics_pdf.recall["test"].mean() >= 0.7


def test_multiclass_model_separates_three_classes(spark, sample_dir):
    scored_pdf = training.train_three_class(spark, sample_dir).toPandas()
    probabilities = scored_pdf[["p0", "p1", "p2"]].to_numpy()
    assert (
        np.allclose(probabilities.sum(axis=1), 1)
        and (probabilities.argmax(axis=1) == scored_pdf.predicted_class).all()
    )
    assert mean_recall(scored_pdf.tweet_class, scored_pdf.predicted_class) >= 0.5


def test_learning_curve_caps_training_rows_per_class(spark, sample_dir):
    corpus = brute_force.corpus(sample_dir)
    class_counts = Counter(
        label for _, label, _ in filter_by_hash_buckets(corpus, TRAIN_SLOTS)
    )
    rows_by_cap = {
        row.cap: row
        for row in training.class_cap_learning_curve(spark, sample_dir).collect()
    }
    for name, cap in {"1000": 1_000, "10000": 10_000, "none": len(corpus)}.items():
        assert rows_by_cap[name][1:4] == (
            min(class_counts[0], cap),
            min(class_counts[1], cap),
            len(filter_by_hash_buckets(corpus, TEST_SLOTS)),
        )
    assert min(rows_by_cap["10000"].roc_auc, rows_by_cap["none"].roc_auc) >= 0.65


def test_retraining_deduplicates_examples_and_evaluates_on_live_data(spark, sample_dir):
    live_examples = {
        (None, message["sentiment"], message["text"])
        for message in brute_force.messages(sample_dir)
    }
    live_examples = {row for row in live_examples if row[1] is not None}
    examples = live_examples | {
        (None, label, text) for _, label, text in brute_force.corpus(sample_dir)
    }
    _, labels, texts = zip(*filter_by_hash_buckets(live_examples, TEST_SLOTS))

    row = training.retrain_and_promote(spark, sample_dir).first()
    assert (row.n_train, row.n_test) == (
        len(filter_by_hash_buckets(examples, TRAIN_SLOTS)),
        len(texts),
    )
    assert row.current_auc == pytest.approx(
        brute_force.roc_auc(brute_force.latest_model_margins(sample_dir, texts), labels)
    )
    assert row.candidate_auc >= 0.75 and row.promoted == (
        row.candidate_auc > row.current_auc
    )
    assert row.serving_version == row.current_version + row.promoted


@pytest.mark.parametrize(("sign", "versions"), [(1, [1]), (-1, [1, 2])])
def test_candidate_is_promoted_only_if_it_outperforms_current_model(
    spark, work, model, sign, versions
):
    registry = work.registry(replace(model, coefficients=sign * model.coefficients))
    corpus_df = create_small_df(spark, EXAMPLES, CORPUS_SCHEMA)
    result = selection.retrain_and_promote(
        corpus_df, corpus_df.withColumnRenamed("tweet", "text"), registry
    )
    assert registry.versions() == versions and result.serving_version == versions[-1]
    assert registry.load(1).intercept == model.intercept


def test_document_model_scores_all_non_null_texts_with_high_recall(spark, sample_dir):
    scored_pdf = training.train_score_documents(spark, sample_dir).toPandas()
    documents = brute_force.table(sample_dir, "documents")
    assert sorted(scored_pdf.doc_id) == sorted(
        row["doc_id"] for row in documents if row["text"] is not None
    )
    assert (scored_pdf.label == scored_pdf.prediction).groupby(
        scored_pdf.label
    ).mean().min() >= 0.9


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_it(spark, label):
    corpus_df = create_small_df(spark, EXAMPLES, CORPUS_SCHEMA)
    fitted_model = fit_classifier(corpus_df.where(f"sentiment = {label}"), []).model
    assert {
        row.prediction for row in fitted_model.score(corpus_df, "tweet").collect()
    } == {label}


def test_unseen_class_has_zero_probability(spark):
    df = create_small_df(
        spark,
        [(2 * label, text) for _, label, text in EXAMPLES],
        "tweet_class int, tweet string",
    )
    scored_rows = fit_multiclass(df, ["the"], (0, 1, 2)).score(df, "tweet").collect()
    assert all(
        row.p1 == 0 and row.predicted_class == row.tweet_class for row in scored_rows
    )


def test_online_update_learns_new_terms_and_preserves_other_weights(spark, model):
    messages = [
        (f"{'zorp' if n % 2 else 'plain'} word{n}", n % 2) for n in range(40)
    ] + [("nice", None)] * 9
    updated_model = update_classifier(
        model, create_small_df(spark, messages, "text string, sentiment int")
    )
    scored_df = updated_model.score(
        create_small_df(spark, zip(["zorp", "plain"]), "text string"), "text"
    )
    assert_same_rows(
        scored_df.select("text", "prediction"), [("zorp", 1), ("plain", 0)]
    )
    assert list(
        updated_model.weights[[brute_force.bucket("nasty"), brute_force.bucket("nice")]]
    ) == [2, -2]
