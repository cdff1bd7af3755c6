"""Fit the classifier on the training set, save it and evaluate it on the test set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs.datasets import log, log_preview, read_datasets
from tonewatch.model.classifier import Classifier
from tonewatch.model.store import english_stop_words, load_model, save_next_version
from tonewatch.model.training import DEFAULT_SETTINGS, TrainingSettings, fit_classifier
from tonewatch.operators.metrics import roc_auc
from tonewatch.session import materialize


@dataclass(frozen=True)
class TrainingResult:
    """The fitted model, with the test set predictions and ROC AUC of its saved copy."""

    model: Classifier
    scored_test: DataFrame
    roc_auc: float | None


def train(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str,
    stop_words: Sequence[str] | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    rejects_path: str | None = None,
    mllib: bool = False,
) -> TrainingResult:
    """Train and save a model that supersedes any previous version, then reload it to score the test set.

    With ``mllib`` the model is saved as a standard MLlib pipeline, which Spark can load without this library.
    """
    train_df, test_df = read_datasets(spark, [train_path, test_path], rejects_path)
    log_preview("train", train_df)
    log_preview("test", test_df)

    fit_result = fit_classifier(
        train_df, english_stop_words() if stop_words is None else stop_words, settings
    )
    save_next_version(spark, fit_result.model, model_path, mllib)
    model = load_model(spark, model_path)

    scored_df = materialize(model.score_examples(test_df))
    log_preview("predictions", scored_df)
    auc = roc_auc(scored_df).first().roc_auc
    log.info("trained on %d rows; ROC AUC on test: %s", fit_result.n_train, auc)
    return TrainingResult(fit_result.model, scored_df, auc)
