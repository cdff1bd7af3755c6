"""Evaluation queries for saved models on the corpus and labeled messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonewatch.model import comparison, errors
from tonewatch.model.calibration import fit_calibration
from tonewatch.operators import metrics
from tonewatch.operators.corpus import (
    CORPUS_SCHEMA,
    LABELED_TWEETS,
    SENTIMENT_TWEETS,
    VOTES_BY_CLASS,
)
from tonewatch.operators.frames import create_small_df, spread
from tonewatch.operators.sampling import DEFAULT_SEED
from tonewatch.operators.traffic import with_day
from tonewatch.plans.inputs import Inputs

CALIBRATION_SCHEMA = "n bigint, slope double, shift double, log_loss_before double, log_loss_after double"
SEGMENT_DIMENSIONS = ("country", "age_of_user", "time_of_tweet")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's accuracy on the corpus."""
    return _corpus_metrics(spark, data_dir).select("n", "tp", "tn", "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's precision for the toxic class on the corpus."""
    return _corpus_metrics(spark, data_dir).select("tp", "fp", "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's recall for the toxic class on the corpus."""
    return _corpus_metrics(spark, data_dir).select("tp", "fn", "recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's F1 score on the corpus."""
    return _corpus_metrics(spark, data_dir).select("precision", "recall", "f1")


def _corpus_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(Inputs(spark, data_dir).scored_corpus())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix for each corpus source."""
    scored_df = Inputs(spark, data_dir).scored_corpus(f"source string, {CORPUS_SCHEMA}")
    return metrics.confusion_matrix(
        scored_df, source=[LABELED_TWEETS.name, SENTIMENT_TWEETS.name]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each saved model on the corpus."""
    inputs = Inputs(spark, data_dir)
    labeled_df = spread(inputs.corpus()).withColumnRenamed("sentiment", "label")
    return comparison.auc_by_version(labeled_df, "tweet", inputs.models())


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current model's daily ROC AUC on labeled messages, using a 1,000-point curve to reduce cost."""
    return metrics.approx_roc_auc(
        with_day(_scored_labelled_messages(spark, data_dir)), by=["day"]
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's full ROC and precision-recall curves on the corpus and mark the best F1 threshold."""
    return metrics.threshold_curve(Inputs(spark, data_dir).scored_corpus())


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed toxicity across 10 probability bins to assess calibration."""
    return metrics.calibration_bands(Inputs(spark, data_dir).scored_corpus())


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a slope and intercept on live traffic to map the current model's margins to calibrated probabilities."""
    return create_small_df(
        spark,
        [fit_calibration(_scored_labelled_messages(spark, data_dir))],
        CALIBRATION_SCHEMA,
    )


def _scored_labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.current_model().score_examples(inputs.messages(), "text")


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for accuracy, precision, recall and F1 to quantify sampling noise."""
    return metrics.bootstrap_intervals(
        Inputs(spark, data_dir).scored_corpus(), DEFAULT_SEED
    )


def false_alarms_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false positive rate on positive-sentiment tweets by country, age group and time of day."""
    inputs = Inputs(spark, data_dir)
    clean_df = spread(
        inputs.table("sentiment_tweets").filter(
            "sentiment = 'positive' AND text IS NOT NULL"
        )
    )
    return errors.false_positive_rate_by_segment(
        inputs.current_model().score(clean_df, "text"), SEGMENT_DIMENSIONS
    )


def flag_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's flag rate per class (hate speech, offensive, neither) to check the label mapping."""
    inputs = Inputs(spark, data_dir)
    tweets = inputs.labeled_texts("tweet_class", "vote_count", *VOTES_BY_CLASS)
    return errors.flag_rate_by_class(inputs.current_model().score(tweets, "tweet"))


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's top 100 false positives and top 100 false negatives by confidence."""
    inputs = Inputs(spark, data_dir)
    return errors.top_misclassifications(
        spread(inputs.corpus()), inputs.current_model(), places=100
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive model versions on all messages, counting changed predictions, fixes and regressions."""
    inputs = Inputs(spark, data_dir)
    return comparison.prediction_changes(inputs.messages(), inputs.models())
