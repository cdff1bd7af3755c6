"""Batch scoring and explainability queries for saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.model.comparison import score_summary_by_version
from tonewatch.model.explain import explain_flagged, top_weighted_buckets
from tonewatch.model.store import load_model, save_model
from tonewatch.operators.frames import create_small_df, spread
from tonewatch.plans.inputs import Inputs, Workspace


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's margin, probability and prediction for each sentiment tweet with non-null text."""
    inputs = Inputs(spark, data_dir)
    texts = (
        inputs.table("sentiment_tweets")
        .filter("text IS NOT NULL")
        .select("text_id", "text")
    )
    return inputs.current_model().score(spread(texts), "text")


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the same path with each model in turn, then summarize corpus scores for the last saved model."""
    inputs = Inputs(spark, data_dir)
    path = Workspace(spark).path("model")
    for model in inputs.models():
        save_model(spark, model, path)
    return score_summary_by_version(
        spread(inputs.corpus()), "tweet", [load_model(spark, path)]
    )


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus with the model loaded from a registry path, which resolves to the latest version."""
    inputs = Inputs(spark, data_dir)
    model = load_model(spark, Workspace(spark).registry(*inputs.models()).path)
    scored_df = model.score(spread(inputs.corpus()), "tweet")
    return scored_df.withColumn("model_version", F.lit(model.version).cast("bigint"))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model, then summarize its scores on all labeled tweets."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    loaded_models = [
        load_model(spark, workspace.save_model(model)) for model in inputs.models()
    ]
    stop_word_counts = (
        (model.version, len(model.stop_words)) for model in loaded_models
    )
    metadata_df = create_small_df(
        spark, stop_word_counts, "model_version bigint, n_stop_words int"
    )
    return metadata_df.join(
        score_summary_by_version(inputs.labeled_texts(), "tweet", loaded_models),
        "model_version",
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each flagged message's toxicity score."""
    inputs = Inputs(spark, data_dir)
    return explain_flagged(inputs.messages(), inputs.current_model(), places=3)


def top_weighted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's top 50 toxic and top 50 clean buckets by weight, each with its most frequent term."""
    inputs = Inputs(spark, data_dir)
    return top_weighted_buckets(
        spread(inputs.corpus()), inputs.current_model(), places=50
    )
