"""Queries that run the end-to-end jobs on a data directory and read back their output."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.clock import timestamp_ntz_literal, utc_now, format_timestamp
from tonewatch.jobs.datasets import log
from tonewatch.jobs.evaluate import evaluate
from tonewatch.jobs.load import load
from tonewatch.jobs.prepare import prepare
from tonewatch.jobs.publish import publish
from tonewatch.jobs.run_all import run_all
from tonewatch.jobs.score import score
from tonewatch.jobs.train import train
from tonewatch.model.classifier import Classifier, with_margins
from tonewatch.model.store import load_model, save_model
from tonewatch.operators.frames import spread, union_all
from tonewatch.operators.messages import decode_messages, encode_messages
from tonewatch.operators.sampling import get_train_test, split_by_hash
from tonewatch.plans.inputs import Inputs, Workspace
from tonewatch.session import materialize
from tonewatch.sources.csv import read_layout
from tonewatch.sources.layouts import DATASET
from tonewatch.sources.topics import open_topic
from tonewatch.streaming.runner import run_until_caught_up


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both CSV sources, cap each class at 10,000 rows, hold out 3,000, and return all three datasets."""
    workspace = Workspace(spark)
    prepared = prepare(
        spark,
        *workspace.source_folders(Inputs(spark, data_dir)),
        workspace.path("prepared"),
    )
    return union_all(
        read_layout(spark, path, DATASET).select(F.lit(name).alias("dataset"), "*")
        for name, path in prepared.paths.items()
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the hash-based training split, save the model, and return test predictions with ROC AUC."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    train_df, test_df = get_train_test(split_by_hash(inputs.corpus()))
    paths = workspace.dataset_folders(train=train_df, test=test_df)
    result = train(
        spark,
        *paths,
        workspace.path("model"),
        inputs.stop_words(),
        rejects_path=workspace.path("rejects"),
    )
    auc_col = F.lit(result.roc_auc).cast("double").alias("roc_auc")
    return result.scored_test.select(
        "tweet_id", "tweet", "label", "margin", "probability", "prediction", auc_col
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the current model, then compute accuracy, precision, recall and F1 on the full corpus."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    (test_path,) = workspace.dataset_folders(test=inputs.corpus())
    return evaluate(
        spark,
        workspace.save_model(inputs.current_model()),
        test_path,
        workspace.path("rejects"),
    )


def standard_model_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current model and then a newly trained model as MLlib pipelines.

    For each model, return test split scores from the in-memory classifier, the plain MLlib
    pipeline, the reloaded classifier and the streaming job.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    train_df, test_df = get_train_test(split_by_hash(inputs.corpus()))
    (train_path, test_path), path = workspace.dataset_folders(
        train=train_df, test=test_df
    ), workspace.path("model")
    records = materialize(
        spread(test_df).withColumn("msg_offset", F.monotonically_increasing_id())
    )
    now = utc_now()
    workspace.topic().append_records(
        encode_messages(records, timestamp_ntz_literal(now)).withColumn(
            "appended_at", timestamp_ntz_literal(now)
        )
    )

    def compare_scores(name: str, in_memory_model: Classifier) -> DataFrame:
        log.info("%s: %s", name, evaluate(spark, path, test_path).first().asDict())
        predictions = workspace.table(f"{name}_predictions")
        run_until_caught_up(
            score(
                spark,
                workspace.topic(),
                path,
                predictions.name,
                Workspace(spark).run_options(),
            )
        )
        margins = with_margins(
            records,
            "tweet",
            {"margin": in_memory_model, "batch_margin": load_model(spark, path)},
        )
        return (
            PipelineModel.load(path)
            .transform(margins)
            .join(predictions.read(), "msg_offset", "left")
            .select(
                F.lit(name).alias("model"),
                "tweet_id",
                "tweet",
                F.col("sentiment").alias("label"),
                "margin",
                vector_to_array("rawPrediction")[1].alias("plain_margin"),
                "batch_margin",
                F.col("toxicity_prediction").alias("stream_prediction"),
            )
        )

    current_model = inputs.current_model()
    save_model(spark, current_model, path, mllib=True)
    current_scores = compare_scores("current", current_model)
    result = train(spark, train_path, test_path, path, inputs.stop_words(), mllib=True)
    return current_scores.unionByName(compare_scores("trained", result.model))


def warehouse_load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus CSV directory into a new ``processed_data`` table."""
    workspace = Workspace(spark)
    (corpus_path,) = workspace.dataset_folders(corpus=Inputs(spark, data_dir).corpus())
    return load(spark, corpus_path, workspace.table("processed_data").name).read()


def publish_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a random sample of the test split, equal in size to the split, and return the topic's messages."""
    workspace = Workspace(spark)
    _, test_df = get_train_test(split_by_hash(Inputs(spark, data_dir).corpus()))
    publish(spark, *workspace.dataset_folders(test=test_df), workspace.path("topic"))
    return decode_messages(open_topic(workspace.path("topic")).read(spark)).select(
        F.col("id").cast("bigint"),
        "text",
        "sentiment",
        format_timestamp(F.col("sent_at")).alias("sent_at"),
    )


def prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic as a stream into a new table and return predictions with offset, model version and day."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    model_path = workspace.save_model(inputs.current_model())
    predictions = workspace.table("predictions")
    run_until_caught_up(
        score(
            spark, inputs.topic(), model_path, predictions.name, workspace.run_options()
        )
    )
    return predictions.read().drop("previous_prediction", "batch_no")


def stream_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, text and prediction written by the scoring job for each valid message."""
    return prediction_sink(spark, data_dir).select("id", "text", "toxicity_prediction")


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six jobs starting from the raw CSV sources and return the streaming prediction for each test row."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    source_paths = workspace.source_folders(inputs)
    return run_all(
        spark,
        *source_paths,
        workspace.path("run"),
        workspace.database(),
        stop_words=inputs.stop_words(),
    ).verdicts
