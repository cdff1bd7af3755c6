"""CLI commands for batch jobs."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs.datasets import log, read_dataset
from tonewatch.jobs.evaluate import evaluate
from tonewatch.jobs.load import load
from tonewatch.jobs.prepare import prepare
from tonewatch.jobs.publish import publish
from tonewatch.jobs.run_all import run_all
from tonewatch.jobs.train import train as train_job
from tonewatch.model.selection import retrain_and_promote
from tonewatch.model.store import ModelRegistry, load_model, stop_words_from_table
from tonewatch.model.training import TrainingSettings
from tonewatch.operators.corpus import class_map
from tonewatch.operators.features import DEFAULT_NUM_FEATURES
from tonewatch.operators.frames import spread
from tonewatch.operators.messages import decode_messages
from tonewatch.operators.sampling import (
    DEFAULT_CAP,
    DEFAULT_HOLDOUT,
    DEFAULT_HOLDOUT_SHARE,
    DEFAULT_SEED,
)
from tonewatch.plans.catalogue import named_queries
from tonewatch.session import materialize
from tonewatch.sources.csv import scan_layout
from tonewatch.sources.layouts import LABELED
from tonewatch.sources.topics import open_topic
from tonewatch.sources.uploads import (
    read_upload_times,
    select_malformed_records,
    select_valid_records,
    load_and_quarantine_uploads,
)
from tonewatch.warehouse.catalog import PREDICTIONS, PROCESSED_DATA, Table
from tonewatch.warehouse.judgements import open_judgement_table, upsert_judgements
from tonewatch.warehouse.predictions import (
    ALL_DAYS,
    DateRange,
    compact,
    repair,
    rescore,
)
from tonewatch.warehouse.reports import summarize_class_distribution


def prepare_datasets(
    spark: SparkSession,
    labeled: str,
    sentiment: str,
    output: str,
    cap: int = DEFAULT_CAP,
    holdout: int | Fraction = DEFAULT_HOLDOUT,
    seed: int | None = None,
    hate_is_toxic: bool = False,
) -> None:
    """Merge the two sources, cap each class, and write the corpus, train and test datasets."""
    prepare(
        spark, labeled, sentiment, output, cap, holdout, seed, class_map(hate_is_toxic)
    )


def train_model(
    spark: SparkSession,
    train: str,
    test: str,
    model: str,
    stop_words: str | None = None,
    num_features: int = DEFAULT_NUM_FEATURES,
    penalty: float = 0.0,
    weigh_classes: bool = False,
    rejects: str | None = None,
    mllib: bool = False,
) -> None:
    """Fit the classifier, save it and report its ROC AUC on the test set."""
    words = stop_words and stop_words_from_table(
        spark.read.text(stop_words).toDF("word").filter("word != ''")
    )
    settings = (
        TrainingSettings.ridge(penalty, num_features)
        if penalty
        else TrainingSettings(num_features)
    )
    train_job(
        spark,
        train,
        test,
        model,
        words,
        replace(settings, weigh_classes_equally=weigh_classes),
        rejects,
        mllib,
    )


def evaluate_model(
    spark: SparkSession, model: str, test: str, rejects: str | None = None
) -> DataFrame:
    """Report a saved model's accuracy, precision, recall and F1."""
    return evaluate(spark, model, test, rejects)


def predict_table(
    spark: SparkSession, model: str, texts: str, output: str, column: str = "text"
) -> None:
    """Score a Parquet table and write it to a new directory with margin, probability and prediction columns added."""
    load_model(spark, model).score(
        spread(spark.read.parquet(texts)), column
    ).write.parquet(output)


def load_corpus(
    spark: SparkSession, dataset: str, table: str, mode: str = "append"
) -> None:
    """Load a corpus directory into a warehouse table, creating the table if it does not exist."""
    log.info(
        "%s holds %d rows", table, load(spark, dataset, table, mode).read().count()
    )


def publish_sample(
    spark: SparkSession,
    dataset: str,
    topic: str,
    draws: int | None = None,
    seed: int = DEFAULT_SEED,
) -> None:
    """Publish randomly sampled rows to a topic as JSON messages."""
    publish(spark, dataset, topic, draws, seed)


def run_all_jobs(
    spark: SparkSession,
    labeled: str,
    sentiment: str,
    output: str,
    database: str,
    topic: str | None = None,
    cap: int = DEFAULT_CAP,
    holdout: int | Fraction = DEFAULT_HOLDOUT_SHARE,
    hate_is_toxic: bool = False,
) -> DataFrame:
    """Prepare, train, evaluate, load, publish and score, stopping at the first failure."""
    run_all(
        spark,
        labeled,
        sentiment,
        output,
        database,
        topic,
        cap,
        holdout,
        class_map=class_map(hate_is_toxic),
    )
    return summarize(spark, database)


def summarize(spark: SparkSession, database: str) -> DataFrame:
    """Report the count and share of each class in the processed_data and predictions tables."""
    corpus = Table(spark, f"{database}.processed_data").create(PROCESSED_DATA)
    return summarize_class_distribution(
        corpus, _predictions(spark, f"{database}.predictions")
    ).orderBy("table_name", "label")


def register_model(spark: SparkSession, model: str, registry: str) -> None:
    """Register a saved model as the next version in a registry, effective immediately."""
    log.info(
        "published version %d",
        ModelRegistry(spark, registry).publish_next(load_model(spark, model)).version,
    )


def retrain_model(spark: SparkSession, dataset: str, topic: str, registry: str) -> None:
    """Retrain on a corpus and a topic's labelled messages, and promote the model if it outperforms the current one."""
    messages_df = decode_messages(open_topic(topic).read(spark))
    log.info(
        "%s",
        retrain_and_promote(
            read_dataset(spark, dataset), messages_df, ModelRegistry(spark, registry)
        ),
    )


def upsert_uploads(
    spark: SparkSession,
    landing: str,
    table: str,
    rejects: str,
    labeled: str | None = None,
    hate_is_toxic: bool = False,
) -> None:
    """Upsert three-class uploads into a table by tweet ID. Uploads override the original source, if provided."""
    judgements = open_judgement_table(spark, table)
    spec = LABELED.with_label_map(class_map(hate_is_toxic)).source
    if labeled:
        column_types = {"tweet_id": "bigint", "tweet_class": "int", "tweet": "string"}
        original_df = materialize(scan_layout(spark, labeled, LABELED, column_types))
        select_malformed_records(original_df).write.parquet(rejects, mode="append")
        upsert_judgements(judgements, select_valid_records(original_df), spec)
    uploads_df = load_and_quarantine_uploads(spark, landing, LABELED, rejects)
    upsert_judgements(
        judgements,
        uploads_df.join(read_upload_times(spark, landing, LABELED), "file_id", "left"),
        spec,
    )


def rescore_predictions(
    spark: SparkSession, table: str, model: str, period: DateRange = ALL_DAYS
) -> None:
    """Rescore stored predictions that were made by a different model."""
    log.info(
        "rescored %d days",
        len(rescore(_predictions(spark, table), load_model(spark, model), period)),
    )


def repair_predictions(
    spark: SparkSession,
    table: str,
    topic: str,
    model: str,
    period: DateRange = ALL_DAYS,
) -> DataFrame:
    """Backfill missing predictions from the topic and deduplicate the predictions table."""
    actions_df = repair(
        _predictions(spark, table),
        open_topic(topic).read(spark),
        load_model(spark, model),
        period,
    )
    return actions_df.groupBy("action").count()


def compact_predictions(
    spark: SparkSession, table: str, period: DateRange = ALL_DAYS
) -> DataFrame:
    """Compact small files in the predictions table and log the superseded directories."""
    predictions = _predictions(spark, table)
    file_counts_df = compact(predictions, period)
    for folder in predictions.superseded_folders():
        log.info("no longer in use: %s", folder)
    return file_counts_df


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a data directory, and show the result or write it to a new Parquet directory."""
    result_df = named_queries()[name](spark, data)
    return result_df.write.parquet(output) if output else result_df


def _predictions(spark: SparkSession, name: str) -> Table:
    return Table(spark, name).create(PREDICTIONS)


COMMANDS = {
    "prepare": prepare_datasets,
    "train": train_model,
    "evaluate": evaluate_model,
    "predict": predict_table,
    "load": load_corpus,
    "publish": publish_sample,
    "run-all": run_all_jobs,
    "summary": summarize,
    "register": register_model,
    "retrain": retrain_model,
    "upsert": upsert_uploads,
    "rescore": rescore_predictions,
    "repair": repair_predictions,
    "compact": compact_predictions,
    "query": run_query,
}
