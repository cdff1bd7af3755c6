"""Classifier training and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.hashing import text_hash_bucket
from tonewatch.functions.labels import CLASSES
from tonewatch.model import selection
from tonewatch.model.mllib import fit_mllib
from tonewatch.model.store import load_model, save_model
from tonewatch.model.training import (
    DEFAULT_SETTINGS,
    TrainingSettings,
    fit_classifier,
    fit_hashed,
    fit_multiclass,
    hash_examples,
    mean_log_loss,
)
from tonewatch.operators.corpus import ANNOTATED_CLASSES
from tonewatch.operators.features import bucket_table, with_term_counts
from tonewatch.operators.frames import create_small_df, spread
from tonewatch.operators.metrics import class_recalls
from tonewatch.operators.sampling import get_train_test, split_by_hash
from tonewatch.plans.inputs import Inputs, Workspace
from tonewatch.session import materialize

PROMOTION_SCHEMA = (
    "n_train bigint, n_test bigint, current_version bigint, current_auc double, candidate_auc double, "
    "promoted boolean, serving_version bigint"
)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularized model on the full corpus and return its weights and training loss."""
    return _fitted_weights(Inputs(spark, data_dir), DEFAULT_SETTINGS).withColumnRenamed(
        "objective", "log_loss"
    )


def logistic_fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with an L2 penalty of 0.01, which gives a unique, stable optimum, and return the weights and objective."""
    return _fitted_weights(Inputs(spark, data_dir), TrainingSettings.ridge(0.01))


def _fitted_weights(inputs: Inputs, settings: TrainingSettings) -> DataFrame:
    stop_words = inputs.stop_words()
    hashed = materialize(
        hash_examples(spread(inputs.corpus()), stop_words, settings.num_features)
    )
    fit_result = fit_hashed(hashed, stop_words, settings)
    loss = mean_log_loss(hashed, fit_result.model)
    penalty = (
        settings.penalty
        / 2
        * float(fit_result.model.coefficients @ fit_result.model.coefficients)
    )
    return bucket_table(
        inputs.spark,
        idf=fit_result.model.idf,
        coefficient=fit_result.model.coefficients,
    ).withColumns(
        {
            "intercept": F.lit(fit_result.model.intercept),
            "n_train": F.lit(fit_result.n_train).cast("bigint"),
            "objective": F.lit(loss).cast("double") + penalty,
        }
    )


def train_mllib_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the classifier as a standard MLlib pipeline, then reload it and score the test set."""
    inputs = Inputs(spark, data_dir)
    path = Workspace(spark).path("pipeline")
    train, test = get_train_test(split_by_hash(inputs.corpus()))
    if train.isEmpty():
        # MLlib cannot fit an empty dataset, so save an untrained fallback model instead.
        save_model(spark, fit_classifier(train, inputs.stop_words()).model, path)
    else:
        fit_mllib(spread(train), inputs.stop_words()).save(path)
    return load_model(spark, path).score_examples(spread(test))


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return each corpus row's out-of-fold score with its fold's ROC AUC."""
    inputs = Inputs(spark, data_dir)
    scored = selection.cross_validate(
        spread(inputs.corpus()), inputs.stop_words(), folds=5
    )
    return scored.select(
        "fold", "tweet_id", "tweet", "label", "margin", "prediction", "fold_auc"
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune feature count and regularization on a 50/20/30 split by text hash, then test and save the best model."""
    inputs = Inputs(spark, data_dir)
    corpus = inputs.corpus()
    hash_bucket = text_hash_bucket("tweet", 10)
    best_model, report = selection.tune_hyperparameters(
        train=spread(corpus.filter(hash_bucket.between(5, 9))),
        validation=spread(corpus.filter(hash_bucket.between(3, 4))),
        test=spread(corpus.filter(hash_bucket.between(0, 2))),
        stop_words=inputs.stop_words(),
        widths=(1_000, 10_000),
        penalties=(0.001, 0.01, 0.1),
    )
    Workspace(spark).save_model(best_model)
    return report


def train_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights instead of a cap, save the model and report per-class recall by split."""
    inputs = Inputs(spark, data_dir)
    stop_words = inputs.stop_words()
    settings = TrainingSettings(weigh_classes_equally=True)
    hashed = materialize(
        hash_examples(
            split_by_hash(spread(inputs.corpus())), stop_words, keep=["split"]
        )
    )
    model = fit_hashed(hashed.filter("split = 'train'"), stop_words, settings).model
    Workspace(spark).save_model(model)
    return class_recalls(model.score_hashed(hashed), by=["split"])


def train_three_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a multiclass model (hate speech, offensive language, neither), then score the test set."""
    inputs = Inputs(spark, data_dir)
    tweets = inputs.labeled_texts("tweet_id", "tweet_class").filter(
        F.col("tweet_class").isin(*ANNOTATED_CLASSES)
    )
    train, test = get_train_test(split_by_hash(tweets))
    model = fit_multiclass(train, inputs.stop_words(), ANNOTATED_CLASSES)
    save_model(spark, model, Workspace(spark).path("model"))
    return model.score(test.select("tweet_id", "tweet", "tweet_class"), "tweet")


def class_cap_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics when training with caps of 1,000 and 10,000 rows per class, and with no cap."""
    inputs = Inputs(spark, data_dir)
    train, test = get_train_test(split_by_hash(inputs.corpus()))
    return selection.cap_learning_curve(
        spread(train), spread(test), inputs.stop_words(), (1_000, 10_000, None)
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the corpus and labeled messages, promoting the candidate only if it outperforms the current model."""
    inputs = Inputs(spark, data_dir)
    registry = Workspace(spark).registry(inputs.current_model())
    promotion_result = selection.retrain_and_promote(
        inputs.corpus(), inputs.messages(), registry
    )
    return create_small_df(spark, [promotion_result], PROMOTION_SCHEMA)


def train_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labeled long documents, save the model and score every document with non-null text."""
    inputs = Inputs(spark, data_dir)
    documents = spread(
        inputs.table("documents").filter("text IS NOT NULL").select("doc_id", "text")
    )
    labels = (
        inputs.table("labels")
        .select("doc_id", F.col("toxic").alias("label"))
        .filter(F.col("label").isin(*CLASSES))
    )
    stop_words = inputs.stop_words()
    hashed = materialize(
        with_term_counts(documents, "text", stop_words)
        .drop("text")
        .join(labels, "doc_id", "left")
    )
    model = fit_hashed(hashed, stop_words).model
    Workspace(spark).save_model(model)
    return model.score_hashed(hashed).select(
        "doc_id", "label", "probability", "prediction"
    )
