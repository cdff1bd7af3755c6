"""Model selection: cross-validation, hyperparameter tuning, learning curves and promotion.

Fits within an experiment run in parallel and reuse hashed features where possible.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.hashing import text_hash_bucket
from tonewatch.functions.labels import CLEAN, TOXIC
from tonewatch.functions.numeric import verdict
from tonewatch.model.classifier import Classifier, with_margin_from_counts
from tonewatch.model.comparison import auc_by_version
from tonewatch.model.store import ModelRegistry
from tonewatch.model.training import (
    DEFAULT_SETTINGS,
    FitResult,
    TrainingSettings,
    fit_classifier,
    fit_hashed,
    hash_examples,
)
from tonewatch.operators.corpus import class_sizes
from tonewatch.operators.frames import (
    broadcast_if_small,
    evaluate_once,
    create_small_df,
)
from tonewatch.operators.metrics import classification_metrics, roc_auc
from tonewatch.operators.sampling import cap_per_class, get_train_test, split_by_hash
from tonewatch.session import run_in_parallel, materialize

TUNING_SCHEMA = (
    "setting int, num_features int, penalty double, n_train bigint, n_validation bigint, "
    "validation_auc double, is_best boolean, test_auc double"
)
CURVE_SCHEMA = "cap string, n_clean bigint, n_toxic bigint, n_test bigint, roc_auc double, accuracy double"


def cross_validate(
    corpus_df: DataFrame,
    stop_words: Sequence[str],
    folds: int,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run k-fold cross-validation, adding ``fold``, out-of-fold ``margin`` and ``prediction``, and ``fold_auc``.

    Folds are assigned by text hash, so duplicate texts cannot leak between training and validation.
    """
    folds_df = corpus_df.withColumn("fold", text_hash_bucket("tweet", folds))
    passthrough_cols = folds_df.drop("sentiment").columns
    hashed_df = materialize(
        hash_examples(
            folds_df, stop_words, settings.num_features, keep=passthrough_cols
        )
    )
    train_dfs = (hashed_df.filter(F.col("fold") != fold) for fold in range(folds))
    fits = run_in_parallel(
        corpus_df.sparkSession,
        (partial(fit_hashed, df, stop_words, settings) for df in train_dfs),
    )

    for fold, fit in enumerate(fits):
        hashed_df = with_margin_from_counts(
            hashed_df, "term_counts", fit.model, f"_margin_{fold}"
        )
    out_of_fold_margin = F.coalesce(
        *(
            F.when(F.col("fold") == fold, F.col(f"_margin_{fold}"))
            for fold in range(folds)
        )
    )
    scored_df = evaluate_once(hashed_df, "margin", out_of_fold_margin).select(
        *passthrough_cols, "label", "margin"
    )
    fold_auc_df = roc_auc(scored_df, ["fold"]).select(
        "fold", F.col("roc_auc").alias("fold_auc")
    )
    return scored_df.withColumn("prediction", verdict(F.col("margin"))).join(
        broadcast_if_small(fold_auc_df), "fold"
    )


def tune_hyperparameters(
    train: DataFrame,
    validation: DataFrame,
    test: DataFrame,
    stop_words: Sequence[str],
    widths: Sequence[int],
    penalties: Sequence[float],
) -> tuple[Classifier, DataFrame]:
    """Run a grid search and return the ridge model with the best validation AUC, plus a report of all trials.

    Only the best model is evaluated on the test set.
    """
    spark = train.sparkSession
    grid = [
        TrainingSettings.ridge(penalty, width)
        for width, penalty in itertools.product(widths, penalties)
    ]

    def hash_by_width(df: DataFrame) -> dict[int, DataFrame]:
        return {
            width: materialize(hash_examples(df, stop_words, width)) for width in widths
        }

    hashed_train, hashed_validation = run_in_parallel(
        spark, (partial(hash_by_width, df) for df in (train, validation))
    )

    def run_trial(settings: TrainingSettings) -> tuple[FitResult, int, float | None]:
        fit = fit_hashed(hashed_train[settings.num_features], stop_words, settings)
        n_toxic, n_clean, auc = roc_auc(
            fit.model.score_hashed(hashed_validation[settings.num_features])
        ).first()
        return fit, n_toxic + n_clean, auc

    trials = run_in_parallel(spark, (partial(run_trial, settings) for settings in grid))
    validation_aucs = [auc or 0.0 for _, _, auc in trials]
    best_fit = trials[validation_aucs.index(max(validation_aucs))][0]
    test_auc = roc_auc(best_fit.model.score_examples(test)).first().roc_auc
    report_rows = [
        (
            i,
            params.num_features,
            params.penalty,
            fit.n_train,
            n,
            auc,
            fit is best_fit,
            test_auc if fit is best_fit else None,
        )
        for i, (params, (fit, n, auc)) in enumerate(zip(grid, trials), start=1)
    ]
    return best_fit.model, create_small_df(spark, report_rows, TUNING_SCHEMA)


def cap_learning_curve(
    train: DataFrame,
    test: DataFrame,
    stop_words: Sequence[str],
    caps: Sequence[int | None],
) -> DataFrame:
    """Compute test metrics for each per-class row cap (None means uncapped). Caps that drop no rows share one fit."""
    spark = train.sparkSession
    hashed_test_df = materialize(hash_examples(test, stop_words))

    def evaluate_cap(cap: int | None) -> tuple:
        fit = fit_classifier(
            train if cap is None else cap_per_class(train, cap), stop_words
        )
        scored_df = fit.model.score_hashed(hashed_test_df)
        metrics = classification_metrics(scored_df).first()
        auc_row = roc_auc(scored_df).first()
        return (
            fit.class_sizes[CLEAN],
            fit.class_sizes[TOXIC],
            metrics.n,
            auc_row.roc_auc,
            metrics.accuracy,
        )

    max_class_size = max(class_sizes(train).values())
    effective_caps = {
        cap: cap if cap is not None and cap < max_class_size else None for cap in caps
    }
    distinct_caps = list(dict.fromkeys(effective_caps.values()))
    results = dict(
        zip(
            distinct_caps,
            run_in_parallel(
                spark, (partial(evaluate_cap, cap) for cap in distinct_caps)
            ),
        )
    )
    return create_small_df(
        spark,
        ((str(cap).lower(), *results[effective_caps[cap]]) for cap in caps),
        CURVE_SCHEMA,
    )


class Promotion(NamedTuple):
    n_train: int
    n_test: int
    current_version: int
    current_auc: float | None
    candidate_auc: float | None
    promoted: bool
    serving_version: int


def retrain_and_promote(
    corpus_df: DataFrame,
    messages_df: DataFrame,
    registry: ModelRegistry,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> Promotion:
    """Fit a candidate on the corpus and labelled messages, and publish it if its AUC exceeds the current model's.

    Examples are deduplicated, so a viral tweet counts once. Both models are evaluated on held-out live traffic.
    """
    current = registry.latest()
    historical_df = corpus_df.select("tweet", "sentiment", F.lit(False).alias("live"))
    live_df = messages_df.filter("sentiment IS NOT NULL").select(
        "text", "sentiment", F.lit(True)
    )
    examples_df = materialize(
        historical_df.union(live_df)
        .groupBy("tweet", "sentiment")
        .agg(F.max("live").alias("live"))
    )
    train_df, holdout_df = get_train_test(split_by_hash(examples_df))

    fit = fit_classifier(train_df, current.stop_words, settings)
    candidate = replace(fit.model, version=current.version + 1)
    test_df = holdout_df.filter("live").withColumnRenamed("sentiment", "label")
    current_eval, candidate_eval = sorted(
        auc_by_version(test_df, "tweet", [current, candidate]).collect()
    )

    promoted = (
        None not in (current_eval.roc_auc, candidate_eval.roc_auc)
        and candidate_eval.roc_auc > current_eval.roc_auc
    )
    serving = registry.publish_next(candidate) if promoted else current
    n_test = current_eval.n_toxic + current_eval.n_clean
    return Promotion(
        fit.n_train,
        n_test,
        current.version,
        current_eval.roc_auc,
        candidate_eval.roc_auc,
        promoted,
        serving.version,
    )
