"""Compare scores, evaluation metrics and predictions across model versions on the same texts."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLEAN, TOXIC
from tonewatch.functions.numeric import logistic, verdict
from tonewatch.model.classifier import MODELS_PER_PASS, Classifier, with_margin_array
from tonewatch.operators.frames import create_small_df, union_all
from tonewatch.operators.metrics import roc_auc

CHANGE_SCHEMA = (
    "new_version bigint, old_version bigint, both_clean bigint, both_toxic bigint, "
    "became_toxic bigint, became_clean bigint, n_mended bigint, n_broken bigint"
)


def auc_by_version(
    labelled: DataFrame, text_column: str, models: Sequence[Classifier]
) -> DataFrame:
    """Compute the exact ROC AUC of each model against ``label``."""
    return roc_auc(
        _margins_by_version(labelled, text_column, models, keep=["label"]),
        ["model_version"],
    )


def score_summary_by_version(
    df: DataFrame, text_column: str, models: Sequence[Classifier]
) -> DataFrame:
    """Return the scored and flagged counts, margin range and mean probability for each model."""
    margin = F.col("margin")
    return (
        _margins_by_version(df, text_column, models)
        .groupBy("model_version")
        .agg(
            F.count(margin).alias("n_scored"),
            F.count_if(margin > 0).alias("n_toxic"),
            F.min(margin).alias("min_margin"),
            F.max(margin).alias("max_margin"),
            F.avg(logistic(margin)).alias("mean_probability"),
        )
    )


def _margins_by_version(
    df: DataFrame,
    text_column: str,
    models: Sequence[Classifier],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``margin`` for each ``model_version``. Models scored in one pass share preprocessing.

    Each version also gets a null placeholder row, which keeps it in grouped results without affecting the aggregates.
    """
    placeholders = ((model.version, None) for model in models)
    margins = create_small_df(
        df.sparkSession, placeholders, "model_version bigint, margin double"
    )
    margins = margins.unionByName(df.select(*keep).limit(0), allowMissingColumns=True)
    for batch in itertools.batched(models, MODELS_PER_PASS):
        versions = (
            F.lit([model.version for model in batch])
            .cast("array<bigint>")
            .alias("model_version")
        )
        scored = with_margin_array(df, text_column, batch, "margin")
        margins = margins.union(
            scored.select(F.inline(F.arrays_zip(versions, "margin")), *keep)
        )
    return margins


def prediction_changes(messages: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Count prediction changes between consecutive models, including fixes and regressions against the labels."""
    changes = [create_small_df(messages.sparkSession, (), CHANGE_SCHEMA)]
    for start in range(0, len(models) - 1, MODELS_PER_PASS - 1):
        changes.append(
            _prediction_changes(messages, models[start : start + MODELS_PER_PASS])
        )
    return union_all(changes)


def _prediction_changes(messages: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    label, pairs = F.col("sentiment"), []
    for i, (old_model, new_model) in enumerate(itertools.pairwise(models)):
        old_pred = verdict(F.col("margins")[i])
        new_pred = verdict(F.col("margins")[i + 1])
        conditions = {
            "both_clean": (old_pred == CLEAN) & (new_pred == CLEAN),
            "both_toxic": (old_pred == TOXIC) & (new_pred == TOXIC),
            "became_toxic": new_pred > old_pred,
            "became_clean": new_pred < old_pred,
            "n_mended": (new_pred != old_pred) & (new_pred == label),
            "n_broken": (new_pred != old_pred) & (old_pred == label),
        }
        versions = {"new_version": new_model.version, "old_version": old_model.version}
        pairs.append(
            F.struct(
                *(
                    F.lit(version).cast("bigint").alias(name)
                    for name, version in versions.items()
                ),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ),
            )
        )
    return (
        with_margin_array(messages, "text", models)
        .agg(F.array(*pairs).alias("pairs"))
        .select(F.inline("pairs"))
    )
