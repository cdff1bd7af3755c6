"""Incrementally update a classifier from a new batch, without its original training data."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.numeric import logistic
from tonewatch.model.classifier import Classifier, with_margin_from_counts
from tonewatch.model.training import hash_examples
from tonewatch.operators.features import sparse_indices, sparse_values
from tonewatch.operators.frames import evaluate_once
from tonewatch.session import cached


def update_classifier(
    model: Classifier,
    messages_df: DataFrame,
    num_steps: int = 3,
    l2_penalty: float = 1.0,
) -> Classifier:
    """Update the model on labelled messages, deduplicated by text and label.

    The objective is the batch's summed logistic loss plus ``l2_penalty / 2`` times the squared distance from the
    previous weights, so buckets absent from the batch keep their weights. Each step minimises a per-bucket
    quadratic upper bound (Jaakkola and Jordan, 2000), so the objective never increases and there is no
    learning rate to tune.
    """
    num_cores = messages_df.sparkSession.sparkContext.defaultParallelism
    examples_df = (
        messages_df.filter("sentiment IS NOT NULL")
        .select("text", "sentiment")
        .distinct()
        .coalesce(num_cores)
    )
    initial_weights = np.append(model.weights, model.intercept)
    idf = np.where(model.idf == 0, 1.0, model.idf)
    weights = initial_weights
    with cached(
        hash_examples(examples_df, model.stop_words, model.num_features, text="text")
    ) as hashed_df:
        for _ in range(num_steps):
            gradient, curvature = _gradient_and_curvature(hashed_df, model)
            weights = weights - (
                gradient + l2_penalty * (weights - initial_weights)
            ) / (curvature + l2_penalty)
            model = replace(
                model,
                idf=idf,
                coefficients=weights[:-1] / idf,
                intercept=float(weights[-1]),
            )
    return model


def _gradient_and_curvature(
    hashed_df: DataFrame, model: Classifier
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the upper bound's gradient and curvature per bucket, with the intercept as the last element."""
    margin = F.col("margin")
    features_df = with_margin_from_counts(hashed_df, "term_counts", model).select(
        "label",
        "margin",
        F.array_append(sparse_indices("term_counts"), model.num_features).alias(
            "bucket"
        ),
        F.array_append(sparse_values("term_counts"), 1.0).alias("count"),
    )
    l1_norm = F.aggregate("count", F.lit(0.0), lambda acc, count: acc + count)
    curvature = F.coalesce(F.try_divide(F.tanh(margin / 2), 2 * margin), F.lit(0.25))
    derivatives = F.struct(
        (logistic(margin) - F.col("label")).alias("gradient"),
        (curvature * l1_norm).alias("curvature"),
    )
    sums = (
        evaluate_once(features_df, "row", derivatives)
        .select("row", F.inline(F.arrays_zip("bucket", "count")))
        .groupBy("bucket")
        .agg(
            *(
                F.sum(F.col("count") * F.col("row")[name]).alias(name)
                for name in ("gradient", "curvature")
            )
        )
        .toArrow()
    )
    buckets = sums["bucket"].to_numpy()
    num_weights = model.num_features + 1
    return tuple(
        np.bincount(buckets, sums[name].to_numpy(), num_weights)
        for name in ("gradient", "curvature")
    )
