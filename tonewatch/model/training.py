"""Train classifiers with MLlib's distributed logistic regression.

Texts are hashed once and materialized to shared storage. Training passes and block recomputation after executor
loss read the stored features instead of rehashing the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLASSES, CLEAN, TOXIC, map_lookup
from tonewatch.functions.numeric import log_loss
from tonewatch.model.classifier import (
    Classifier,
    MulticlassClassifier,
    check_num_features,
)
from tonewatch.operators.features import (
    DEFAULT_NUM_FEATURES,
    fit_idf,
    with_scaled,
    with_term_counts,
)
from tonewatch.session import materialize

# Each iteration takes a few milliseconds per million values, so overhead would dominate smaller tasks.
MIN_VALUES_PER_TASK = 400_000
MAX_VALUES_PER_TASK = 20_000_000
# Maximum number of inputs per node in the gradient tree aggregation.
GRADIENT_FAN_IN = 32
# With single-class data the optimal intercept is infinite; this gives the same probability to eight decimal places.
SATURATED_MARGIN = 20.0


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    ``penalty`` is the L2 strength: it adds penalty/2 times the sum of squared unscaled coefficients to the mean loss.
    """

    num_features: int = DEFAULT_NUM_FEATURES
    max_iterations: int = 100
    tolerance: float = 1e-6
    penalty: float = 0.0
    weigh_classes_equally: bool = False

    def __post_init__(self) -> None:
        check_num_features(self.num_features)

    @classmethod
    def ridge(
        cls, penalty: float, num_features: int = DEFAULT_NUM_FEATURES
    ) -> TrainingSettings:
        """Return L2-regularized settings with enough iterations to converge to the unique optimum."""
        return cls(num_features, max_iterations=1_000, penalty=penalty)


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class FitResult:
    """A fitted model and the number of training rows per class."""

    model: Classifier
    class_sizes: dict[int, int]

    @property
    def n_train(self) -> int:
        return sum(self.class_sizes.values())


def hash_examples(
    examples_df: DataFrame,
    stop_words: Iterable[str],
    num_features: int = DEFAULT_NUM_FEATURES,
    text: str = "tweet",
    label: str = "sentiment",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Hash non-null texts into term counts, returning ``label``, ``term_counts`` and the ``keep`` columns."""
    term_counts_df = with_term_counts(
        examples_df.filter(F.col(text).isNotNull()), text, stop_words, num_features
    )
    return term_counts_df.select(F.col(label).alias("label"), "term_counts", *keep)


def fit_classifier(
    examples_df: DataFrame,
    stop_words: Sequence[str],
    settings: TrainingSettings = DEFAULT_SETTINGS,
    text: str = "tweet",
    label: str = "sentiment",
) -> FitResult:
    """Fit IDF weights and coefficients on rows with non-null text and a label of 0 or 1."""
    hashed = materialize(
        hash_examples(examples_df, stop_words, settings.num_features, text, label)
    )
    return fit_hashed(hashed, stop_words, settings)


def fit_hashed(
    hashed: DataFrame,
    stop_words: Sequence[str],
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> FitResult:
    """Fit a binary classifier on materialized ``hash_examples`` output, which can be reused across fits."""
    class_sizes, idf, coefficients, intercepts = _fit_weights(
        hashed, CLASSES, "binomial", settings
    )
    if len(intercepts):
        return FitResult(
            Classifier(stop_words, idf, coefficients[0], float(intercepts[0])),
            class_sizes,
        )
    intercept = SATURATED_MARGIN * float(
        np.sign(class_sizes[TOXIC] - class_sizes[CLEAN])
    )
    return FitResult(
        Classifier(stop_words, idf, np.zeros_like(idf), intercept), class_sizes
    )


def fit_multiclass(
    examples_df: DataFrame,
    stop_words: Sequence[str],
    labels: Sequence[int],
    settings: TrainingSettings = DEFAULT_SETTINGS,
    text: str = "tweet",
    label: str = "tweet_class",
) -> MulticlassClassifier:
    """Fit multinomial logistic regression on rows with non-null text and a label in ``labels``."""
    hashed = materialize(
        hash_examples(examples_df, stop_words, settings.num_features, text, label)
    )
    class_sizes, idf, coefficients, intercepts = _fit_weights(
        hashed, labels, "multinomial", settings
    )
    model_labels = [value for value in labels if class_sizes[value]] or list(labels)
    if not len(intercepts):
        coefficients, intercepts = np.zeros((len(model_labels), len(idf))), np.zeros(
            len(model_labels)
        )
    models = {
        value: Classifier(stop_words, idf, class_coefficients, float(intercept))
        for value, class_coefficients, intercept in zip(
            model_labels, coefficients, intercepts
        )
    }
    return MulticlassClassifier(tuple(labels), models)


def mean_log_loss(hashed: DataFrame, model: Classifier) -> float | None:
    """Return the model's mean log loss on ``hash_examples`` output, or None for empty input."""
    return (
        model.score_hashed(hashed)
        .agg(F.avg(log_loss(F.col("margin"), F.col("label"))))
        .first()[0]
    )


def fit_regression(
    estimator: LogisticRegression, train_df: DataFrame, n_values: int
) -> LogisticRegressionModel:
    """Fit the estimator, sizing partitions from ``n_values``, the total number of feature values.

    Targets one task per core in each iteration, unless that would make tasks too small or too large.
    """
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    min_tasks, max_tasks = (
        math.ceil(n_values / size)
        for size in (MAX_VALUES_PER_TASK, MIN_VALUES_PER_TASK)
    )
    num_tasks = max(min_tasks, min(num_cores, max_tasks))
    depth = max(2, math.ceil(math.log(num_tasks, GRADIENT_FAN_IN)))
    return estimator.setAggregationDepth(depth).fit(train_df.coalesce(num_tasks))


def _fit_weights(
    hashed: DataFrame, labels: Sequence[int], family: str, settings: TrainingSettings
) -> tuple[dict[int, int], np.ndarray, np.ndarray, np.ndarray]:
    """Fit a model and return its class sizes, IDF weights, coefficient matrix and intercepts.

    Coefficients and intercepts are empty if fewer than two classes are present.
    """
    label = F.col("label")
    labelled_df = hashed.filter(label.isin(*labels))
    class_index = map_lookup(
        label, {value: index for index, value in enumerate(labels)}
    )
    frequencies = fit_idf(labelled_df, settings.num_features, class_index, len(labels))
    class_sizes = dict(zip(labels, frequencies.kind_sizes))
    idf = frequencies.idf
    seen_labels = [value for value in labels if class_sizes[value]]
    if len(seen_labels) < 2:
        return class_sizes, idf, np.empty((0, len(idf))), np.empty(0)

    weight = F.lit(1.0)
    if settings.weigh_classes_equally:
        weight = map_lookup(
            label,
            {
                value: frequencies.n_docs / (len(seen_labels) * class_sizes[value])
                for value in seen_labels
            },
        )
    train_df = with_scaled(labelled_df, "term_counts", idf, "features").select(
        map_lookup(
            label, {value: index for index, value in enumerate(seen_labels)}
        ).alias("label"),
        weight.alias("weight"),
        "features",
    )
    estimator = LogisticRegression(
        family=family,
        weightCol="weight",
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
        regParam=settings.penalty,
        standardization=False,
    )
    lr_model = fit_regression(
        estimator, train_df, frequencies.n_docs + int(frequencies.doc_freq.sum())
    )
    return (
        class_sizes,
        idf,
        lr_model.coefficientMatrix.toArray(),
        lr_model.interceptVector.toArray(),
    )
