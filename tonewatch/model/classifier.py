"""Logistic regression on hashed TF-IDF features, and the operators that score texts with it.

A model stores a few values per hash bucket, regardless of training set size. It is serialised with the tasks, so
scoring needs no join or shuffle and works on both streaming and batch DataFrames.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.clock import timestamp_ntz_literal, utc_now
from tonewatch.functions.numeric import logistic, verdict
from tonewatch.functions.text import normalize_stop_words
from tonewatch.operators.features import sparse_values, with_scaled, with_term_counts
from tonewatch.operators.frames import evaluate_once, union_all

MAX_NUM_FEATURES = 1 << 22
MODELS_PER_PASS = 16


@dataclass(frozen=True, eq=False)
class Classifier:
    """A binary classifier with its text preprocessing settings. ``saved_at`` is the time it starts serving."""

    stop_words: tuple[str, ...]
    idf: np.ndarray
    coefficients: np.ndarray
    intercept: float
    version: int = 1
    saved_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        check_num_features(len(self.idf))
        if len(self.coefficients) != len(self.idf):
            raise ValueError(
                "a model needs one idf and one coefficient for every bucket"
            )
        object.__setattr__(self, "stop_words", normalize_stop_words(self.stop_words))

    @property
    def num_features(self) -> int:
        return len(self.idf)

    @property
    def weights(self) -> np.ndarray:
        """The contribution of one term occurrence to the margin, per hash bucket."""
        return self.idf * self.coefficients

    def score(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add ``margin`` (the log odds of toxic), ``probability`` and ``prediction``; all null for a null text."""
        return _with_prediction(
            with_margins(df, text_column, {"margin": self}), F.col("margin")
        )

    def score_hashed(self, hashed: DataFrame) -> DataFrame:
        """Like ``score``, for rows with a precomputed ``term_counts`` vector."""
        return _with_prediction(
            with_margin_from_counts(hashed, "term_counts", self), F.col("margin")
        )

    def score_examples(
        self, examples: DataFrame, text_column: str = "tweet"
    ) -> DataFrame:
        """Score rows with a non-null ``sentiment``, renaming it to ``label`` as the evaluation metrics expect."""
        return self.score(
            examples.filter("sentiment IS NOT NULL").withColumnRenamed(
                "sentiment", "label"
            ),
            text_column,
        )


@dataclass(frozen=True, eq=False)
class MulticlassClassifier:
    """A softmax over one linear model per class. Labels absent from the training data have no model."""

    labels: tuple[int, ...]
    models: Mapping[int, Classifier]

    def score(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add the probability ``p<label>`` of each class and ``predicted_class``, breaking ties by lowest label."""
        margins = with_margin_array(
            df, text_column, list(self.models.values()), "_margins"
        )
        odds = F.transform(
            "_margins", lambda margin: F.exp(margin - F.array_max("_margins"))
        )
        probabilities = {
            label: F.col("_odds")[i] / _array_sum(F.col("_odds"))
            for i, label in enumerate(self.models)
        }
        scored = margins.withColumn("_odds", odds).select(
            *df.columns,
            *(
                probabilities.get(label, F.lit(0.0)).alias(f"p{label}")
                for label in self.labels
            ),
        )
        max_probability = F.array_max(F.array(*(f"p{label}" for label in self.labels)))
        prediction = F.coalesce(
            *(
                F.when(F.col(f"p{label}") == max_probability, label)
                for label in sorted(self.labels)
            )
        )
        return scored.withColumn("predicted_class", prediction)


def check_num_features(num_features: int) -> None:
    """Validate the feature count, which is capped because models are sent to every task."""
    if not 1 <= num_features <= MAX_NUM_FEATURES:
        raise ValueError(
            f"the number of buckets must be from 1 to {MAX_NUM_FEATURES:,}"
        )


def with_margin_from_counts(
    df: DataFrame, counts_column: str, model: Classifier, output_column: str = "margin"
) -> DataFrame:
    """Add the model's margin, computed from the term count vector in ``counts_column``."""
    scaled = with_scaled(df, counts_column, model.weights, "_weighted")
    return scaled.withColumn(
        output_column, _array_sum(sparse_values("_weighted")) + model.intercept
    ).drop("_weighted")


def with_margins(
    df: DataFrame, text_column: str, models: Mapping[str, Classifier]
) -> DataFrame:
    """Add one margin column per named model. Models with the same preprocessing settings share term counts."""
    counts_columns: dict[tuple, str] = {}
    for name, model in models.items():
        preprocessing = (model.stop_words, model.num_features)
        if preprocessing not in counts_columns:
            counts_columns[preprocessing] = f"_counts_{len(counts_columns)}"
            df = with_term_counts(
                df, text_column, *preprocessing, output=counts_columns[preprocessing]
            )
        df = with_margin_from_counts(df, counts_columns[preprocessing], model, name)
    has_text = F.col(text_column).isNotNull()
    return df.withColumns(
        {name: F.when(has_text, F.col(name)) for name in models}
    ).drop(*counts_columns.values())


def with_margin_array(
    df: DataFrame,
    text_column: str,
    models: Sequence[Classifier],
    output_column: str = "margins",
) -> DataFrame:
    """Add an array column with one margin per model, in the order of ``models``."""
    named_models = {f"_margin_{i}": model for i, model in enumerate(models)}
    margins = F.array(*named_models).cast("array<double>")
    return evaluate_once(
        with_margins(df, text_column, named_models), output_column, margins
    ).drop(*named_models)


def score_by_time(
    df: DataFrame, text_column: str, time_column: str, models: Iterable[Classifier]
) -> DataFrame:
    """Score each row with the model that was serving as of its timestamp, and add that ``model_version``.

    The serving model is the most recently saved one, with ties broken by highest version. Rows that predate every
    model get null scores. Large sets of models are applied in multiple passes, each over its own time range.
    """
    newest_first = sorted(
        models, key=lambda model: (model.saved_at, model.version), reverse=True
    )
    *recent_batches, oldest_batch = list(
        itertools.batched(newest_first, MODELS_PER_PASS)
    ) or [()]
    scored_periods = []
    for batch in recent_batches:
        in_period = F.col(time_column) >= timestamp_ntz_literal(batch[-1].saved_at)
        scored_periods.append(
            _score_period(df.filter(in_period), text_column, time_column, batch)
        )
        df = df.filter(~in_period)
    return union_all(
        [*scored_periods, _score_period(df, text_column, time_column, oldest_batch)]
    )


def _score_period(
    df: DataFrame,
    text_column: str,
    time_column: str,
    newest_first: Sequence[Classifier],
) -> DataFrame:
    named_models = {f"_margin_{i}": model for i, model in enumerate(newest_first)}
    version = F.lit(None).cast("bigint")
    margin = F.lit(None).cast("double")
    for name, model in reversed(named_models.items()):
        is_available = F.col(time_column) >= timestamp_ntz_literal(model.saved_at)
        version = F.when(is_available, model.version).otherwise(version)
        margin = F.when(is_available, F.col(name)).otherwise(margin)
    return _with_prediction(
        with_margins(df, text_column, named_models).withColumn(
            "model_version", version
        ),
        margin,
    ).drop(*named_models)


def _with_prediction(df: DataFrame, margin: Column) -> DataFrame:
    scored = evaluate_once(df, "margin", margin)
    return scored.withColumns(
        {
            "probability": logistic(F.col("margin")),
            "prediction": verdict(F.col("margin")),
        }
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
