"""Numerically stable expressions for ratios, probabilities and losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def logistic(margin: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1.0 / (1.0 + F.exp(-margin))


def verdict(margin: Column) -> Column:
    """Return the predicted label: 1 (toxic) for positive log odds, otherwise 0 (clean)."""
    return (margin > 0).cast("int")


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the logistic loss (natural log) in a form that avoids overflow without clipping."""
    wrong_class_margin = margin * (1 - 2 * label)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(wrong_class_margin))
    )


def probability_bin(probability: Column, num_bins: int) -> Column:
    """Return the zero-based index of a probability's equal-width bin. A probability of 1 falls in the last bin."""
    return F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).cast("int")
