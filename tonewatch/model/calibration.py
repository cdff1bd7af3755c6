"""Platt scaling: fit a slope and shift that map a model's margins to calibrated log odds for a new class balance."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLASSES
from tonewatch.functions.numeric import log_loss
from tonewatch.model.training import fit_regression
from tonewatch.session import materialize


class Calibration(NamedTuple):
    n: int
    slope: float | None
    shift: float | None
    log_loss_before: float | None
    log_loss_after: float | None


def fit_calibration(scored: DataFrame) -> Calibration:
    """Minimise the mean logistic loss of ``slope * margin + shift`` against ``label``.

    A unique finite optimum exists if and only if the classes' margins overlap; otherwise the fitted fields are None.
    """
    margin, label = F.col("margin"), F.col("label")
    clean_margin, toxic_margin = (F.when(label == value, margin) for value in CLASSES)
    has_overlap = (F.max(clean_margin) > F.min(toxic_margin)) & (
        F.max(toxic_margin) > F.min(clean_margin)
    )

    def mean_loss(slope: float, shift: float) -> Column:
        return F.avg(log_loss(slope * margin + shift, label))

    examples = materialize(
        scored.filter(label.isin(*CLASSES)).select("margin", "label")
    )
    n, is_solvable, loss_before = examples.agg(
        F.count("*"), has_overlap, mean_loss(1.0, 0.0)
    ).first()
    if not is_solvable:
        return Calibration(n, None, None, loss_before, None)
    instances = examples.select(
        "label", array_to_vector(F.array(margin)).alias("features")
    )
    fitted = fit_regression(
        LogisticRegression(maxIter=200, tol=1e-10), instances, 2 * n
    )
    slope = float(fitted.coefficients[0])
    shift = fitted.intercept
    loss_after = examples.agg(mean_loss(slope, shift)).first()[0]
    return (
        Calibration(n, slope, shift, loss_before, loss_after)
        if loss_after < loss_before
        else Calibration(n, 1.0, 0.0, loss_before, loss_before)
    )
