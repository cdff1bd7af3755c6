"""Evaluation metrics over ``label``, ``margin``, ``probability`` and ``prediction``. Toxic is the positive class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLASSES, CLEAN, TOXIC
from tonewatch.functions.numeric import log_loss, probability_bin, safe_divide
from tonewatch.operators.frames import (
    broadcast_if_small,
    count_combinations,
    share_within_group,
    create_small_df,
)
from tonewatch.session import materialize

# (label, prediction) for each cell of the confusion matrix.
OUTCOMES = {
    "tp": (TOXIC, TOXIC),
    "fp": (CLEAN, TOXIC),
    "fn": (TOXIC, CLEAN),
    "tn": (CLEAN, CLEAN),
}
# SQL expressions over the outcome counts. Undefined metrics default to 0.
MEASURES = {
    "accuracy": "zeroifnull(try_divide(tp + tn, tp + fp + fn + tn))",
    "precision": "zeroifnull(try_divide(tp, tp + fp))",
    "recall": "zeroifnull(try_divide(tp, tp + fn))",
    "f1": "zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn))",
}
SCORE_DECIMALS = 6
# A bin of this width holds at most 15,625 distinct rounded margins, regardless of the row count.
MARGIN_BIN_WIDTH = 1 / 64
PROBABILITY_BANDS = 10


def outcome_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count true and false positives and negatives per group."""
    count_exprs = (
        F.expr(f"count_if(label = {label} AND prediction = {prediction})").alias(name)
        for name, (label, prediction) in OUTCOMES.items()
    )
    return scored_df.groupBy(*by).agg(*count_exprs)


def classification_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n``, the four outcome counts and the four ``MEASURES`` in a single pass."""
    return _with_measures(
        outcome_counts(scored_df, by).selectExpr(
            *by, "tp + fp + fn + tn AS n", *OUTCOMES
        )
    )


def _with_measures(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumns(
        {name: F.expr(formula) for name, formula in MEASURES.items()}
    )


def confusion_matrix(scored_df: DataFrame, **group_values: Sequence) -> DataFrame:
    """Return all four confusion matrix cells for each given group value, with shares normalized by true label."""
    counts_df = count_combinations(
        scored_df, {**group_values, "label": CLASSES, "prediction": CLASSES}
    )
    return counts_df.withColumn(
        "share_of_label", share_within_group(*group_values, "label")
    )


def class_recalls(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute recall and the mean predicted probability of toxicity for each label present in the data."""
    n = F.count("*")
    n_correct = F.count_if(F.col("prediction") == F.col("label"))
    return scored_df.groupBy(*by, "label").agg(
        n.alias("n"),
        n_correct.alias("n_correct"),
        (n_correct / n).alias("recall"),
        F.avg("probability").alias("mean_probability"),
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC from margins rounded to six decimals. Tied pairs count as half.

    Concordant (toxic, clean) pairs are counted without a cross join: first within narrow margin bins, then across
    bins. The AUC is null for a group that is missing either class.
    """
    bin_totals_df = _merge_ordered_counts(
        _with_ties(_binned_counts(scored_df, by)), [*by, "slice"], "margin"
    )
    return _auc_from_totals(_merge_ordered_counts(bin_totals_df, by, "slice"), by)


def approx_roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), num_points: int = 1_000
) -> DataFrame:
    """Approximate ``roc_auc`` to within about ``2 / num_points`` using a quantile sketch per class instead of a sort.

    Each class is represented by ``num_points / 2`` equally weighted quantiles. The class counts are exact.
    """
    steps = num_points // 2
    fractions = F.expr(
        f"array({', '.join(f'{(step + 0.5) / steps}D' for step in range(steps))})"
    )
    margins = {
        label: F.when(F.col("label") == label, F.col("margin")) for label in CLASSES
    }
    sketches_df = scored_df.groupBy(*by).agg(
        F.struct(
            F.count(margins[TOXIC]).alias("n_toxic"),
            F.count(margins[CLEAN]).alias("n_clean"),
        ).alias("sizes"),
        F.array(
            *(
                F.percentile_approx(margins[label], fractions, 10 * steps)
                for label in CLASSES
            )
        ).alias("classes"),
    )
    quantiles_df = sketches_df.select(
        *by, "sizes", F.posexplode("classes").alias("label", "quantiles")
    )
    keys = [*by, "sizes"]
    counts_df = _with_ties(
        _counts_by_margin(
            quantiles_df.withColumn("margin", F.explode("quantiles")), keys
        )
    )
    return _auc_from_totals(
        _merge_ordered_counts(counts_df, keys, "margin"), keys
    ).select(*by, "sizes.*", "roc_auc")


def _binned_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts per rounded margin, with the margin's bin index in ``slice``."""
    counts_df = _counts_by_margin(
        scored_df.withColumn("margin", F.round("margin", SCORE_DECIMALS)), by
    )
    return counts_df.withColumn("slice", F.floor(F.col("margin") / MARGIN_BIN_WIDTH))


def _counts_by_margin(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored_df.groupBy(*by, "margin").agg(
        F.expr(f"count_if(label = {TOXIC}) AS n_toxic"),
        F.expr(f"count_if(label = {CLEAN}) AS n_clean"),
    )


def _with_ties(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("wins", F.expr("n_toxic / 2 * n_clean"))


def _merge_ordered_counts(
    counts_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Sum counts per group, adding to ``wins`` each toxic row paired with a clean row of lower ``order_by`` value."""
    n_clean_before = F.sum("n_clean").over(_cumulative_window(keys, order_by)) - F.col(
        "n_clean"
    )
    wins_df = counts_df.withColumn(
        "wins", F.col("wins") + F.col("n_toxic").cast("double") * n_clean_before
    )
    return wins_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_toxic", "n_clean", "wins"))
    )


def _cumulative_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _auc_from_totals(totals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    auc = F.try_divide("wins", F.col("n_toxic").cast("double") * F.col("n_clean"))
    count_cols = (F.zeroifnull(name).alias(name) for name in ("n_toxic", "n_clean"))
    return totals_df.select(*by, *count_cols, auc.alias("roc_auc"))


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall points per rounded margin, highest first. ``is_best`` flags the best F1."""
    increments = {"position": F.lit(1), "tp": F.col("n_toxic"), "fp": F.col("n_clean")}
    totals_df = _with_descending_running_totals(
        materialize(_binned_counts(scored_df, ())), increments
    )
    tp, fp = F.col("tp"), F.col("fp")
    curve_df = totals_df.select(
        "position",
        F.col("margin").alias("threshold"),
        "tp",
        "fp",
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, "total_tp").alias("recall"),
        safe_divide(fp, "total_fp").alias("false_positive_rate"),
        safe_divide(2 * tp, tp + fp + F.col("total_tp")).alias("f1"),
    )
    best_position = curve_df.agg(
        F.max_by("position", F.struct("f1", "threshold"))
    ).scalar()
    return curve_df.withColumn("is_best", F.col("position") == best_position)


def _with_descending_running_totals(
    counts_df: DataFrame, increments: Mapping[str, Column]
) -> DataFrame:
    """Add each increment's running total in descending margin order, and its grand total as ``total_<name>``.

    Running totals are computed within each margin bin, then offset by the totals of all higher bins.
    """
    bin_totals_df = counts_df.groupBy("slice").agg(
        *(F.sum(expr).alias(name) for name, expr in increments.items())
    )
    desc_window = _cumulative_window((), F.desc("slice"))
    global_window = Window.partitionBy()
    offsets_df = bin_totals_df.select(
        "slice",
        *(
            (F.sum(name).over(desc_window) - F.col(name)).alias(f"above_{name}")
            for name in increments
        ),
        *(
            F.sum(name).over(global_window).alias(f"total_{name}")
            for name in increments
        ),
    )
    bin_window = _cumulative_window(["slice"], F.desc("margin"))
    totals = {
        name: F.col(f"above_{name}") + F.sum(expr).over(bin_window)
        for name, expr in increments.items()
    }
    return counts_df.join(broadcast_if_small(offsets_df), "slice").withColumns(totals)


def calibration_bands(
    scored_df: DataFrame, num_bins: int = PROBABILITY_BANDS
) -> DataFrame:
    """Compare predicted and observed toxicity in equal-width probability bins. Empty bins have null metrics."""
    probability = F.col("probability")
    label = F.col("label")
    binned_df = scored_df.select(
        probability_bin(probability, num_bins).alias("band"),
        "margin",
        "probability",
        "label",
    )
    all_bins_df = create_small_df(
        scored_df.sparkSession, zip(range(num_bins)), "band int"
    )
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            F.count(probability).alias("n"),
            F.avg(probability).alias("mean_probability"),
            F.avg(label).alias("toxic_share"),
            F.avg((probability - label) ** 2).alias("brier"),
            F.avg(log_loss(F.col("margin"), label)).alias("log_loss"),
        )
    )


def bootstrap_intervals(
    scored_df: DataFrame, seed: int, resamples: int = 2_000, confidence: float = 0.95
) -> DataFrame:
    """Estimate each of the four ``MEASURES`` with a percentile bootstrap confidence interval.

    The metrics depend only on a resample's four outcome counts, which follow a multinomial distribution.
    Sampling the counts directly is equivalent to resampling the rows and needs only one pass over the data.
    """
    observed = list(outcome_counts(scored_df).first())
    n = sum(observed)
    sampled_counts = (
        np.random.default_rng(seed)
        .multinomial(n, np.array(observed) / max(n, 1), resamples)
        .tolist()
    )
    counts_df = create_small_df(
        scored_df.sparkSession,
        [(False, *observed), *((True, *resample) for resample in sampled_counts)],
        f"resampled boolean, {', '.join(f'{name} bigint' for name in OUTCOMES)}",
    )
    metrics_df = _with_measures(counts_df).unpivot(
        "resampled", list(MEASURES), "metric", "value"
    )
    resampled_value = F.when(F.col("resampled"), F.col("value"))
    tail_probability = (1 - confidence) / 2
    return metrics_df.groupBy("metric").agg(
        F.lit(n).cast("bigint").alias("n"),
        F.max(F.when(~F.col("resampled"), F.col("value"))).alias("estimate"),
        F.percentile(resampled_value, tail_probability).alias("lower_bound"),
        F.percentile(resampled_value, 1 - tail_probability).alias("upper_bound"),
    )
