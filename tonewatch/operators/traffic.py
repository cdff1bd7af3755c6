"""Dashboard reports on decoded, scored messages. Daily aggregates use the date of ``appended_at``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.clock import seconds_between
from tonewatch.functions.labels import TOXIC
from tonewatch.functions.numeric import probability_bin
from tonewatch.operators.metrics import PROBABILITY_BANDS
from tonewatch.operators.ranking import top_per_group

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_LOG2_REGISTERS = 14
LAG_ACCURACY = 5_000


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date("appended_at"))


def toxicity_counts() -> tuple[Column, Column]:
    """Return the ``n`` and ``n_toxic`` aggregate expressions for scored messages."""
    return F.count("*").alias("n"), F.count_if(F.col("prediction") == TOXIC).alias(
        "n_toxic"
    )


def toxic_share() -> Column:
    return (F.col("n_toxic") / F.col("n")).alias("toxic_share")


def toxicity_rollup(scored_df: DataFrame) -> DataFrame:
    """Count messages by day and producer, with subtotals and a grand total. The cube runs on pre-aggregated counts."""
    counts_df = (
        with_day(scored_df).groupBy("day", "producer_id").agg(*toxicity_counts())
    )
    level = F.lit(["day_producer", "day", "producer", "total"])[
        F.grouping_id().cast("int")
    ]
    cube_df = counts_df.cube("day", "producer_id").agg(
        level.alias("level"), F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    return cube_df.select("level", "day", "producer_id", "n", "n_toxic", toxic_share())


def top_toxic_texts(scored_df: DataFrame, places: int) -> DataFrame:
    """Return the most frequent toxic texts per day, with their distinct producer counts."""
    toxic_df = with_day(scored_df.filter(F.col("prediction") == TOXIC))
    text_counts_df = toxic_df.groupBy("day", "text").agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("producer_id").alias("n_producers"),
        F.max("probability").alias("probability"),
    )
    top_df = top_per_group(
        text_counts_df, ["day"], [F.desc("n_messages"), "text"], places
    )
    return top_df.select(
        "day", "place", "text", "n_messages", "n_producers", "probability"
    )


def distinct_texts(scored_df: DataFrame) -> DataFrame:
    """Estimate distinct text counts by predicted class, per day and across all days (period 'all')."""
    # Hash the texts first because HLL sketches ignore empty strings.
    daily_df = (
        with_day(scored_df)
        .groupBy("day", F.col("prediction").alias("toxicity_prediction"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64("text"), SKETCH_LOG2_REGISTERS).alias("sketch"),
        )
    )
    periods_df = daily_df.withColumn(
        "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return periods_df.groupBy("period", "toxicity_prediction").agg(
        F.sum("n").alias("n_messages"),
        F.least(estimate, F.sum("n")).alias("distinct_texts"),
    )


def message_lag(messages_df: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Estimate daily quantiles of send-to-arrival lag in seconds, with one column per key in ``quantiles``."""
    lag = seconds_between(F.col("sent_at"), F.col("appended_at")).cast("double")
    lags_df = with_day(messages_df.filter("sent_at IS NOT NULL")).select(
        "day", lag.alias("lag")
    )
    daily_df = lags_df.groupBy("day").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("lag") < 0).alias("n_negative"),
        F.percentile_approx("lag", list(quantiles.values()), LAG_ACCURACY).alias(
            "lags"
        ),
    )
    quantile_cols = (
        F.col("lags")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return daily_df.select("day", "n", "n_negative", *quantile_cols)


def score_drift(
    scored_df: DataFrame, baseline_df: DataFrame, num_bins: int = PROBABILITY_BANDS
) -> DataFrame:
    """Compute the daily population stability index (PSI) of message probabilities against the scored corpus."""
    shares = F.array(
        *(
            (F.count_if(F.col("band") == i) + 1) / (F.count("*") + num_bins)
            for i in range(num_bins)
        )
    )
    bin_index = probability_bin(F.col("probability"), num_bins)
    expected_shares = baseline_df.withColumn("band", bin_index).agg(shares).scalar()
    daily_df = (
        with_day(scored_df)
        .withColumn("band", bin_index)
        .groupBy("day")
        .agg(
            F.count("*").alias("n"),
            F.avg("probability").alias("mean_probability"),
            shares.alias("observed"),
        )
    )
    terms = F.zip_with(
        "observed",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return daily_df.withColumn("expected", expected_shares).select(
        "day", "n", "mean_probability", psi.alias("psi")
    )
