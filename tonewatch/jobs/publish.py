"""Publish dataset rows to a topic as timestamped JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonewatch.functions.clock import timestamp_ntz_literal, utc_now
from tonewatch.jobs.datasets import read_dataset
from tonewatch.operators.messages import encode_messages
from tonewatch.operators.sampling import (
    DEFAULT_SEED,
    DRAW_SLOTS,
    draw_few,
    sample_with_replacement,
)
from tonewatch.sources.topics import open_topic


def publish_rows(corpus_df: DataFrame, topic_address: str) -> None:
    """Publish each corpus row once with the current UTC timestamp."""
    open_topic(topic_address).publish(
        encode_messages(corpus_df, timestamp_ntz_literal(utc_now()))
    )


def publish(
    spark: SparkSession,
    dataset_path: str,
    topic_address: str,
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> None:
    """Publish rows sampled uniformly with replacement. The sample size defaults to the dataset's row count."""
    sample_fn = (
        draw_few
        if sample_size is not None and sample_size <= DRAW_SLOTS
        else sample_with_replacement
    )
    publish_rows(
        sample_fn(read_dataset(spark, dataset_path), sample_size, seed), topic_address
    )
