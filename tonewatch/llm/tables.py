"""Access to the Parquet tables and tokenizer used by the training-data queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators.frames import spread
from tonewatch.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if there are fewer input splits than cores."""
    return spread(read_table(spark, data_dir, name))


def get_tokenizer_path(
    name: str = "word_bpe_49k.json", tokenizer_dir: str | None = None
) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
