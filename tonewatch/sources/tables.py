"""Read the Parquet tables in a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonewatch.sources.layouts import LABELED, SENTIMENT
from tonewatch.sources.topics import LOG_SCHEMA

TABLE_SCHEMAS = {
    "labeled_tweets": LABELED.schema,
    "sentiment_tweets": SENTIMENT.schema,
    "csv_uploads": "file_id bigint, file_name string, layout string, uploaded_at timestamp_ntz, csv_text string",
    "topic_messages": LOG_SCHEMA,
    "stop_words": "word string",
    "saved_models": "model_version bigint, saved_at timestamp_ntz, intercept double",
    "model_weights": "model_version bigint, bucket_no int, idf double, coefficient double",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a Parquet file or folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
