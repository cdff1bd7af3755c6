"""Text feature extraction and vocabulary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.text import terms, tokens
from tonewatch.operators import features, vocabulary
from tonewatch.operators.frames import spread
from tonewatch.operators.sampling import get_train_test, split_by_hash
from tonewatch.plans.inputs import Inputs

FEATURE_WIDTHS = (1_000, 10_000, 100_000, 1_000_000)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each labeled tweet into lowercase tokens using the classifier's tokenization."""
    tweets = Inputs(spark, data_dir).labeled_texts("tweet_id")
    return tweets.select(
        "tweet_id", F.posexplode(tokens("tweet")).alias("position", "token")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each labeled tweet and remove stop words, preserving token order and duplicates."""
    inputs = Inputs(spark, data_dir)
    tweets = inputs.labeled_texts("tweet_id")
    return tweets.select(
        "tweet_id",
        F.posexplode(terms("tweet", inputs.stop_words())).alias("position", "term"),
    )


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each labeled tweet using 10,000 hash buckets."""
    inputs = Inputs(spark, data_dir)
    tf_df = features.with_term_counts(
        inputs.labeled_texts("tweet_id"), "tweet", inputs.stop_words()
    )
    buckets = tf_df.select("tweet_id", features.explode_buckets(tf="term_counts"))
    return buckets.withColumn("tf", F.col("tf").cast("bigint"))


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit IDF on the hash-based training split and return each bucket's document frequency and weight."""
    inputs = Inputs(spark, data_dir)
    idf_stats = _fit_training_idf(inputs, inputs.stop_words())
    buckets = features.bucket_table(
        spark, doc_freq=idf_stats.doc_freq, idf=idf_stats.idf
    )
    return buckets.select(
        "bucket_no",
        F.lit(idf_stats.n_docs).cast("bigint").alias("n_docs"),
        "doc_freq",
        "idf",
    )


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for each distinct corpus text, fitting IDF on the training split only."""
    inputs = Inputs(spark, data_dir)
    stop_words = inputs.stop_words()
    idf = _fit_training_idf(inputs, stop_words).idf
    texts = split_by_hash(inputs.corpus().select("tweet").distinct())
    tf_df = features.with_term_counts(texts, "tweet", stop_words)
    vectors = features.with_scaled(tf_df, "term_counts", idf, "features")
    buckets = vectors.withColumn("tweet_md5", F.md5("tweet")).select(
        "tweet_md5",
        "split",
        features.explode_buckets(tf="term_counts", tfidf="features"),
    )
    return buckets.select(
        "tweet_md5", "bucket_no", "split", F.col("tf").cast("bigint"), "tfidf"
    )


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hash collisions at four feature vector sizes to check whether 10,000 buckets are enough."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.hash_collisions(
        spread(inputs.corpus()), inputs.stop_words(), FEATURE_WIDTHS
    )


def top_terms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms per class by document frequency, with their frequency in the other class."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.top_terms_by_class(
        spread(inputs.corpus()), inputs.stop_words(), places=100
    )


def unseen_term_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of live messages against the corpus as a retraining signal."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.unseen_terms(
        inputs.messages(), spread(inputs.corpus()), inputs.stop_words()
    )


def _fit_training_idf(
    inputs: Inputs, stop_words: tuple[str, ...]
) -> features.DocumentFrequencies:
    train_df, _ = get_train_test(split_by_hash(inputs.corpus()))
    return features.fit_idf(
        features.with_term_counts(spread(train_df), "tweet", stop_words)
    )
