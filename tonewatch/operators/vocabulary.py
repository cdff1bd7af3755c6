"""Term statistics. The vocabulary grows with the data, so it is aggregated and joined but never collected."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLASSES, CLEAN, TOXIC
from tonewatch.functions.numeric import safe_divide
from tonewatch.functions.text import terms
from tonewatch.operators.features import with_bucket
from tonewatch.operators.frames import evaluate_once, create_small_df
from tonewatch.operators.ranking import top_per_group

SKETCH_MERGE_GROUPS = 256


def term_occurrences(
    df: DataFrame, text_col: str, stop_words: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each text into one row per ``term`` occurrence, retaining the ``keep`` columns."""
    return df.select(*keep, F.explode(terms(text_col, stop_words)).alias("term"))


def distinct_terms(
    df: DataFrame, text_col: str, stop_words: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct ``term`` in each text, with its ``occurrences`` and its sorted ``position``."""
    sorted_terms = F.col("_terms")
    bounds = F.col("_bounds")

    def is_run_boundary(index: Column) -> Column:
        return ~F.get(sorted_terms, index).eqNullSafe(F.get(sorted_terms, index - 1))

    def encode_run(end: Column, run_index: Column) -> Column:
        return F.struct(
            sorted_terms[end - 1].alias("term"),
            (end - bounds[run_index]).cast("long").alias("occurrences"),
        )

    terms_df = evaluate_once(df, "_terms", F.sort_array(terms(text_col, stop_words)))
    bounds_df = evaluate_once(
        terms_df,
        "_bounds",
        F.filter(F.sequence(F.lit(0), F.size(sorted_terms)), is_run_boundary),
    )
    runs = F.transform(F.slice(bounds, 2, F.size(bounds)), encode_run)
    return bounds_df.select(*keep, F.posexplode(runs).alias("position", "run")).select(
        *keep, "position", "run.*"
    )


def most_frequent_term(term: Column, occurrences: Column) -> Column:
    """Return an aggregate expression for the most frequent non-null term, breaking ties by the smallest term."""
    return F.min_by(term, F.when(term.isNotNull(), F.struct(-occurrences, term)))


def top_terms_by_class(
    corpus: DataFrame, stop_words: Sequence[str], places: int
) -> DataFrame:
    """Return each class's top non-empty terms by document frequency, with their tweet counts in the other class."""
    tokenized_df = evaluate_once(corpus, "terms", terms("tweet", stop_words))
    # Append each tweet's distinct terms to its terms to count both term and document frequency in one pass.
    exploded_df = tokenized_df.withColumn("size", F.size("terms")).select(
        "sentiment",
        "size",
        F.posexplode(F.concat("terms", F.array_distinct("terms"))).alias(
            "position", "term"
        ),
    )
    is_occurrence = F.col("position") < F.col("size")
    sentiment = F.col("sentiment")
    counts_df = (
        exploded_df.filter("term != ''")
        .groupBy("term")
        .agg(
            *(
                F.count_if((sentiment == label) & ~is_occurrence).alias(
                    f"tweets_{label}"
                )
                for label in CLASSES
            ),
            *(
                F.count_if((sentiment == label) & is_occurrence).alias(
                    f"occurrences_{label}"
                )
                for label in CLASSES
            ),
        )
    )
    class_structs = (
        F.struct(
            F.lit(label).alias("sentiment"),
            F.col(f"tweets_{label}").alias("n_tweets"),
            F.col(f"occurrences_{label}").alias("occurrences"),
            F.col(f"tweets_{other_label}").alias("n_tweets_other"),
        )
        for label, other_label in ((CLEAN, TOXIC), (TOXIC, CLEAN))
    )
    per_class_df = counts_df.select("term", F.inline(F.array(*class_structs))).filter(
        "n_tweets > 0"
    )
    top_df = top_per_group(
        per_class_df, ["sentiment"], [F.desc("n_tweets"), "term"], places
    )
    return top_df.select(
        "sentiment", "place", "term", "n_tweets", "occurrences", "n_tweets_other"
    )


def hash_collisions(
    corpus: DataFrame, stop_words: Sequence[str], dimensions: Sequence[int]
) -> DataFrame:
    """Compute hash collision statistics for the corpus vocabulary at each feature dimension."""
    vocab_df = term_occurrences(corpus, "tweet", stop_words).distinct()
    for dim in dimensions:
        vocab_df = with_bucket(vocab_df, dim, f"bucket_{dim}")
    buckets = (
        F.expr(f"struct({dim} AS num_features, bucket_{dim} AS bucket)")
        for dim in dimensions
    )
    loads_df = (
        vocab_df.select(F.inline(F.array(*buckets)))
        .groupBy("num_features", "bucket")
        .agg(F.count("*").alias("load"))
    )
    defaults_df = create_small_df(
        corpus.sparkSession,
        ((dim, 0) for dim in dimensions),
        "num_features int, load bigint",
    )
    bucket_load = F.col("load")
    return (
        loads_df.drop("bucket")
        .unionByName(defaults_df)
        .groupBy("num_features")
        .agg(
            F.sum(bucket_load).alias("n_terms"),
            F.count_if(bucket_load > 0).alias("used_buckets"),
            F.count_if(bucket_load > 1).alias("shared_buckets"),
            F.sum(F.when(bucket_load > 1, bucket_load).otherwise(0)).alias(
                "colliding_terms"
            ),
            F.max(bucket_load).alias("max_terms"),
        )
    )


def unseen_terms(
    messages_df: DataFrame, corpus: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Compute daily out-of-vocabulary statistics for non-empty message terms, relative to the corpus."""
    message_term = F.explode_outer(terms("text", [*stop_words, ""])).alias("term")
    daily_terms_df = messages_df.select(
        F.to_date("appended_at").alias("day"), message_term
    )
    term_counts_df = daily_terms_df.groupBy("day", "term").agg(
        F.count("term").alias("occurrences")
    )
    vocab_df = (
        term_occurrences(corpus, "tweet", stop_words)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    unseen_term = F.when(F.col("known").isNull(), F.col("term"))
    occurrences = F.col("occurrences")
    n_terms = F.sum(occurrences)
    n_unseen = F.sum(F.when(unseen_term.isNotNull(), occurrences).otherwise(0))
    return (
        term_counts_df.join(vocab_df, "term", "left")
        .groupBy("day")
        .agg(
            n_terms.alias("n_terms"),
            n_unseen.alias("n_unseen"),
            safe_divide(n_unseen, n_terms).alias("unseen_rate"),
            F.count(unseen_term).alias("distinct_unseen"),
            most_frequent_term(unseen_term, occurrences).alias("top_unseen"),
        )
    )


def frequent_terms(
    df: DataFrame, text_col: str, stop_words: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return all non-empty terms with a relative frequency of at least ``share``, and none below ``share - error``.

    Counts come from fixed-size frequent-items sketches and are accurate to ``error`` times the total count. The
    sketches are merged in two stages so that no task receives a sketch from every input partition.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the total. This size keeps it below ``error / 2``.
    num_counters = math.ceil(8 / error)
    top_k = math.ceil(1 / (share - error))
    sketches_df = (
        term_occurrences(df, text_col, [*stop_words, ""])
        .withColumn("merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(term, {num_counters})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows, since combining zero sketches raises an error.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.sum("n").alias("total_occurrences"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    estimates_df = merged_df.select(
        "total_occurrences", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return estimates_df.filter(
        F.col("count") >= (share - error / 2) * F.col("total_occurrences")
    ).select(
        F.col("item").alias("term"),
        F.col("count").alias("estimated_occurrences"),
        "total_occurrences",
    )
