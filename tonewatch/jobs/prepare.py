"""Build a class-capped corpus and a train/test split from two labelled CSV sources."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.labels import CLASSES
from tonewatch.jobs.datasets import log, log_preview, read_labelled, rejected_records
from tonewatch.operators.corpus import CLASS_ZERO_IS_CLEAN, valid_rows
from tonewatch.operators.frames import union_all
from tonewatch.operators.sampling import (
    DEFAULT_CAP,
    DEFAULT_HOLDOUT,
    TEXT_ORDER,
    cap_per_class,
    get_train_test,
    split_in_order,
    with_shuffle_key,
)
from tonewatch.session import run_in_parallel, materialize
from tonewatch.sources.csv import write_layout
from tonewatch.sources.layouts import DATASET, LABELED, SENTIMENT


@dataclass(frozen=True)
class PreparedDatasets:
    """Output path of each dataset, and row counts by stage and class."""

    paths: dict[str, str]
    counts: dict[tuple[str, int], int]


def cap_and_split(
    corpus_df: DataFrame,
    cap: int = DEFAULT_CAP,
    holdout: int | Fraction = DEFAULT_HOLDOUT,
    seed: int | None = None,
) -> dict[str, DataFrame]:
    """Return the capped 'corpus' and its 'train' and 'test' splits, selecting in text order or randomly if seeded."""
    sort_cols = TEXT_ORDER
    if seed is not None:
        corpus_df = with_shuffle_key(corpus_df, seed)
        sort_cols = ("shuffle_key", *TEXT_ORDER)
    capped_df = materialize(cap_per_class(corpus_df, cap, sort_cols))
    train_df, test_df = get_train_test(split_in_order(capped_df, holdout, sort_cols))
    return {
        name: df.drop("shuffle_key")
        for name, df in {
            "corpus": capped_df,
            "train": train_df,
            "test": test_df,
        }.items()
    }


def prepare(
    spark: SparkSession,
    labeled_path: str,
    sentiment_path: str,
    output_path: str,
    cap: int = DEFAULT_CAP,
    holdout: int | Fraction = DEFAULT_HOLDOUT,
    seed: int | None = None,
    class_map: Mapping[int, int] = CLASS_ZERO_IS_CLEAN,
) -> PreparedDatasets:
    """Write ``corpus``, ``train`` and ``test`` as CSV and ``rejects`` as Parquet under ``output_path``.

    A rerun overwrites all four. ``class_map`` defines which of the first source's three classes are toxic.
    """
    sources = [
        (labeled_path, LABELED.with_label_map(class_map)),
        (sentiment_path, SENTIMENT),
    ]
    records_df = union_all(
        run_in_parallel(
            spark, (partial(read_labelled, spark, *source) for source in sources)
        )
    )
    labelled_df = materialize(
        records_df.filter("sentiment IS NOT NULL OR reason IS NOT NULL")
    )
    source_names = [layout.source.name for _, layout in sources]
    for name in source_names:
        log_preview(
            name,
            labelled_df.filter(F.col("source") == name).select(
                "source_id", "raw_label", "tweet"
            ),
        )
    datasets = cap_and_split(valid_rows(labelled_df), cap, holdout, seed)

    output_stages = {
        "capped": datasets["corpus"],
        "test": datasets["test"],
        "train": datasets["train"],
    }
    stage_dfs = [
        labelled_df,
        *(df.withColumn("source", F.lit(stage)) for stage, df in output_stages.items()),
    ]
    counts_df = (
        union_all(df.select("source", "sentiment") for df in stage_dfs)
        .groupBy("source", "sentiment")
        .count()
    )
    paths = {name: f"{output_path}/{name}" for name in datasets}
    count_rows, *_ = run_in_parallel(
        spark,
        [
            counts_df.collect,
            partial(
                rejected_records(labelled_df).write.parquet,
                f"{output_path}/rejects",
                mode="overwrite",
            ),
            *(
                partial(write_layout, df, paths[name], DATASET)
                for name, df in datasets.items()
            ),
        ],
    )
    observed_counts = Counter({(stage, label): n for stage, label, n in count_rows})
    observed_counts.update(
        {
            ("merged", label): sum(
                observed_counts[name, label] for name in source_names
            )
            for label in CLASSES
        }
    )
    stages = [*source_names, "merged", *output_stages]
    counts = {
        (stage, label): observed_counts[stage, label]
        for stage in stages
        for label in CLASSES
    }
    for stage in stages:
        log.info("%s: %d clean, %d toxic", stage, counts[stage, 0], counts[stage, 1])
    return PreparedDatasets(paths, counts)
