"""Merge labelled sources with different schemas and label encodings into one binary classification corpus."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tonewatch.functions.labels import CLASSES, CLEAN, TOXIC
from tonewatch.functions.quoting import sql_name, sql_string
from tonewatch.operators.frames import (
    align_schema,
    count_combinations,
    share_within_group,
    union_all,
)

CORPUS_SCHEMA = "tweet_id bigint, sentiment int, tweet string"
LABELLED_SCHEMA = (
    f"source string, source_id string, raw_label string, reason string, {CORPUS_SCHEMA}"
)
REJECT_COLUMNS = ("source", "source_id", "raw_label", "tweet", "reason")

# Annotation classes, their vote count columns, and two alternative mappings to binary labels.
ANNOTATED_CLASSES = (0, 1, 2)
VOTES_BY_CLASS = ("hate_speech", "offensive_language", "neither")
CLASS_ZERO_IS_CLEAN = {0: CLEAN, 1: TOXIC, 2: TOXIC}
HATE_IS_TOXIC = {0: TOXIC, 1: TOXIC, 2: CLEAN}


@dataclass(frozen=True)
class SourceSpec:
    """A source's ID, text and label column names, and its label mapping.

    Labels use exact string matching. Rows with ``ignored_labels`` are intentionally skipped rather than rejected.
    """

    name: str
    id_column: str
    text_column: str
    label_column: str
    label_map: Mapping[int | str, int]
    ignored_labels: tuple[str, ...] = ()


LABELED_TWEETS = SourceSpec(
    "labeled_tweets", "tweet_id", "tweet", "tweet_class", CLASS_ZERO_IS_CLEAN
)
SENTIMENT_TWEETS = SourceSpec(
    "sentiment_tweets",
    "text_id",
    "text",
    "sentiment",
    {"positive": CLEAN, **CLASS_ZERO_IS_CLEAN},
    ignored_labels=("neutral", "negative"),
)

Source = tuple[DataFrame, SourceSpec]


def class_map(hate_is_toxic: bool) -> Mapping[int, int]:
    return HATE_IS_TOXIC if hate_is_toxic else CLASS_ZERO_IS_CLEAN


def label_rows(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Add ``source``, ``source_id``, ``raw_label``, ``tweet``, ``sentiment`` and ``reason`` columns.

    ``sentiment`` is null unless the row belongs in the corpus, and ``reason`` is null unless the row is invalid.
    """
    text_sql = sql_name(spec.text_column)
    label_sql = f"string({sql_name(spec.label_column)})"
    when_clauses = " ".join(
        f"WHEN {_label_in(df, spec, [raw])} THEN {code:d}"
        for raw, code in spec.label_map.items()
    )
    is_known_label = _label_in(df, spec, [*spec.label_map, *spec.ignored_labels])
    column_exprs = {
        "source": sql_string(spec.name),
        "source_id": f"string({sql_name(spec.id_column)})",
        "raw_label": label_sql,
        "tweet": text_sql,
        "sentiment": f"CASE WHEN {text_sql} IS NULL THEN NULL {when_clauses} END",
        "reason": f"""CASE WHEN {text_sql} IS NULL THEN 'null_text'
                           WHEN {label_sql} IS NULL THEN 'null_label'
                           WHEN NOT {is_known_label} THEN 'unknown_label' END""",
    }
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def _label_in(df: DataFrame, spec: SourceSpec, labels: Collection[int | str]) -> str:
    """Build a SQL ``IN`` predicate on the label column.

    Integer labels in an integer column are compared without a cast to allow predicate pushdown.
    """
    column = sql_name(spec.label_column)
    is_integral = isinstance(df.schema[spec.label_column].dataType, IntegralType)
    if is_integral and all(isinstance(label, int) for label in labels):
        return f"{column} IN ({', '.join(map(str, labels))})"
    return (
        f"string({column}) IN ({', '.join(sql_string(str(label)) for label in labels)})"
    )


def label_sources(
    sources: Iterable[Source], schema: str = LABELLED_SCHEMA
) -> DataFrame:
    """Apply ``label_rows`` to each source and union under ``schema``. ``tweet_id`` is null if a source lacks it."""
    return union_all(align_schema(label_rows(df, spec), schema) for df, spec in sources)


def valid_rows(labelled_df: DataFrame, schema: str = CORPUS_SCHEMA) -> DataFrame:
    """Return the rows with a non-null ``sentiment``, aligned to ``schema``."""
    return align_schema(labelled_df.filter("sentiment IS NOT NULL"), schema)


def rejected_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return labelled_df.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


def merge_sources(sources: Iterable[Source], schema: str = CORPUS_SCHEMA) -> DataFrame:
    """Union the sources' valid rows into one binary corpus, without modifying text, deduplicating or shuffling."""

    def filter_valid(df: DataFrame, spec: SourceSpec) -> DataFrame:
        return df.filter(
            f"{sql_name(spec.text_column)} IS NOT NULL AND {_label_in(df, spec, spec.label_map)}"
        )

    return label_sources(
        ((filter_valid(df, spec), spec) for df, spec in sources), schema
    )


def class_counts(
    df: DataFrame, label_col: str = "sentiment", classes: Sequence = CLASSES
) -> DataFrame:
    """Count rows per class, with 0 for missing classes."""
    return count_combinations(df, {label_col: classes})


def class_sizes(
    df: DataFrame, label_col: str = "sentiment", classes: Sequence[int] = CLASSES
) -> dict[int, int]:
    """Collect per-class row counts to the driver, for sizing downstream steps."""
    return dict(
        zip(
            classes,
            df.agg(
                *(F.count_if(F.col(label_col) == value) for value in classes)
            ).first(),
        )
    )


def category_totals(
    df: DataFrame, label_col: str, categories: Mapping[str, Sequence]
) -> DataFrame:
    """Return one row with a count per label category, plus ``other`` for unmatched rows. Categories may overlap."""
    in_any_category = F.col(label_col).isin(
        [value for values in categories.values() for value in values]
    )
    return df.agg(
        *(
            F.count_if(F.col(label_col).isin(*values)).alias(name)
            for name, values in categories.items()
        ),
        (F.count("*") - F.count_if(in_any_category)).alias("other"),
    )


def balance_report(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Report the count and share of both classes at each preparation stage, using a single aggregation."""
    tagged_df = union_all(
        df.select(F.lit(stage).alias("stage"), "sentiment")
        for stage, df in stages.items()
    )
    return count_combinations(
        tagged_df, {"stage": list(stages), "sentiment": CLASSES}
    ).withColumn("share", share_within_group("stage"))
