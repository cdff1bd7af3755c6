"""Build packed training sequences from raw documents: filter, deduplicate in two passes, decontaminate and pack.

Every stage takes the Spark session, the previous stage's output, and the data directory. All but the last
return the columns of ``DOCUMENT_SCHEMA``; extra input columns are dropped and missing ones are null. IDs may be null
or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.llm.dataflow import working_tables
from tonewatch.llm.decontamination import find_contamination
from tonewatch.llm.near_duplicates import drop_near_duplicates
from tonewatch.llm.packing import assemble_sequences, pack_pieces, split_into_pieces
from tonewatch.llm.quality import train_quality_model
from tonewatch.llm.repeats import remove_repeats
from tonewatch.llm.tables import read_table, get_tokenizer_path
from tonewatch.operators.frames import align_schema, spread
from tonewatch.session import build_session
from tonewatch.sources.tables import TABLE_SCHEMAS

DOCUMENT_SCHEMA = TABLE_SCHEMAS["documents"]
MIN_QUALITY = 0.7
# Low enough to catch a repeated 50-word passage of typical prose.
REPEAT_BYTES = 250
SEQUENCE_TOKENS = 2048


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    If there are no labels, all documents are kept. Null and empty texts are scored by the bias term alone.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    if not model.n_examples:
        return _align_to_document_schema(docs)
    return _align_to_document_schema(
        model.score(_prepare_documents(docs), MIN_QUALITY).filter(
            F.col("predicted") == 1
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group. Texts with no words never count as duplicates."""
    return drop_near_duplicates(_prepare_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, and drop documents left with only whitespace.

    Documents with no repeated passages are unchanged, even if their text is null or blank.
    """
    has_repeats = F.size("spans") > 0
    deduped_df = remove_repeats(_prepare_documents(docs), REPEAT_BYTES).filter(
        ~has_repeats | F.col("kept_text").rlike(r"\S")
    )
    n_chars = F.when(has_repeats, F.length("kept_text")).otherwise(F.col("n_chars"))
    return _align_to_document_schema(
        deduped_df.withColumns({"text": F.col("kept_text"), "n_chars": n_chars})
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _prepare_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _align_to_document_schema(flagged_df.filter(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, sequence ID and offset. Null text is treated as empty."""
    return pack_pieces(
        split_into_pieces(
            _prepare_documents(docs), get_tokenizer_path(), SEQUENCE_TOKENS
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results in the shared directory."""
    *filter_stages, (_, pack_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return pack_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new Parquet folder, which gets one row per sequence"
    )
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("tonewatch corpus pipeline"), args.data)
    ).write.parquet(args.output)


def _align_to_document_schema(df: DataFrame) -> DataFrame:
    return align_schema(df, DOCUMENT_SCHEMA)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return spread(_align_to_document_schema(docs))


if __name__ == "__main__":
    main()
