"""Queries that run each operator on its full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.llm.decontamination import find_contamination
from tonewatch.llm.embedding_duplicates import group_similar_vectors
from tonewatch.llm.html_extraction import (
    extract_main_text,
    labelled_blocks,
    train_block_tree,
)
from tonewatch.llm.language import train_language_model
from tonewatch.llm.near_duplicates import group_near_duplicates
from tonewatch.llm.packing import pack_pieces, split_into_pieces
from tonewatch.llm.quality import train_quality_model
from tonewatch.llm.repeats import remove_repeats
from tonewatch.llm.sharding import assign_shards, add_sharding_columns
from tonewatch.llm.tables import read_repartitioned, read_table, get_tokenizer_path


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum in place of its token ids."""
    pieces = split_into_pieces(
        read_repartitioned(spark, sf_dir, "documents"),
        get_tokenizer_path(),
        capacity=2048,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def repeated_span_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remainder."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(
        read_repartitioned(spark, sf_dir, "documents"), window=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a quarter of the labels from training."""
    is_held_out = _in_fold(2, of=4)
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    model = train_quality_model(read_table(spark, sf_dir, "documents"), train_labels)
    scored = model.score(read_repartitioned(spark, sf_dir, "documents"), threshold=0.7)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(
        read_repartitioned(spark, sf_dir, "pages"),
        train_block_tree(labelled_blocks(spark)),
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and return its best match, if any."""
    contamination = find_contamination(
        read_repartitioned(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "benchmark"),
    )
    best_match = F.get("matches", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.coalesce(best_match["score"], F.lit(0.0)).alias("score"),
        *(
            best_match[field].alias(field)
            for field in ("item_id", "start_word", "end_word")
        ),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards balanced by byte size.

    Assignments are not guaranteed to be stable when a shard is added, so ``grown_shard`` is null.
    """
    documents = add_sharding_columns(read_table(spark, sf_dir, "documents"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return assign_shards(
        documents.withColumn("text_crc32", checksum).drop("text"), shards=40
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's link count and group within its label, at a cosine similarity threshold of 0.93."""
    grouped = group_similar_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.93
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    grouped = group_near_duplicates(read_repartitioned(spark, sf_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of the documents from training."""
    documents = read_repartitioned(spark, sf_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions = train_language_model(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
