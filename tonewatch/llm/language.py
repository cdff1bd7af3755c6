"""Language identification using cosine similarity between hyperdimensional text and language profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.kernels.arrays import chunk_slices, iter_chunks, lists_to_matrix
from tonewatch.llm.kernels.hypervectors import bundle_profiles
from tonewatch.operators.frames import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
# The cost of building n-gram vectors is amortized over the texts in a chunk.
PROFILE_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one unit-length prototype per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` (the closest language to the full text) and ``score`` (cosine similarity, clipped at 0).

        Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model has no
        languages. Ties resolve to the first language. All rows are preserved, and existing columns with these names
        are overwritten.
        """
        if not self.languages:
            return documents.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        prototypes_broadcast = documents.sparkSession.sparkContext.broadcast(
            self.prototypes
        )

        @F.arrow_udf("language string, cosine double")
        def predict_language(texts: pa.Array) -> pa.Array:
            indices, scores = _nearest_prototypes(texts, prototypes_broadcast.value)
            return pa.StructArray.from_arrays(
                [labels.take(indices), pa.array(scores)], ["language", "cosine"]
            )

        prediction = F.col("lang_pred")
        scored = documents.withColumn(
            "lang_pred", predict_language(F.make_valid_utf8(text_column))
        )
        return scored.withColumn("score", prediction["cosine"]).withColumn(
            "lang_pred", prediction["language"]
        )


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    dimensions: int = 4096,
) -> LanguageModel:
    """Train one prototype per language by summing its text profiles.

    Rows with a null language or no letters are ignored. Profiles are pre-aggregated per partition, so a dominant
    language does not skew the shuffle. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        profile_sums: dict[str, np.ndarray] = {}
        for chunk in iter_chunks(batches, "text", PROFILE_CHUNK_BYTES):
            languages = chunk["language"].dictionary_encode()
            profiles = bundle_profiles(
                chunk["text"], languages.indices.to_numpy(), dimensions
            ).astype(np.float64)
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                profile_sums[language] = profile_sums.get(language, 0) + profile
        for language, profile in profile_sums.items():
            if profile.any():
                yield pa.record_batch({"language": [language], "profile": [profile]})

    examples = documents.select(
        F.col(language_column).cast("string").alias("language"),
        F.make_valid_utf8(text_column).alias("text"),
    )
    prototypes = (
        examples.dropna()
        .mapInArrow(sum_profiles_by_language, "language string, profile array<double>")
        .select("language", F.posexplode("profile").alias("axis", "value"))
        .groupBy("language", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "profile"
            )
        )
    )
    table = collect_bounded(prototypes, MAX_LANGUAGES, "languages").sort_by("language")
    profiles = (
        lists_to_matrix(table["profile"])
        if table.num_rows
        else np.empty((0, dimensions))
    )
    normalized_profiles = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    return LanguageModel(tuple(table["language"].to_pylist()), normalized_profiles)


def _nearest_prototypes(
    texts: pa.Array, prototypes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cosine similarity of each text's nearest prototype.

    Texts with an empty profile get the sentinel index ``len(prototypes)``.
    """
    indices = np.empty(len(texts), np.int64)
    scores = np.empty(len(texts))
    for rows in chunk_slices(texts, PROFILE_CHUNK_BYTES):
        profiles = bundle_profiles(
            texts[rows], np.arange(rows.stop - rows.start), prototypes.shape[1]
        )
        norms = np.linalg.norm(profiles, axis=1)
        dot_products = profiles @ prototypes.T
        indices[rows] = np.where(
            norms > 0, dot_products.argmax(axis=1), len(prototypes)
        )
        scores[rows] = dot_products.max(axis=1) / np.maximum(norms, 1)
    return indices, scores.clip(0, 1)
