"""Model persistence: model directories, a versioned registry, weight tables and MLlib pipelines."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.clock import utc_now
from tonewatch.functions.text import normalize_stop_words
from tonewatch.model.classifier import Classifier, MulticlassClassifier
from tonewatch.model.mllib import from_mllib, to_mllib
from tonewatch.operators.features import DEFAULT_NUM_FEATURES
from tonewatch.operators.frames import collect_bounded
from tonewatch.paths import SharedPath
from tonewatch.session import run_in_parallel

MODEL_FILE = "model.json"
MLLIB_FOLDER = "stages"
REPLACED_MARKER = json.dumps(
    {"replaced": "a later save has taken the place of this model"}
)
VERSION_PREFIX = "version="
MAX_STOP_WORDS = 100_000
MAX_WEIGHTS = 20_000_000


def save_model(
    spark: SparkSession,
    model: Classifier | MulticlassClassifier,
    path: str,
    mllib: bool = False,
) -> None:
    """Write a self-contained model directory: one JSON file or, with ``mllib``, a standard MLlib pipeline.

    The save is committed by a single file rename, so readers never see a partially written model. Stages of a
    previous pipeline are marked as replaced rather than deleted, and can no longer be loaded.
    """
    model_dir = SharedPath(spark, path)
    stale_stages = [
        model_dir / MLLIB_FOLDER / name for name in (model_dir / MLLIB_FOLDER).names()
    ]
    if isinstance(model, MulticlassClassifier):
        if mllib:
            raise ValueError("only a binary model can be saved as a pipeline")
        document = {
            "labels": model.labels,
            "models": {
                label: _to_document(submodel)
                for label, submodel in model.models.items()
            },
        }
    elif mllib:
        _install_pipeline(to_mllib(spark, model), model_dir)
        document = {
            "version": model.version,
            "saved_at": model.saved_at.isoformat(),
            "mllib": True,
        }
    else:
        document = _to_document(model)
    (model_dir / MODEL_FILE).write_text(json.dumps(document))
    for stale_dir in (
        stale_stages if mllib or not stale_stages else [model_dir, *stale_stages]
    ):
        _metadata_file(stale_dir).write_text(REPLACED_MARKER)


def _install_pipeline(pipeline: PipelineModel, model_dir: SharedPath) -> None:
    """Save a pipeline to a staging directory, move its stages into place, then update the metadata.

    Stage directory names are unique, so new stages can coexist with the old ones until the metadata is switched.
    """
    with model_dir.working_folder() as temp_dir:
        staging_dir = temp_dir / "pipeline"
        pipeline.save(str(staging_dir))
        (model_dir / MLLIB_FOLDER).make_folder()
        for name in (staging_dir / MLLIB_FOLDER).names():
            (staging_dir / MLLIB_FOLDER / name).rename(model_dir / MLLIB_FOLDER / name)
        _metadata_file(model_dir).write_text(_metadata_file(staging_dir).read_text())


def _metadata_file(base_dir: SharedPath) -> SharedPath:
    metadata_dir = base_dir / "metadata"
    return metadata_dir / next(iter(metadata_dir.names()), "part-00000")


def save_next_version(
    spark: SparkSession, model: Classifier, path: str, mllib: bool = False
) -> None:
    """Save a model as the next version, which ``load_model`` then returns. Only a registry retains older versions."""
    registry = ModelRegistry(spark, path)
    model_file = SharedPath(spark, path) / MODEL_FILE
    if registry.versions():
        registry.publish_next(model, mllib)
    else:
        last_version = (
            json.loads(model_file.read_text()).get("version", 0)
            if model_file.exists()
            else 0
        )
        save_model(
            spark,
            replace(model, version=last_version + 1, saved_at=utc_now()),
            path,
            mllib,
        )


def is_single_model_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a model directory or an MLlib pipeline, rather than a registry."""
    return not {MODEL_FILE, MLLIB_FOLDER}.isdisjoint(SharedPath(spark, path).names())


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load a binary model from a model directory, a registry (latest version) or a compatible MLlib pipeline."""
    model_dir = SharedPath(spark, path)
    if (model_dir / MODEL_FILE).exists():
        document = json.loads((model_dir / MODEL_FILE).read_text())
        if "models" in document:
            raise ValueError(f"{path} holds a multiclass model, not a binary one")
        if document.get("mllib"):
            saved_at = datetime.fromisoformat(document["saved_at"])
            return replace(
                from_mllib(PipelineModel.load(path)),
                version=document["version"],
                saved_at=saved_at,
            )
        return _from_document(document)
    if (model_dir / MLLIB_FOLDER).exists():
        return from_mllib(PipelineModel.load(path))
    return ModelRegistry(spark, path).latest()


def load_multiclass_model(spark: SparkSession, path: str) -> MulticlassClassifier:
    document = json.loads((SharedPath(spark, path) / MODEL_FILE).read_text())
    models = {
        int(label): _from_document(model_doc)
        for label, model_doc in document["models"].items()
    }
    return MulticlassClassifier(tuple(document["labels"]), models)


def _to_document(model: Classifier) -> dict:
    return {
        "version": model.version,
        "saved_at": model.saved_at.isoformat(),
        "intercept": model.intercept,
        "stop_words": model.stop_words,
        "idf": model.idf.tolist(),
        "coefficients": model.coefficients.tolist(),
    }


def _from_document(document: dict) -> Classifier:
    return Classifier(
        stop_words=document["stop_words"],
        idf=np.array(document["idf"]),
        coefficients=np.array(document["coefficients"]),
        intercept=document["intercept"],
        version=document["version"],
        saved_at=datetime.fromisoformat(document["saved_at"]),
    )


class ModelRegistry:
    """A model store with one directory per version. Versions are immutable and listed only once fully written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path
        self._complete: set[int] = set()
        self._saved_at: dict[int, datetime] = {}

    def versions(self) -> list[int]:
        root_dir = SharedPath(self._spark, self.path)
        listed_versions = {
            int(name.removeprefix(VERSION_PREFIX))
            for name in root_dir.names()
            if name.startswith(VERSION_PREFIX)
        }
        self._complete.update(
            version
            for version in listed_versions - self._complete
            if self._file(version).exists()
        )
        return sorted(listed_versions & self._complete)

    def timeline(self) -> list[tuple[datetime, int]]:
        """Return ``(saved_at, version)`` pairs in the order the versions take effect."""
        versions = self.versions()
        for version in set(versions) - set(self._saved_at):
            self._saved_at[version] = self.load(version).saved_at
        return sorted((self._saved_at[version], version) for version in versions)

    def load(self, version: int) -> Classifier:
        return load_model(self._spark, self._folder(version))

    def latest(self) -> Classifier:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no model is saved in {self.path}")
        return self.load(versions[-1])

    def publish(self, model: Classifier, mllib: bool = False) -> None:
        """Save a model under ``model.version``, which must not already be published."""
        if self._file(model.version).exists():
            raise FileExistsError(
                f"version {model.version} is already published in {self.path}"
            )
        save_model(self._spark, model, self._folder(model.version), mllib)

    def publish_next(self, model: Classifier, mllib: bool = False) -> Classifier:
        """Publish a model as the next version, effective immediately."""
        versioned_model = replace(
            model, version=max(self.versions(), default=0) + 1, saved_at=utc_now()
        )
        self.publish(versioned_model, mllib)
        return versioned_model

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version}"

    def _file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder(version)}/{MODEL_FILE}")


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words, normalized."""
    return normalize_stop_words(StopWordsRemover.loadDefaultStopWords("english"))


def stop_words_from_table(words: DataFrame) -> tuple[str, ...]:
    """Collect and normalize the stop words in a table's ``word`` column."""
    table = collect_bounded(words.select("word").dropna(), MAX_STOP_WORDS, "stop words")
    return normalize_stop_words(table["word"].to_pylist())


def models_from_tables(
    versions_df: DataFrame,
    weights_df: DataFrame,
    words: DataFrame,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> list[Classifier]:
    """Build models from the version and weight tables, in ascending version order. Missing weights default to 0."""
    collect_versions = partial(
        collect_bounded, versions_df, MAX_WEIGHTS // num_features, "models"
    )
    stop_words, versions = run_in_parallel(
        versions_df.sparkSession,
        [partial(stop_words_from_table, words), collect_versions],
    )
    version_rows = versions.sort_by("model_version").to_pylist()
    version_filter = F.col("model_version").isin(versions["model_version"].to_pylist())
    filtered_weights_df = weights_df.filter(version_filter).filter(
        f"bucket_no BETWEEN 0 AND {num_features - 1}"
    )
    weights_table = collect_bounded(filtered_weights_df, MAX_WEIGHTS, "model weights")
    version_ids, buckets, idf_values, coefficient_values = (
        weights_table[name].to_numpy()
        for name in ("model_version", "bucket_no", "idf", "coefficient")
    )

    def build_model(
        model_version: int, saved_at: datetime, intercept: float
    ) -> Classifier:
        mask = version_ids == model_version
        idf = np.zeros(num_features)
        coefficients = np.zeros(num_features)
        idf[buckets[mask]], coefficients[buckets[mask]] = (
            idf_values[mask],
            coefficient_values[mask],
        )
        return Classifier(
            stop_words, idf, coefficients, intercept, model_version, saved_at
        )

    return [
        build_model(row["model_version"], row["saved_at"], row["intercept"])
        for row in version_rows
    ]
