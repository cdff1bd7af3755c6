"""Shared inputs for the named queries, derived from the tables in a data directory."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.model.classifier import Classifier
from tonewatch.model.store import (
    ModelRegistry,
    models_from_tables,
    save_model,
    stop_words_from_table,
)
from tonewatch.operators.corpus import (
    CORPUS_SCHEMA,
    LABELED_TWEETS,
    SENTIMENT_TWEETS,
    Source,
    merge_sources,
)
from tonewatch.operators.frames import spread
from tonewatch.operators.messages import decode_messages
from tonewatch.paths import SharedPath
from tonewatch.session import run_in_parallel, create_scratch_dir
from tonewatch.sources.csv import write_layout
from tonewatch.sources.layouts import (
    DATASET,
    LABELED,
    SENTIMENT,
    UPLOAD_LAYOUTS,
    Layout,
)
from tonewatch.sources.tables import read_table, table_path
from tonewatch.sources.topics import FolderTopic
from tonewatch.sources.uploads import unpack_uploads
from tonewatch.streaming.runner import RunOptions
from tonewatch.warehouse.catalog import Table, create_database


@dataclass(frozen=True)
class Inputs:
    """Reader for a data directory. Methods that feed text processing repartition small scans across all cores."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def sources(self) -> list[Source]:
        return [
            (self.table(spec.name), spec) for spec in (LABELED_TWEETS, SENTIMENT_TWEETS)
        ]

    def corpus(self, schema: str = CORPUS_SCHEMA) -> DataFrame:
        return merge_sources(self.sources(), schema)

    def labeled_texts(self, *columns: str) -> DataFrame:
        """Return labeled tweets with non-null text, regardless of class."""
        return spread(
            self.table("labeled_tweets")
            .filter("tweet IS NOT NULL")
            .select(*columns, "tweet")
        )

    def topic(self) -> FolderTopic:
        """Open the archived message log as a topic without copying it."""
        path = table_path(self.data_dir, "topic_messages")
        if not SharedPath(self.spark, path).exists():
            raise FileNotFoundError(path)
        return FolderTopic(path)

    def messages(self) -> DataFrame:
        return decode_messages(spread(self.table("topic_messages")))

    def stop_words(self) -> tuple[str, ...]:
        return stop_words_from_table(self.table("stop_words"))

    def models(self) -> list[Classifier]:
        """Load all saved models in ascending version order."""
        return models_from_tables(
            self.table("saved_models"),
            self.table("model_weights"),
            self.table("stop_words"),
        )

    def current_model(self) -> Classifier:
        """Load the saved model with the highest version."""
        latest_df = self.table("saved_models").orderBy(F.desc("model_version")).limit(1)
        models = models_from_tables(
            latest_df, self.table("model_weights"), self.table("stop_words")
        )
        if not models:
            raise LookupError(f"no model is saved in {self.data_dir}")
        return models[0]

    def scored_corpus(self, schema: str = CORPUS_SCHEMA) -> DataFrame:
        return self.current_model().score_examples(spread(self.corpus(schema)))

    def scored_messages(self) -> DataFrame:
        return self.current_model().score(self.messages(), "text")


class Workspace:
    """Per-query scratch directory for a job's files, tables and streaming checkpoint."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = create_scratch_dir(spark, "workspace")
        self._database = f"tonewatch_{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def database(self) -> str:
        create_database(self.spark, self._database, self.path("warehouse"))
        return self._database

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.database()}.{name}")

    def topic(self, name: str = "topic") -> FolderTopic:
        return FolderTopic(self.path(name))

    def run_options(
        self,
        interval: str | None = None,
        max_records: int | None = None,
        max_batches: int | None = None,
    ) -> RunOptions:
        return RunOptions(self.path("position"), interval, max_records, max_batches)

    def save_model(self, model: Classifier) -> str:
        """Save the model to a versioned directory and return its path."""
        path = self.path(f"model-{model.version}")
        save_model(self.spark, model, path)
        return path

    def registry(self, *models: Classifier) -> ModelRegistry:
        registry = ModelRegistry(self.spark, self.path("models"))
        for model in models:
            registry.publish(model)
        return registry

    def landing_folder(self, uploads: DataFrame, *layouts: Layout) -> str:
        """Unpack uploads with the given layouts (default: all) into the landing directory and return its path."""
        unpack_uploads(uploads, self.path("landing"), layouts or UPLOAD_LAYOUTS)
        return self.path("landing")

    def source_folders(self, inputs: Inputs) -> list[str]:
        """Export both raw sources as CSV directories with their original headers and return the paths."""
        return self._export(
            {
                layout.name: (inputs.table(layout.source.name), layout)
                for layout in (LABELED, SENTIMENT)
            }
        )

    def dataset_folders(self, **datasets: DataFrame) -> list[str]:
        """Export corpus datasets in the CSV layout shared by the jobs and return the directory paths."""
        return self._export({name: (df, DATASET) for name, df in datasets.items()})

    def _export(self, exports: dict[str, tuple[DataFrame, Layout]]) -> list[str]:
        writes = (
            partial(write_layout, spread(df), self.path(name), layout)
            for name, (df, layout) in exports.items()
        )
        run_in_parallel(self.spark, writes)
        return [self.path(name) for name in exports]
