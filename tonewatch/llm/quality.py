"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularized-leader (FTRL)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.dataflow import working_tables
from tonewatch.llm.kernels.arrays import lists_to_matrix
from tonewatch.llm.kernels.ftrl import Ftrl
from tonewatch.operators.ranking import first_rows

MAX_EXAMPLES = 20_000
NUM_LEARNERS = 8


@dataclass(frozen=True)
class QualityModel:
    """Classifier with one weight per hash bucket plus a bias, trained on ``n_examples`` documents."""

    learner: Ftrl
    weights: np.ndarray
    n_examples: int

    def score(
        self, documents: DataFrame, threshold: float = 0.7, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Scoring depends only on the full text and needs no shuffle. Null, empty and blank texts are scored on the
        bias alone. All rows are preserved, and existing columns with these names are overwritten.
        """
        learner = self.learner
        weights_broadcast = documents.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(learner.probabilities(weights_broadcast.value, texts))

        # Mark the UDF as nondeterministic so Spark does not evaluate it twice when filtering on its result.
        scored = documents.withColumn(
            "score",
            predict_probability.asNondeterministic()(F.col(text_column).cast("string")),
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    n_passes: int = 4,
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on the ``text`` of up to ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    Uses iterative parameter mixing: in each pass, every learner starts from the shared state and runs online
    updates on its shard of the examples, then the states are averaged. The number of learners is fixed, so the
    model does not depend on cluster size.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids use their mean label and lexicographically
    smallest text. With no training examples, every score is 0.5.
    """
    with working_tables(documents.sparkSession) as store:
        examples = store(
            _sample_examples(documents, labels, label_column, max_examples)
        )
        n_examples = examples.count()
        state = learner.empty_state()
        for _ in range(n_passes if n_examples else 0):
            state = _run_parameter_mixing_pass(examples, learner, state)
    return QualityModel(learner, learner.weights(state), n_examples)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.filter(F.col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_column).alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_labels = F.broadcast(first_rows(matched_labels, ["draw"], max_examples))
    labelled_texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    return labelled_texts.groupBy("draw", "label").agg(F.min("text").alias("text"))


def _run_parameter_mixing_pass(
    examples: DataFrame, learner: Ftrl, state: np.ndarray
) -> np.ndarray:
    state_broadcast = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        updated_state = learner.learn(
            state_broadcast.value,
            shard["text"].combine_chunks(),
            shard["label"].to_numpy(),
        )
        return pa.table({"state": [updated_state.ravel().astype(np.float32)]})

    shards = examples.withColumn(
        "learner", F.pmod("draw", F.lit(NUM_LEARNERS))
    ).groupBy("learner")
    states = shards.applyInArrow(train_shard, "state array<float>").toArrow()
    state_broadcast.destroy()
    return (
        lists_to_matrix(states["state"])
        .mean(axis=0, dtype=np.float64)
        .reshape(state.shape)
    )
