"""Tests for saving, loading and versioning models."""

from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tonewatch.model.classifier import MulticlassClassifier
from tonewatch.model.mllib import fit_mllib, from_mllib
from tonewatch.model.store import (
    ModelRegistry,
    load_model,
    load_multiclass_model,
    save_model,
    save_next_version,
)
from tonewatch.plans.inputs import Inputs


def test_save_overwrites_existing_model_and_round_trips(spark, tmp_path, model):
    edge_case_model = replace(
        model,
        stop_words=("é", "it's"),
        idf=np.array([0.1 + 0.2, 5e-324]),
        coefficients=np.ones(2) / 3,
    )
    for saved_model in (model, edge_case_model):
        save_model(spark, saved_model, str(tmp_path))
        np.testing.assert_equal(
            asdict(load_model(spark, str(tmp_path))), asdict(saved_model)
        )


def test_multiclass_model_round_trips_and_cannot_load_as_binary(spark, tmp_path, model):
    saved_model = MulticlassClassifier(
        (0, 1, 2), {0: model, 2: replace(model, intercept=3.0)}
    )
    save_model(spark, saved_model, str(tmp_path))
    np.testing.assert_equal(
        asdict(load_multiclass_model(spark, str(tmp_path))), asdict(saved_model)
    )
    with pytest.raises(ValueError, match="multiclass"):
        load_model(spark, str(tmp_path))


def test_loaded_mllib_pipeline_matches_mllib_scores(spark, odd_dir, work):
    corpus_df = Inputs(spark, odd_dir).corpus()
    pipeline_model = fit_mllib(corpus_df, ["the", "It's"], num_features=500)
    pipeline_model.write().save(work.path("pipeline"))
    assert_same_rows(
        load_model(spark, work.path("pipeline"))
        .score(corpus_df, "tweet")
        .select("tweet", "margin"),
        pipeline_model.transform(corpus_df).select(
            "tweet", vector_to_array("rawPrediction")[1]
        ),
    )
    pipeline_model.stages[2].setBinary(True)
    with pytest.raises(ValueError, match="not supported"):
        from_mllib(pipeline_model)


def test_mllib_pipeline_scores_after_observation_in_same_session(spark, odd_dir):
    corpus_df = Inputs(spark, odd_dir).corpus()
    n_rows = corpus_df.observe(Observation(), F.count("*")).count()
    assert (
        len(
            fit_mllib(corpus_df, ["the"], num_features=500)
            .transform(corpus_df)
            .select("prediction")
            .collect()
        )
        == n_rows
    )


def test_save_in_either_format_invalidates_previous_model(spark, tmp_path, model):
    path = str(tmp_path)
    tweets_df = spark.sql("SELECT 'The NASTY one' AS tweet")
    for version, use_mllib in enumerate((False, True, True, False), start=1):
        stale_stage_paths = list(tmp_path.glob("stages/*LogisticRegression*"))
        save_next_version(
            spark, replace(model, intercept=float(version)), path, use_mllib
        )
        loaded_model = load_model(spark, path)
        assert (
            loaded_model.version,
            loaded_model.score(tweets_df, "tweet").first().margin,
        ) == (version, version + 2)
        if use_mllib:
            assert (
                PipelineModel.load(path).transform(tweets_df).first().rawPrediction[1]
                == version + 2
            )
        for stage_path in stale_stage_paths:
            with pytest.raises(Exception, match="MappingException"):
                LogisticRegressionModel.load(str(stage_path))
    with pytest.raises(KeyError):
        PipelineModel.load(path)


def test_save_next_version_increments_version_in_directory_and_registry(
    spark, work, model
):
    registry = work.registry(model)
    for path in (work.save_model(model), registry.path):
        save_next_version(spark, model, path)
        assert load_model(spark, path).version == 2
    assert registry.versions() == [1, 2]


def test_registry_ignores_partially_written_version(spark, tmp_path, model):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(model)
    (tmp_path / "version=2").mkdir()
    # Simulate an interrupted write with a truncated file.
    (tmp_path / "version=2" / "_draft-1").write_text('{"version": 2, "inter')
    assert registry.latest().version == 1
    assert registry.publish_next(model).version == registry.latest().version == 2


def test_published_version_is_immutable(work, model):
    registry = work.registry(model)
    with pytest.raises(FileExistsError):
        registry.publish(replace(model, intercept=9.0))
    assert registry.load(1).intercept == model.intercept


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model"):
        load_model(spark, str(tmp_path / "missing"))
