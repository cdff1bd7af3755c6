"""The classifier as a plain MLlib pipeline, which any Spark application can load without this library."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, StopWordsRemover, Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession

from tonewatch.functions.clock import EPOCH
from tonewatch.model.classifier import Classifier
from tonewatch.model.training import fit_regression
from tonewatch.operators.features import DEFAULT_NUM_FEATURES
from tonewatch.session import materialize

FITTED_STAGES = (
    Tokenizer,
    StopWordsRemover,
    HashingTF,
    IDFModel,
    LogisticRegressionModel,
)


def fit_mllib(
    corpus: DataFrame,
    stop_words: Iterable[str],
    num_features: int = DEFAULT_NUM_FEATURES,
) -> PipelineModel:
    """Fit the ``FITTED_STAGES`` on the corpus, hashing texts once instead of three times as ``Pipeline.fit`` would."""
    preprocessing = _preprocessing_stages(stop_words, num_features)
    hashed = materialize(
        PipelineModel(preprocessing)
        .transform(corpus)
        .select("sentiment", "term_counts")
    )
    idf = IDF(inputCol="term_counts", outputCol="features").fit(hashed)
    regression = LogisticRegression(labelCol="sentiment", family="binomial")
    fitted = fit_regression(
        regression, idf.transform(hashed), idf.numDocs + sum(idf.docFreq)
    )
    # Scoring sends the model to the tasks. Its training summary references the session, which cannot be serialised
    # once it has observed a query. PySpark has no API to drop the summary, so clear it on the JVM object.
    fitted._java_obj.setSummary(JavaWrapper._new_java_obj("scala.Option.empty"))
    return PipelineModel([*preprocessing, idf, fitted])


def to_mllib(spark: SparkSession, model: Classifier) -> PipelineModel:
    """Convert a classifier to an equivalent pipeline of ``FITTED_STAGES`` that scores the ``tweet`` column.

    PySpark has no API to build fitted stages from existing weights, so their JVM constructors are called directly.
    """
    new_java_obj = JavaWrapper._new_java_obj
    uid = uuid.uuid4().hex[:12]
    gateway = spark.sparkContext._gateway
    idf_vector = new_java_obj(
        "org.apache.spark.mllib.linalg.Vectors.fromML", Vectors.dense(model.idf)
    )
    placeholder_doc_freq = gateway.new_array(gateway.jvm.long, model.num_features)
    java_idf = gateway.jvm.org.apache.spark.mllib.feature.IDFModel(
        idf_vector, placeholder_doc_freq, 0
    )
    idf = IDFModel(
        new_java_obj("org.apache.spark.ml.feature.IDFModel", f"IDF_{uid}", java_idf)
    )
    regression = LogisticRegressionModel(
        new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            f"LogisticRegression_{uid}",
            Vectors.dense(model.coefficients),
            float(model.intercept),
        )
    )
    idf.setInputCol("term_counts").setOutputCol("features")
    return PipelineModel(
        [*_preprocessing_stages(model.stop_words, model.num_features), idf, regression]
    )


def from_mllib(pipeline_model: PipelineModel) -> Classifier:
    """Convert a fitted MLlib pipeline of ``FITTED_STAGES`` to an equivalent classifier."""
    if tuple(map(type, pipeline_model.stages)) != FITTED_STAGES:
        raise ValueError(
            f"expected the stages {', '.join(stage.__name__ for stage in FITTED_STAGES)}"
        )
    _, remover, hasher, idf, regression = pipeline_model.stages
    if (
        remover.getCaseSensitive()
        or hasher.getBinary()
        or regression.getThreshold() != 0.5
    ):
        raise ValueError(
            "case-sensitive stop words, binary counts and thresholds other than 0.5 are not supported"
        )
    coefficients = regression.coefficients.toArray()
    return Classifier(
        remover.getStopWords(),
        idf.idf.toArray(),
        coefficients,
        regression.intercept,
        saved_at=EPOCH,
    )


def _preprocessing_stages(
    stop_words: Iterable[str], num_features: int
) -> list[Transformer]:
    return [
        Tokenizer(inputCol="tweet", outputCol="tokens"),
        StopWordsRemover(
            inputCol="tokens",
            outputCol="terms",
            stopWords=list(stop_words),
            locale="en",
        ),
        HashingTF(inputCol="terms", outputCol="term_counts", numFeatures=num_features),
    ]
