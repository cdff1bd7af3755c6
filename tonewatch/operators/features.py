"""Extract hashed TF-IDF features from text. A term's *bucket* is its MurmurHash3 modulo the number of features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.text import terms

DEFAULT_NUM_FEATURES = 10_000


def with_term_counts(
    df: DataFrame,
    text_col: str,
    stop_words: Iterable[str],
    num_features: int = DEFAULT_NUM_FEATURES,
    output: str = "term_counts",
) -> DataFrame:
    """Add a sparse vector of term counts per hash bucket."""
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol=output, numFeatures=num_features
    )
    return hashing_tf.transform(
        df.withColumn("_terms", terms(text_col, stop_words))
    ).drop("_terms")


def with_bucket(
    df: DataFrame, num_features: int, output: str = "bucket_no"
) -> DataFrame:
    """Add the ``HashingTF`` bucket of the ``term`` column.

    Spark SQL's ``hash`` is not equivalent because it handles a term's trailing bytes differently.
    """
    return _with_term_vector(df, num_features, output).withColumn(
        output, sparse_indices(output)[0]
    )


def with_term_weight(
    df: DataFrame, weights: np.ndarray, output: str = "weight"
) -> DataFrame:
    """Add each ``term``'s weight, looked up by its hash bucket."""
    weighted_df = with_scaled(
        _with_term_vector(df, len(weights), "_hashed"), "_hashed", weights, output
    )
    return weighted_df.withColumn(output, sparse_values(output)[0]).drop("_hashed")


def _with_term_vector(df: DataFrame, num_features: int, output: str) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol=output, numFeatures=num_features
    )
    return hashing_tf.transform(df.withColumn("_terms", F.array("term"))).drop("_terms")


def with_scaled(
    df: DataFrame, vector_col: str, weights: np.ndarray, output: str
) -> DataFrame:
    """Add the element-wise product of ``vector_col`` and ``weights``. Zeroed entries remain as explicit zeros."""
    return ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol=vector_col, outputCol=output
    ).transform(df)


def sparse_indices(vector_col: str) -> Column:
    """Return a sparse vector's indices in ascending order."""
    return F.unwrap_udt(vector_col)["indices"]


def sparse_values(vector_col: str) -> Column:
    """Return a sparse vector's stored values, in the same order as ``sparse_indices``."""
    return F.unwrap_udt(vector_col)["values"]


def explode_buckets(**vector_cols: str) -> Column:
    """Explode sparse vectors with identical indices into one row per ``bucket_no``, with a value column per keyword."""
    buckets = sparse_indices(next(iter(vector_cols.values()))).alias("bucket_no")
    return F.inline(
        F.arrays_zip(
            buckets,
            *(
                sparse_values(column).alias(name)
                for name, column in vector_cols.items()
            ),
        )
    )


def bucket_table(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """Create a DataFrame with one row per ``bucket_no`` from arrays indexed by bucket."""
    table = pa.table(columns)
    return spark.createDataFrame(
        table.add_column(0, "bucket_no", [np.arange(table.num_rows, dtype="int32")])
    )


@dataclass(frozen=True, eq=False)
class DocumentFrequencies:
    """Document counts per class and overall document frequency per bucket."""

    kind_sizes: list[int]
    doc_freq: np.ndarray

    @property
    def n_docs(self) -> int:
        return sum(self.kind_sizes)

    @property
    def idf(self) -> np.ndarray:
        return np.log((self.n_docs + 1) / (self.doc_freq + 1))


def fit_idf(
    df: DataFrame,
    num_features: int = DEFAULT_NUM_FEATURES,
    class_index: Column | int = 0,
    num_classes: int = 1,
) -> DocumentFrequencies:
    """Compute the document frequency of each ``term_counts`` bucket.

    Documents are counted by ``class_index`` in the same pass, using one extra bucket per class.
    """
    bucket = F.explode(
        F.array_append(sparse_indices("term_counts"), class_index + num_features)
    ).alias("bucket_no")
    counts_table = df.select(bucket).groupBy("bucket_no").count().toArrow()
    counts = np.zeros(num_features + num_classes, dtype="int64")
    counts[counts_table["bucket_no"].to_numpy()] = counts_table["count"].to_numpy()
    return DocumentFrequencies(counts[num_features:].tolist(), counts[:num_features])
