"""Fit Spark ML models to DataFrames and add their predictions as a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from starwright.session import materialize

_NUM_HASHED_FEATURES = 2**12


def add_probability(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add the probability of a boolean label, predicted by logistic regression fit on `train_df`.

    String and boolean features are categorical. They are hashed, so the model size is fixed
    regardless of cardinality. Each weight has a standard normal prior (L2 regularization), which
    keeps rare values from dominating a score. Unless the training data contains both classes, all
    rows get the smoothed base rate.
    """
    train_df = materialize(
        train_df.select(*feature_cols, col(label_col).cast("double")), "examples"
    )
    row_count, positive_count = train_df.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if positive_count in (0, row_count):
        return df.withColumn(output_col, lit((positive_count + 1) / (row_count + 2)))
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(
        labelCol=label_col,
        regParam=1 / row_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    predictions = estimator.fit(hasher.transform(train_df)).transform(
        hasher.transform(df)
    )
    return predictions.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def add_linear_prediction(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add a least-squares prediction of the label from non-null numeric or boolean features."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    estimator = LinearRegression(labelCol=label_col, solver="normal", regParam=1e-4)
    predictions = estimator.fit(assembler.transform(train_df)).transform(
        assembler.transform(df)
    )
    return predictions.select(*df.columns, col("prediction").alias(output_col))


def assign_kmeans_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int,
    output_col: str,
    seed: int = 42,
) -> DataFrame:
    """Add each row's 0-based k-means cluster id. Features must be numeric and non-null.

    Duplicate feature vectors are fit as one weighted point, so they add no cost per iteration.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    weighted_points = materialize(df.groupBy(*feature_cols).count(), "points")
    if weighted_points.isEmpty():
        return df.withColumn(output_col, lit(0))
    estimator = KMeans(
        k=num_clusters, seed=seed, weightCol="count", maxIter=100, tol=1e-3
    )
    predictions = estimator.fit(assembler.transform(weighted_points)).transform(
        assembler.transform(df)
    )
    return predictions.select(*df.columns, col("prediction").alias(output_col))
