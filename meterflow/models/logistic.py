"""Logistic regression helpers shared by the leak and occupancy models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.values import clamp


def build_piecewise_linear_features(
    value: Column, knots: Sequence[float]
) -> list[Column]:
    """Encode `value` as piecewise linear features, clipped at the outer knots, plus a null indicator."""
    segments = [
        F.zeroifnull(clamp(value, low, high) - low)
        for low, high in zip(knots, knots[1:])
    ]
    return [*segments, value.isNull().cast("double")]


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit a logistic regression of the boolean `label_col` on `train_df`, and add its `probability` to `df`.

    If the training data does not contain both classes, no model is fitted and all rows get the smoothed base rate.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    vector = array_to_vector(F.array(*features)).alias("features")
    labelled = train_df.select(vector, F.col(label_col).cast("double").alias("label"))
    scored = (
        LogisticRegression(regParam=penalty, tol=1e-4)
        .fit(labelled)
        .transform(df.select("*", vector))
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
