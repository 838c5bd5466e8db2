"""Training data and scoring helpers for MLlib linear models, with features given as columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_training_data(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    prior_labels: Sequence[float],
) -> DataFrame:
    """Build a training DataFrame with ``features``, ``label`` and ``weight`` columns.

    Each value in ``prior_labels`` adds one pseudo-observation with all-zero features, so that a model
    can be fitted even when the input is empty.
    """
    observed_df = df.select(
        F.array(*features).cast("array<double>"),
        label.cast("double"),
        weight.cast("double"),
    )
    prior_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * len(features)), F.explode(F.lit(list(prior_labels))), F.lit(1.0)
    )
    train_df = observed_df.union(prior_df).toDF("features", "label", "weight")
    return train_df.withColumn("features", array_to_vector("features"))


def margin(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the model's linear predictor as a column expression, to score rows without building vectors."""
    terms = (
        float(coef) * feature
        for coef, feature in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
