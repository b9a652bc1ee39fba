"""Shared feature engineering and training helpers. Examples have ``is_training``, ``label`` and ``features``."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import join_lookup
from milepost.schema import DAY, MAX_SPEED

# L2 regularisation strength, expressed as an equivalent number of training examples.
RIDGE_EXAMPLES = 20


def feature_array(*features: Column) -> Column:
    """Assemble features into an array of doubles, replacing nulls with 0."""
    return F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))


def with_feature_vectors(examples: DataFrame) -> DataFrame:
    """Convert the ``features`` column from arrays to MLlib vectors."""
    return examples.withColumn("features", array_to_vector(F.col("features")))


def linear_score(weights: Sequence[float], intercept: float) -> Column:
    """Build a linear scoring expression over ``features``, which avoids shipping a model to the executors."""
    terms = (
        f"features[{index}] * {float(weight)!r}D"
        for index, weight in enumerate(weights)
    )
    return F.expr(" + ".join(terms)) + float(intercept)


def clip_speed(spd: Column | str) -> Column:
    """Clip a speed to the valid range so that one faulty sensor cannot dominate a feature."""
    return F.least(F.greatest(spd, F.lit(0)), F.lit(MAX_SPEED))


def time_of_day_features(time_s: Column | str, n_harmonics: int = 4) -> list[Column]:
    """Encode time of day as Fourier features so that a linear model can capture rush hours."""
    angle = F.pmod(time_s, DAY) * (2 * math.pi / DAY)
    return [
        trig_fn(angle * harmonic)
        for harmonic in range(1, n_harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    ]


def with_target_encoding(
    examples: DataFrame, *, salt_by: str, **keys_by_name: Sequence[str]
) -> DataFrame:
    """Add a leave-one-out target encoding per keyword: the mean label of other training examples with the same keys.

    An example's own label is excluded to prevent target leakage. The mean is smoothed toward 0 by adding one
    pseudo-observation with label 0.
    """
    train_df = examples.filter("is_training")
    own_weight = F.col("is_training").cast("int")
    leave_one_out_mean = (F.col("label_sum") - own_weight * F.col("label")) / (
        F.col("n_labels") - own_weight + 1
    )
    for name, keys in keys_by_name.items():
        totals = train_df.groupBy(*keys).agg(
            F.sum("label").alias("label_sum"), F.count("*").alias("n_labels")
        )
        joined = join_lookup(examples, totals, keys, "left", salt_by=salt_by)
        examples = joined.select(*examples.columns, leave_one_out_mean.alias(name))
    return examples


def fit_predict_ridge(examples: DataFrame) -> DataFrame:
    """Fit a ridge regression on the training examples, and return the held-out examples with a ``prediction``."""
    train_df = examples.filter("is_training")
    test_df = examples.filter("NOT is_training")
    n_examples, mean, stddev = train_df.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not stddev:
        return test_df.withColumn("prediction", F.lit(mean or 0.0))
    # MLlib divides the penalty by the label standard deviation. The normal equation solver needs only one pass.
    model = LinearRegression(
        solver="normal", regParam=stddev * RIDGE_EXAMPLES / n_examples
    ).fit(with_feature_vectors(train_df))
    return test_df.withColumn(
        "prediction", linear_score(model.coefficients.toArray(), model.intercept)
    )
