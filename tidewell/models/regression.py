"""Fit MLlib linear models and apply them as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit

from tidewell.session import materialize_with_metrics

# Light regularization keeps the fit well-defined when features are constant or collinear, as with very few wells.
_REG_PARAM = 1e-4


def fit_linear(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression and return its prediction column. Predict 0 if the training set is empty."""
    training_df, label_stats = _build_training_set(examples, features, label)
    if label_stats["least"] == label_stats["greatest"]:
        return lit(label_stats["least"] or 0.0)
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(training_df)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its probability column, or the smoothed base rate if a class is missing."""
    training_df, label_stats = _build_training_set(examples, features, label)
    if label_stats["least"] == label_stats["greatest"]:
        return lit(
            (label_stats["count"] * (label_stats["least"] or 0.0) + 1)
            / (label_stats["count"] + 2)
        )
    # Iteratively reweighted least squares needs only a few passes over the data, whereas gradient methods need dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, tol=1e-3
    ).fit(training_df)
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def _build_training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, dict]:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    training_df = examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    return materialize_with_metrics(
        training_df, count=count("*"), least=F.min("label"), greatest=F.max("label")
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (
            feature.cast("double") * float(weight)
            for feature, weight in zip(features, weights)
        ),
        lit(intercept),
    )
