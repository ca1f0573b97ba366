"""Regression models fitted with MLlib and returned as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

# A small L2 penalty keeps the fit solvable when features are collinear.
RIDGE_PENALTY = 1e-4
# Floating-point sums over partitions vary slightly between runs, so coefficients are rounded for reproducibility.
COEFFICIENT_DIGITS = 8


def logistic(score: Column) -> Column:
    return 1 / (1 + exp(-score))


def fit_linear_predictor(
    training_df: DataFrame,
    prior_df: DataFrame,
    feature_cols: Sequence[str],
    **glm_params
) -> Column:
    """Fit a GLM of `label`, weighted by `weight` and configured by `glm_params`, and return its linear predictor.

    `prior_df` holds a few pseudo-observations that act as a prior. Real observations quickly outweigh them, and they
    keep the fit well defined for any number of training rows, including zero.
    """
    columns = [*feature_cols, "label", "weight"]
    training_df = training_df.select(columns).union(
        prior_df.select(columns).coalesce(1)
    )
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training_df)
    model = GeneralizedLinearRegression(
        regParam=RIDGE_PENALTY, weightCol="weight", **glm_params
    ).fit(assembled_df)
    terms = (
        col(name) * round(float(coefficient), COEFFICIENT_DIGITS)
        for name, coefficient in zip(feature_cols, model.coefficients, strict=True)
    )
    return sum(terms, lit(round(model.intercept, COEFFICIENT_DIGITS)))
