"""Logistic regression for named feature columns, with the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.models.features import assemble_features, fit_standardizers
from deskwatch.scratch import cached

# Round scores to hide floating-point noise, since summation order depends on when tasks finish.
_SCORE_STEPS = 1e8


def fit_logistic_regression(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str], reg_param: float
) -> Column:
    """Fit on ``train_df`` and return an expression for the probability that the label is true.

    Newton's method makes only a few passes over ``train_df``, which should be materialized.
    Falls back to the smoothed positive rate if no feature is usable or either class is missing.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    scaled = fit_standardizers(train_df, feature_cols)
    if not scaled or positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-3
    )
    with cached(
        assemble_features(
            train_df, scaled, F.col(label_col).cast("double").alias("label")
        )
    ) as assembled:
        model = estimator.fit(assembled)
    terms = (
        feature * float(coef)
        for feature, coef in zip(scaled.values(), model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return F.rint(_SCORE_STEPS / (1 + F.exp(-log_odds))) / _SCORE_STEPS


def holdout_split(label_col: str, before_cutoff: Column) -> Column:
    """Mark rows ``train`` before the cutoff, otherwise ``test``; null labels get ``unlabelled``."""
    return (
        F.when(F.isnull(label_col), "unlabelled")
        .when(before_cutoff, "train")
        .otherwise("test")
    )
