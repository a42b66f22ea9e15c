"""Shared trade features and preprocessing helpers for Spark ML."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_STDDEV = 1e-9


def log_hold() -> Column:
    """Return ``ln(1 + seconds held)``, or null if the stored hold time is null or negative."""
    return F.when(F.col("ticket_time") >= 0, F.log1p("ticket_time"))


def log_lots() -> Column:
    """Return ``ln(standard lots)``, or null if the size is not positive."""
    return F.log("std_lots")


def signed_log(amount: Column | str) -> Column:
    """Return ``sign(amount) * ln(1 + |amount|)`` to compress heavy-tailed monetary values."""
    return F.signum(amount) * F.log1p(F.abs(amount))


def fit_standardizers(df: DataFrame, feature_cols: Sequence[str]) -> dict[str, Column]:
    """Return expressions that scale each feature to zero mean and unit variance, fitted on ``df``.

    Nulls are imputed with the mean. Constant and all-null features are dropped.
    """
    moments = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    return {
        name: F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
        for name, (mean, stddev) in zip(feature_cols, moments)
        if stddev is not None and stddev > _MIN_STDDEV
    }


def assemble_features(
    df: DataFrame, scaled: dict[str, Column], *passthrough_cols: Column | str
) -> DataFrame:
    """Select ``passthrough_cols`` and assemble the scaled values into a ``features`` vector."""
    scaled_df = df.select(
        *passthrough_cols, *(expr.alias(f"_{name}") for name, expr in scaled.items())
    )
    input_cols = [f"_{name}" for name in scaled]
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(scaled_df)
        .drop(*input_cols)
    )
