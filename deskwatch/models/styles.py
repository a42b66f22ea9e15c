"""K-means clustering of trading styles, used as a guide for assigning accounts to groups."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import row_fraction
from deskwatch.models.features import (
    assemble_features,
    log_hold,
    log_lots,
    fit_standardizers,
)
from deskwatch.scratch import materialize
from deskwatch.settings import ScalpingRules

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def build_style_features(
    trades: DataFrame, is_robot: Column, min_trades: int
) -> DataFrame:
    """Compute five features per login with at least ``min_trades`` of valid size and hold time."""
    hold_seconds = F.col("ticket_time")
    return (
        trades.filter(
            F.col("login").isNotNull() & (hold_seconds >= 0) & (F.col("std_lots") > 0)
        )
        .groupBy("login")
        .agg(
            F.count("*").alias("trades"),
            row_fraction(hold_seconds < ScalpingRules.short_seconds).alias(
                "short_share"
            ),
            row_fraction(F.col("profit_usd") > 0).alias("win_rate"),
            row_fraction(is_robot).alias("robot_share"),
            F.avg(log_hold()).alias("log_hold"),
            F.avg(log_lots()).alias("log_lots"),
        )
        .filter(F.col("trades") >= min_trades)
        .drop("trades")
    )


def cluster_styles(features: DataFrame, k: int) -> DataFrame:
    """Add a zero-based ``cluster`` ID using Euclidean k-means on the standardized features."""
    features = materialize(features)
    scaled = fit_standardizers(features, features.drop("login").columns)
    if not scaled:
        return features.withColumn("cluster", F.lit(0))
    assembled = assemble_features(features, scaled, "*")
    models = (
        KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(assembled) for seed in _SEEDS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembled).select(
        *features.columns, F.col("prediction").alias("cluster")
    )
