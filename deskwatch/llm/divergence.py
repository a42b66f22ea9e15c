"""Measure how much closer an importance sample is to the target than its source corpus is.

Xie et al. (2023) call this the KL reduction, and find that it predicts how well a model trained
on the sample performs on the target.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from deskwatch.llm.importance import NgramFeatureConfig, count_features


@dataclass(frozen=True)
class Divergences:
    """Kullback-Leibler divergences, in nats, of the target's features from the corpus and sample."""

    corpus: float
    drawn: float

    @property
    def reduction(self) -> float:
        """The KL reduction. Positive if the sample is closer to the target than the corpus is."""
        return self.corpus - self.drawn


def _feature_distribution(
    docs: DataFrame, feature_config: NgramFeatureConfig
) -> np.ndarray:
    counts = count_features(docs, feature_config) + 1
    return counts / counts.sum()


def compute_kl_divergences(
    docs: DataFrame,
    sample: DataFrame,
    target: DataFrame,
    feature_config: NgramFeatureConfig = NgramFeatureConfig(),
) -> Divergences:
    """Compute the KL divergence of the target from a corpus and from its sample, over all texts.

    Uses add-one smoothing, as in model fitting, so an empty table gives a uniform distribution.
    Texts that are null or have no words contribute nothing, duplicate rows are each counted, and
    other columns are ignored.
    """
    target_probs = _feature_distribution(target, feature_config)
    ratios = (
        target_probs / _feature_distribution(df, feature_config)
        for df in (docs, sample)
    )
    return Divergences(*(float(target_probs @ np.log(ratio)) for ratio in ratios))
