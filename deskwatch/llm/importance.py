"""Select the documents that best match a target distribution, using importance resampling.

The corpus and target are modelled as bags of hashed n-grams. Documents whose n-grams are more
likely in the target get higher weights, and taking the top scores after adding Gumbel noise samples
without replacement. See Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023).

Gains, weights and scores are natural logarithms stored as integer thousandths, so that sums are
exact and results do not depend on partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.documents import (
    join_document_columns,
    document_key,
    unique_column_name,
)
from deskwatch.llm.hashed_ngrams import iter_hashed_ngrams
from deskwatch.llm.prefix_sums import with_prefix_sums
from deskwatch.scratch import materialize

# Each task holds one value per bucket in memory.
MAX_BUCKETS = 1 << 20
_FIXED_POINT_SCALE = 1000
_METRIC_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class NgramFeatureConfig:
    """Feature hashing settings: n-grams of up to ``longest`` words are bucketed by their CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"need runs of one word or more, and 1 to {MAX_BUCKETS} buckets"
            )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) of the target relative to the corpus."""

    features: NgramFeatureConfig
    gains: np.ndarray


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings to sample ``percent`` of the documents with at least ``min_words``, rounded down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("a draw takes 0 to 100 percent")


def count_features(
    docs: DataFrame, feature_config: NgramFeatureConfig = NgramFeatureConfig()
) -> np.ndarray:
    """Count the features in each bucket across all texts. Only per-task totals are shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(feature_config.buckets, np.int64)
        for batch in batches:
            for ngrams in iter_hashed_ngrams(batch["text"], feature_config.longest):
                buckets = (ngrams.checksums % feature_config.buckets).take(ngrams.kinds)
                totals += np.bincount(buckets, minlength=feature_config.buckets)
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            [nonempty_buckets, totals[nonempty_buckets]], ["bucket", "features"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, features long"
    )
    nonempty_buckets, totals = (
        partial_counts.groupBy("bucket").sum("features").toArrow().columns
    )
    counts = np.zeros(feature_config.buckets, np.int64)
    counts[nonempty_buckets.to_numpy()] = totals.to_numpy()
    return counts


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    feature_config: NgramFeatureConfig = NgramFeatureConfig(),
) -> ImportanceModel:
    """Fit an importance model on all texts of ``docs`` and ``target``, with add-one smoothing.

    An empty table on either side therefore gives a uniform distribution over the buckets.
    """
    corpus_counts, target_counts = (
        count_features(df, feature_config) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        feature_config,
        np.array([math.floor(_FIXED_POINT_SCALE * math.log(r)) for r in ratios]),
    )


def compute_importance_weights(
    texts: pa.Array, model: ImportanceModel
) -> pa.StructArray:
    """Return ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down) for each text."""
    word_counts, feature_counts, total_gains = np.zeros((3, len(texts)), np.int64)
    for ngrams in iter_hashed_ngrams(texts, model.features.longest):
        ngram_gains = pc.take(model.gains, ngrams.checksums % model.features.buckets)
        runs = pc.run_end_encode(ngrams.texts)
        text_indices = runs.values.to_numpy()
        run_ends = runs.run_ends.to_numpy()
        counts = np.diff(run_ends, prepend=0)
        total_gains[text_indices] += np.add.reduceat(
            pc.take(ngram_gains, ngrams.kinds).to_numpy(), run_ends - counts
        )
        feature_counts[text_indices] += counts
        if ngrams.words == 1:
            word_counts[text_indices] += counts
    return pa.StructArray.from_arrays(
        [word_counts, feature_counts, total_gains // feature_counts.clip(1)],
        _METRIC_COLUMNS,
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _rank_distinct_documents(
    docs: DataFrame, model: ImportanceModel, config: ResamplingConfig
) -> tuple[DataFrame, int]:
    """Return one ranked row per distinct document, and the sample size in rows.

    ``entrants`` counts the document's eligible rows, and ``ahead`` those of all higher-ranked ones.
    """

    def compute_weights(texts: pa.Array) -> pa.Array:
        return compute_importance_weights(texts, model)

    metrics = F.arrow_udf(
        compute_weights, ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    )("text")
    score = F.col("weight") + _gumbel_noise(F.col("key.doc_id"), config.seed)
    scored = materialize(
        docs.select(document_key().alias("key"), metrics.alias("weighed"))
        .select("key", "weighed.*")
        .groupBy("key", *_METRIC_COLUMNS)
        .agg(F.count_if(F.col("n_words") >= config.min_words).alias("entrants"))
        .withColumns({"doc_id": F.col("key.doc_id"), "minus_score": -score})
    )
    eligible_count = scored.agg(F.sum("entrants")).first()[0] or 0
    ranked = with_prefix_sums(
        scored, ["minus_score", "doc_id", "key"], {"ahead": F.col("entrants")}
    )
    return ranked, eligible_count * config.percent // 100


def _sample_rank(ranking: Column, duplicate_index: Column, sample_size: int) -> Column:
    rank = ranking["ahead"] + duplicate_index + 1
    return F.when((ranking["entrants"] > 0) & (rank <= sample_size), rank)


def rank_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` to every row.

    The score is the weight plus noise derived from the seed and ``doc_id``. Sampled rows are ranked
    from 1 by descending score, with ties going to the smaller id. Other rows have a null rank.

    Texts that are null or have no words have no features and a weight of 0. Texts of any length are
    processed in full, in chunks. A null id gets the same noise as an empty id, and wins ties. Rows
    with the same id and text count as separate documents and get consecutive ranks. Existing columns
    with the names above are replaced and others are kept. Empty input gives an empty result.
    """
    rankings, sample_size = _rank_distinct_documents(docs, model, config)

    def build_columns(ranking: Column, duplicate_index: Column) -> dict[str, Column]:
        rank_columns = {
            "score": -ranking["minus_score"],
            "rank": _sample_rank(ranking, duplicate_index, sample_size),
        }
        return {name: ranking[name] for name in _METRIC_COLUMNS} | rank_columns

    return join_document_columns(docs, document_key(), rankings, build_columns)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return, unchanged, the rows that get a non-null rank from ``rank_by_importance``."""
    rankings, sample_size = _rank_distinct_documents(docs, model, config)
    top_ranked = rankings.filter(F.col("ahead") < sample_size)
    rank_col = unique_column_name(docs, "_rank")
    ranked = join_document_columns(
        docs,
        document_key(),
        top_ranked,
        lambda *args: {rank_col: _sample_rank(*args, sample_size)},
    )
    return ranked.filter(F.col(rank_col).isNotNull()).drop(rank_col)
