"""Toxicity scoring with a convolutional network, and per-language threshold calibration."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.llm.documents import KEY_ROW_BYTES
from deskwatch.llm.sampling import (
    SampleLimits,
    deduplicate_labels,
    sample_labelled_documents,
)
from deskwatch.llm.text_cnn import TextCnn, train_text_cnn
from deskwatch.llm.words import iter_text_chunks
from deskwatch.operators.skew import broadcast_if_small
from deskwatch.scratch import materialize

DEFAULT_SAMPLE = SampleLimits(rows=8000, text_bytes=24 << 20)
_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE,
    seed: int = 0,
) -> TextCnn:
    """Train on ``labels.toxic`` (0 or 1, keyed by ``doc_id``) using a bounded sample of full texts.

    Null labels are ignored. With no labelled documents, the model scores every text 0.5.
    """
    sample_df = sample_labelled_documents(
        docs, deduplicate_labels(labels, "toxic"), limits
    ).fillna({"text": ""})
    rows = sorted(sample_df.select("position", "label", "weight", "text").collect())
    return train_text_cnn(
        [row.text for row in rows],
        np.array([row.label > 0 for row in rows], np.int64),
        np.array([row.weight for row in rows]),
        seed,
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add ``score``, the probability that each row's full text is toxic, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null texts and texts
    without words are scored as empty. Very long texts are processed in overlapping chunks, which
    bounds memory use without affecting the score. An existing ``score`` column is replaced, and
    empty input produces empty output.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        probabilities = np.concatenate(
            [model.predict(chunk) for chunk in iter_text_chunks(texts)]
        )
        return pa.array(probabilities.round(9))

    return docs.withColumn("score", score(F.col("text").cast("binary")))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float, min_toxic: int = 20
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximizes F1 on all labelled, scored rows.

    Thresholds are evaluated in steps of 0.01, and ties go to the one closest to ``default``. Null
    languages and languages with fewer than ``min_toxic`` toxic documents are omitted.
    """
    is_toxic, step = F.col("label") > 0, F.col("step")
    histogram = (
        scored.select(
            "doc_id", "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
        )
        .dropna()
        .join(deduplicate_labels(labels, "toxic"), "doc_id")
        .groupBy("lang", "step")
        .agg(F.count("*").alias("rows"), F.count_if(is_toxic).alias("toxic"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(step.desc())
    total_toxic = F.sum("toxic").over(lang_window)
    f1 = (
        2
        * F.sum("toxic").over(desc_window)
        / (F.sum("rows").over(desc_window) + total_toxic)
    )
    # All thresholds above the next lower score bucket and up to this one flag the same rows.
    lower_bound = (F.lead(step, 1, -1).over(desc_window) + 1) / _THRESHOLD_STEPS
    threshold = F.greatest(
        lower_bound, F.least(F.lit(default), step / _THRESHOLD_STEPS)
    )
    sort_key = F.struct(f1, -F.abs(threshold - default), threshold.alias("threshold"))
    return (
        histogram.select(
            "lang", sort_key.alias("merit"), total_toxic.alias("all_toxic")
        )
        .filter(F.col("all_toxic") >= min_toxic)
        .groupBy("lang")
        .agg(F.max("merit")["threshold"].alias("threshold"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame, default: float) -> DataFrame:
    """Add or replace ``threshold`` (per language, falling back to ``default``) and ``flagged``."""
    lookup = materialize(
        thresholds.groupBy("lang").agg(F.min("threshold").alias("threshold"))
    )
    lookup = broadcast_if_small(lookup, F.octet_length("lang") + KEY_ROW_BYTES)
    docs = scored.drop("threshold")
    threshold = F.coalesce("threshold", F.lit(default)).alias("threshold")
    joined = docs.join(lookup, docs["lang"] == lookup["lang"], "left").select(
        docs["*"], threshold
    )
    return joined.withColumn("flagged", F.col("score") >= F.col("threshold"))
