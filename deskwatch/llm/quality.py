"""Text quality classifier: a small rule ensemble over text statistics, evaluated in the JVM."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.documents import unique_column_name
from deskwatch.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from deskwatch.llm.sampling import (
    SampleLimits,
    deduplicate_labels,
    sample_labelled_documents,
)

QUALITY_FEATURES = (
    "words",
    "chars_per_word",
    "words_per_line",
    "distinct_word_share",
    "vocabulary_growth",
    "distinct_line_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "symbols_per_word",
    "stops_per_word",
    "exclamations_per_word",
)
DEFAULT_SAMPLE = SampleLimits(rows=10_000, text_bytes=256 << 20)
_BLUR = 0.1


def _text_components() -> Column:
    """Extract the inputs to the quality features. No other step scans the full text.

    ``marks`` is the text with spaces and lowercase or uncased letters removed.
    """
    text = F.coalesce("text", F.lit(""))
    return F.struct(
        F.length(text).alias("chars"),
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.regexp_replace(text, r"[a-z \p{Ll}\p{Lo}]+", "").alias("marks"),
    )


def _quality_features(components: Column) -> Column:
    num_chars = components["chars"]
    num_words = F.size(components["words"])
    num_lines = F.size(components["lines"])
    num_distinct_words = F.size(F.array_distinct(components["words"]))

    def count_marks_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace(components["marks"], f"[{char_class}]+", ""))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    num_symbols = count_marks_excluding(r"""\p{L}\p{M}\p{N}\s.,;:!?'"()\-""")
    features = {
        "words": num_words.cast("double"),
        "chars_per_word": safe_divide(num_chars, num_words),
        "words_per_line": safe_divide(num_words, num_lines),
        "distinct_word_share": safe_divide(num_distinct_words, num_words),
        "vocabulary_growth": safe_divide(
            F.log1p(num_distinct_words), F.log1p(num_words)
        ),
        "distinct_line_share": safe_divide(
            F.size(F.array_distinct(components["lines"])), num_lines
        ),
        "upper_share": safe_divide(count_marks_excluding(r"^\p{Lu}"), num_chars),
        "digit_share": safe_divide(count_marks_excluding(r"^\p{N}"), num_chars),
        "symbol_share": safe_divide(num_symbols, num_chars),
        "symbols_per_word": safe_divide(num_symbols, num_words),
        "stops_per_word": safe_divide(count_marks_excluding("^.?"), num_words),
        "exclamations_per_word": safe_divide(count_marks_excluding("^!"), num_words),
    }
    return F.struct(*(features[name].alias(name) for name in QUALITY_FEATURES))


def _with_quality_features(docs: DataFrame, output_col: str) -> DataFrame:
    # Exploding a one-element array stops the optimizer from inlining a feature into every rule.
    features = F.explode(F.array(_quality_features(F.col(output_col))))
    return docs.withColumn(output_col, _text_components()).withColumn(
        output_col, features
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = DEFAULT_SAMPLE,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules to ``labels.quality`` (0 or 1, keyed by ``doc_id``) on a bounded document sample.

    Use ``model.rules(QUALITY_FEATURES)`` to inspect the learned rules. Null labels are ignored. If
    there are no labelled documents, the model scores every text 0.5.
    """
    sample_df = sample_labelled_documents(
        docs, deduplicate_labels(labels, "quality"), sample_limits
    )
    train_df = _with_quality_features(sample_df, "stats").select(
        "position", "label", "weight", "stats.*"
    )
    train_data = np.array(sorted(train_df.collect()), dtype=float).reshape(
        -1, len(train_df.columns)
    )
    # Add about 10% multiplicative noise to discourage rules that overfit the sample.
    noisy_features = train_data[:, 3:] * np.random.default_rng(seed).lognormal(
        0, _BLUR, train_data[:, 3:].shape
    )
    return fit_rule_ensemble(
        noisy_features, train_data[:, 1], train_data[:, 2], penalty, seed
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each row's full text is high quality, without a shuffle.

    Scores depend only on the text, so duplicate rows get the same score. Null text is treated as
    empty, with all features 0. An existing ``output_col`` is overwritten, and empty input returns
    no rows.
    """
    features_col = unique_column_name(docs, "_stats")
    score = model.probability([f"{features_col}.{name}" for name in QUALITY_FEATURES])
    return (
        _with_quality_features(docs, features_col)
        .withColumn(output_col, score)
        .drop(features_col)
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
