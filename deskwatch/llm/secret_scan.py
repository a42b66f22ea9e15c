"""Credential scanning using only built-in DataFrame functions.

A high-recall regex finds candidates. A random forest, compiled into a single expression, then
filters out false positives such as digests, identifiers, placeholders and long words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.llm.documents import document_key
from deskwatch.llm.secret_features import (
    CREDENTIAL_KEYWORD_PATTERN,
    build_candidate_features,
)
from deskwatch.llm.trees import Tree, TreeParams, fit_tree

CONTEXT_CHARS = 40
_FINDING_COLUMNS = ["value", "before", "after", "path"]
_VALUE_CHAR_PATTERN = r"""[^\s"',;]"""
_NO_URL_CREDENTIALS_PATTERN = r"""(?![\w+.:-]++(?<=:)//[^\s:/]*+:[^\s/?"]+@)"""
# A password of any length between a URL's username and host.
_URL_PASSWORD_PATTERN = r"""(?<=:)(?<=://[^\s:/]{0,256}:)[^\s/?"]+(?=@)"""
# An assigned value of eight or more characters, unless it is the start of a URL.
_ASSIGNED_VALUE_PATTERN = rf"""(?<=(?:= ?|: ?["']|= ?["']))(?!\w+://|=){_NO_URL_CREDENTIALS_PATTERN}{_VALUE_CHAR_PATTERN}{{8,}}"""
# As above, but unquoted after a colon, unless it is only the key for the value that follows.
_UNQUOTED_VALUE_PATTERN = (
    rf"(?<=:|:[ \t]|[ \t]{{2}})(?={_VALUE_CHAR_PATTERN}{{8}})(?<=:[ \t]{{0,{CONTEXT_CHARS}}})(?!//|=)"
    rf"""(?![^\s"',;=:]*+(?: ?=|:) ?["']?(?!=){_VALUE_CHAR_PATTERN}{{8}})(?!\w+://){_VALUE_CHAR_PATTERN}++"""
)
# A shorter value assigned to a name that contains a credential keyword.
_ASSIGNMENT_OPERATOR_PATTERN = rf"""[=:][ \t]{{0,{CONTEXT_CHARS}}}["']?"""
_NAMED_CREDENTIAL_PATTERN = (
    rf"""(?<=[=:"']|[=:][ \t]|[ \t]{{2}})(?={_VALUE_CHAR_PATTERN})(?!//|=|\w+://)(?<={_ASSIGNMENT_OPERATOR_PATTERN})"""
    rf"""(?<=(?i:{CREDENTIAL_KEYWORD_PATTERN})[\w.-]{{0,{CONTEXT_CHARS}}}["']?[ \t]{{0,8}}{_ASSIGNMENT_OPERATOR_PATTERN})"""
    rf"{_VALUE_CHAR_PATTERN}{{1,7}}+(?!{_VALUE_CHAR_PATTERN})"
)
# A Base64-like token of sixteen or more characters, unless it is a plain word.
_LONG_TOKEN_PATTERN = (
    r"(?<![\w+/\p{L}-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++={0,2}"
)
_PREFIXED_VALUE_PATTERN = "|".join(
    [
        _URL_PASSWORD_PATTERN,
        _ASSIGNED_VALUE_PATTERN,
        _UNQUOTED_VALUE_PATTERN,
        _NAMED_CREDENTIAL_PATTERN,
    ]
)
_CANDIDATE_PATTERN = (
    rf"""(?<=[=:"' \t])(?:{_PREFIXED_VALUE_PATTERN})|{_LONG_TOKEN_PATTERN}"""
)
_NUM_TREES = 32
_TREE_PARAMS = TreeParams(depth=8, min_leaf_rows=2, features_per_split=6)


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest and the dictionary used to compute its features."""

    trees: list[Tree]
    dictionary: list[str]


def find_candidates(docs: DataFrame, path_column: str) -> DataFrame:
    """Return ``doc_id``, ``path``, ``start``, ``value``, ``before`` and ``after`` per candidate.

    The context includes adjacent candidates, since a secret's name may itself be a candidate.
    """
    gaps = F.col("gaps")
    values = F.col("values")
    context_chars = F.lit(CONTEXT_CHARS)
    doc_window = Window.partitionBy("key").orderBy("place")

    def concat_over_window(text: Column, *frame_bounds: int) -> Column:
        return F.array_join(
            F.collect_list(text).over(doc_window.rowsBetween(*frame_bounds)), ""
        )

    preceding = concat_over_window(
        F.concat("before", F.right("value", context_chars)), -CONTEXT_CHARS, -1
    )
    following = concat_over_window(
        F.concat(F.left("value", context_chars), "after"), 1, CONTEXT_CHARS
    )
    context_columns = {
        "start": F.sum(F.col("gap") + F.length("value")).over(doc_window)
        - F.length("value"),
        "before": F.right(F.concat(preceding, "before"), context_chars),
        "after": F.left(F.concat("after", following), context_chars),
    }
    return (
        docs.filter(F.col("text").rlike(_CANDIDATE_PATTERN))
        .select("doc_id", "text", F.col(path_column).alias("path"))
        .select(
            document_key("path").alias("key"),
            F.split("text", _CANDIDATE_PATTERN).alias("gaps"),
            F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0).alias("values"),
        )
        .select("key", gaps, F.posexplode_outer(values).alias("place", "value"))
        .select(
            "key",
            "place",
            "value",
            F.length(gaps[F.col("place")]).alias("gap"),
            F.right(gaps[F.col("place")], context_chars).alias("before"),
            F.left(gaps[F.col("place") + 1], context_chars).alias("after"),
        )
        .distinct()
        .withColumns(context_columns)
        .select("key.doc_id", "key.path", "start", "value", "before", "after")
    )


def label_candidates(reviewed: DataFrame) -> DataFrame:
    """Build labelled training findings from texts with known secrets.

    ``reviewed`` has one row per ``doc_id``, with ``text``, ``path`` and the array ``secrets``.
    Every candidate becomes a finding, labelled as a secret if its value is in ``secrets``.
    """
    candidates = find_candidates(reviewed, "path").join(
        reviewed.select("doc_id", "secrets"), "doc_id"
    )
    return candidates.select(
        *_FINDING_COLUMNS,
        F.array_contains("secrets", F.col("value")).alias("is_secret"),
    )


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    features = (
        expr.alias(name) for name, expr in build_candidate_features(dictionary).items()
    )
    # Exploding a one-element array stops the optimizer from inlining features into each tree split.
    return findings.withColumn("features", F.explode(F.array(F.struct(*features))))


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 6000,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on reviewed findings.

    ``findings`` has ``value``, ``before``, ``after``, ``path`` and ``is_secret``. At most
    ``max_findings`` distinct rows are used, sampled by hash. Unlabelled rows are ignored; if none
    are labelled, the model accepts every candidate. ``dictionary`` may come from
    ``get_common_words``.
    """
    labelled = findings.dropna(subset="is_secret").selectExpr(
        *_FINDING_COLUMNS, "double(is_secret)"
    )
    sampled = (
        labelled.distinct().orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    )
    rows = sorted(
        _with_features(sampled, dictionary).select("is_secret", "features.*").collect()
    )
    if not rows:
        return SecretForest([Tree(1.0)], list(dictionary))
    matrix = np.array(rows)
    rng = np.random.default_rng(seed)
    weights = np.ones(len(rows))
    resamples = (
        matrix[rng.integers(len(matrix), size=len(matrix))] for _ in range(_NUM_TREES)
    )
    trees = [
        fit_tree(sample[:, 1:], sample[:, 0], weights, _TREE_PARAMS, rng)
        for sample in resamples
    ]
    return SecretForest(trees, list(dictionary))


def _mean_vote(forest: SecretForest, feature_names: Sequence[str]) -> Column:
    # Sum an array, because a long chain of additions would compile into one oversized method.
    votes = ", ".join(tree.sql(feature_names) for tree in forest.trees)
    return F.expr(f"aggregate(array({votes}), 0D, (sum, vote) -> sum + vote)") / len(
        forest.trees
    )


def score_candidates(candidates: DataFrame, forest: SecretForest) -> DataFrame:
    """Add ``score``, the predicted probability that a candidate is a real credential."""
    features_df = _with_features(candidates, forest.dictionary)
    feature_names = [
        f"features.{name}" for name in features_df.schema["features"].dataType.names
    ]
    return features_df.withColumn("score", _mean_vote(forest, feature_names)).drop(
        "features"
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``start``, ``length``, ``sha256`` and ``score`` for each secret.

    Texts are scanned in full, and candidates scoring below ``threshold`` are dropped. ``start`` is
    a zero-based character offset. The output contains a digest instead of the value, which is
    enough to identify the same key leaked in multiple places.

    Null and empty texts produce no findings, a null path contributes no signal, and null ids are
    preserved. Rows with the same id, text and path are deduplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    scored = score_candidates(find_candidates(docs, path_column), forest)
    return scored.filter(F.col("score") >= threshold).select(
        "doc_id",
        "path",
        "start",
        F.length("value").alias("length"),
        F.sha2("value", 256).alias("sha256"),
        "score",
    )
