"""Feature expressions that distinguish leaked credentials from false positives.

Features use a candidate's ``value``, its ``before`` and ``after`` context, and its ``path``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_LENGTH_RANGE = range(4, 9)
# Keywords in a candidate's context or path that indicate what kind of value it is.
CREDENTIAL_KEYWORD_PATTERN = "secret|token|passw|pwd|key|credential|auth|bearer|private"
_PASSWORD_KEYWORD_PATTERN = "passw|pwd|secret"
_IDENTIFIER_KEYWORD_PATTERN = (
    r"commit|sha\d|md5|checksum|digest|hash|uuid|etag|version|(?<![a-z])id\b"
)
_PLACEHOLDER_KEYWORD_PATTERN = (
    "example|sample|dummy|fake|placeholder|your|change|todo|xxx"
)
_LOW_RISK_PATH_PATTERN = r"test|example|sample|fixture|mock|docs?/|readme|\.md$|lock"
_CONFIG_PATH_PATTERN = r"\.env|config|settings|deploy|secret|\.ya?ml$|\.properties$"
# Common literals in config files and code.
_LITERAL_PATTERN = (
    r"\A(true|false|null|none|nil|yes|no|on|off|str|string|\d{1,3}|\W+)\W*\z"
)
# Published prefixes of cloud, source-hosting, chat and payment keys, and of JSON web tokens.
_ISSUER_PREFIX_PATTERN = (
    "^(AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|eyJ)"
)


def get_common_words(docs: DataFrame, top_n: int = 5000) -> list[str]:
    """Return the ``top_n`` words of four to eight lowercase ASCII letters by document frequency."""
    pattern = rf"\b[a-z]{{{_WORD_LENGTH_RANGE[0]},{_WORD_LENGTH_RANGE[-1]}}}\b"
    words = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), 0)))
    doc_counts = docs.select(words.alias("word")).groupBy("word").count()
    return [
        row.word
        for row in doc_counts.orderBy(F.desc("count"), "word").limit(top_n).collect()
    ]


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` that are covered by a dictionary word."""
    in_list = ", ".join(
        f"'{word}'" for word in dictionary if word.isascii() and word.isalpha()
    )
    lengths = ", ".join(map(str, _WORD_LENGTH_RANGE))
    prefixes = f"transform(array({lengths}), n -> left(ahead, n))"
    match_length = (
        f"length(array_max(filter({prefixes}, word -> word IN ({in_list or 'NULL'}))))"
    )
    match_positions = f"coalesce(sequence(at, at + {match_length} - 1), array())"
    # A single regex keeps the cost linear for very long values, unlike a substring per position.
    lookaheads = f"regexp_extract_all(lower(value), '(?s)(?=(.{{1,{_WORD_LENGTH_RANGE[-1]}}})).')"
    covered_positions = F.expr(
        f"transform({lookaheads}, (ahead, at) -> {match_positions})"
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def build_candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Return the random forest's feature columns by name, all as non-null doubles."""
    value, length = F.col("value"), F.length("value")

    def match_ratio(pattern: str) -> Column:
        return F.try_divide(F.regexp_count(value, F.lit(pattern)), length)

    def matches(text: Column | str, pattern: str) -> Column:
        return F.lower(text).rlike(pattern)

    # Up to two words preceding the value on the same line.
    preceding_words = F.regexp_extract("before", r"([\w.-]+[^\w\n]*){0,2}+\z", 0)
    is_url_password = F.col("before").rlike(r":\z") & F.col("after").startswith("@")
    features = {
        "length": length,
        "class_transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_letter_transitions": match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "digit_share": match_ratio("[0-9]"),
        "vowel_share": match_ratio("(?i)[aeiou]"),
        "separator_share": match_ratio(r"[-_./]"),
        "distinct_characters": F.size(F.array_distinct(F.split(value, ""))),
        "dictionary_coverage": F.try_divide(
            _count_dictionary_chars(dictionary), length
        ),
        "issuer_prefix": value.rlike(_ISSUER_PREFIX_PATTERN),
        "placeholder_value": matches(value, _PLACEHOLDER_KEYWORD_PATTERN),
        "literal_value": matches(value, _LITERAL_PATTERN),
        "names_a_value": F.concat(value, "after").rlike(
            r"""\A[\w.-]++["']? ?[=:] ?[^\s=]"""
        ),
        "assigned": F.col("before").rlike(r"""[=:]\s*["']?\z"""),
        "credential_before": matches(preceding_words, CREDENTIAL_KEYWORD_PATTERN)
        | is_url_password,
        "password_before": matches(preceding_words, _PASSWORD_KEYWORD_PATTERN)
        | is_url_password,
        "identifier_before": matches(preceding_words, _IDENTIFIER_KEYWORD_PATTERN),
        "placeholder_after": matches(
            F.substring_index("after", "\n", 1), _PLACEHOLDER_KEYWORD_PATTERN
        ),
        "harmless_path": matches("path", _LOW_RISK_PATH_PATTERN),
        "settings_path": matches("path", _CONFIG_PATH_PATTERN),
    }
    return {
        name: F.coalesce(expr.cast("double"), F.lit(0.0))
        for name, expr in features.items()
    }
