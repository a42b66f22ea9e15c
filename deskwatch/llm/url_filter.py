"""URL-based allow/block filtering of web pages, using only DataFrame functions.

Rules and blocklisted URLs are normalized into one lookup table. Each page URL is expanded into all
of its candidate lookup keys: the full URL, and each combination of host suffix and path prefix. A
blocked Bloom filter drops nearly all non-matching keys during the scan, and an exact hash join
removes its false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_true
from deskwatch.functions.cell_runs import let
from deskwatch.llm.bloom import BloomLookup, BloomFilterSize
from deskwatch.llm.documents import ascii_lower, unique_column_name
from deskwatch.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)\??([^#]*+)"
# Userinfo before the host, and a trailing dot or default HTTP(S) port after it.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(?::80|:443)?\z"
# Query parameters that only record where a visitor came from.
_TRACKING_PARAM_PATTERN = r"\A(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|\z)"
_PERCENT_ESCAPE_PATTERN = r"%\p{XDigit}{2}"
# Percent-encoded letters, digits and "-._~", which are equivalent to their decoded form (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = r"%(?:2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)"
# A host cannot contain this character, so it distinguishes exact-URL entries from rule entries.
_EXACT_MATCH_MARKER = "#"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = F.upper(F.left(part, F.lit(3)))
        decoded = F.unhex(F.substr(escape, F.lit(2))).cast("string")
        replacement = F.when(
            escape.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded
        ).otherwise(escape)
        return F.when(
            escape.rlike(_PERCENT_ESCAPE_PATTERN), F.overlay(part, replacement, 1, 3)
        ).otherwise(part)

    return F.array_join(
        F.transform(F.split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``..`` segments from right to left, each removing the nearest remaining parent."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        skip_count = acc["owed"]
        resolved_path = F.concat(F.lit("/"), segment, acc["kept"])
        return (
            F.when(segment == "..", acc.withField("owed", skip_count + 1))
            .when(skip_count > 0, acc.withField("owed", skip_count - 1))
            .otherwise(acc.withField("kept", resolved_path))
        )

    segments = F.reverse(F.array_remove(F.split(path, "/"), ""))
    result = F.aggregate(
        segments, F.expr("named_struct('owed', 0, 'kept', '')"), merge_segment
    )
    return F.when(path.contains("/.."), result["kept"]).otherwise(path)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, userinfo, default port, fragment, tracking parameters, and duplicate or
    trailing slashes. Resolves ``.`` and ``..`` segments, decodes unreserved characters, and sorts
    the remaining query parameters.
    """

    def build_canonical_url(normalized: Column) -> Column:
        host = F.regexp_replace(url_host(normalized), _HOST_STRIP_PATTERN, "")
        path = let(
            F.regexp_replace(url_path(normalized), r"/\.?(?=/|\z)", ""),
            _remove_dot_segments,
        )
        raw_params = F.split(_extract_url_part(normalized, 3), "&")
        params = F.sort_array(
            F.filter(
                raw_params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
            )
        )
        query = F.regexp_replace(F.array_join(params, "&"), r"\A(?!\z)", "?")
        return F.when(host != "", F.concat(host, path, query))

    return let(_normalize_percent_encoding(url), build_canonical_url)


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    host, verdict = F.col("host"), F.col("verdict")
    path = F.regexp_replace(F.coalesce("path", F.lit("")), r"\A(?=[^/])", "/")
    verdict_error = F.raise_error(f"a rule's verdict is '{ALLOW}' or '{BLOCK}'")
    return rules.filter((host != "") & verdict.isNotNull()).select(
        F.concat(ascii_lower(host), path).alias("entry"),
        F.when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK)
        .otherwise(verdict_error)
        .alias("blocks"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _build_lookup_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return one row per ``entry``. Only rules set ``blocks``, ``labels`` and ``path_length``."""
    entries = _build_rule_entries(rules)
    if blocklist is not None:
        exact_entries = blocklist.select(
            F.concat(F.lit(_EXACT_MATCH_MARKER), canonicalize_url(F.col("url"))).alias(
                "entry"
            )
        )
        entries = entries.unionByName(exact_entries.dropna(), allowMissingColumns=True)
    aggregations = (F.max(name).alias(name) for name in entries.drop("entry").columns)
    return materialize(entries.groupBy("entry").agg(*aggregations))


def _generate_lookup_keys(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Explode each ``url`` into its candidate ``entry`` keys.

    Only host depths and path lengths that occur in ``entries`` are generated, and the exact-URL key
    is added only if there are exact-URL entries.
    """
    aggregations = (
        F.collect_set("labels"),
        F.collect_set("path_length"),
        F.count_if(F.isnull("labels")),
    )
    depths, lengths, exact_url_count = entries.agg(*aggregations).first()
    url, host, path = map(F.col, ("url", "host", "path"))
    prefix_lengths = F.filter(
        F.lit(sorted(lengths)).cast("array<int>"), lambda n: n <= F.length(path)
    )
    host_suffixes = F.array(*(F.substring_index(host, ".", -depth) for depth in depths))

    def append_path_prefixes(host_suffix: Column) -> Column:
        return F.transform(
            prefix_lengths, lambda n: F.concat(host_suffix, F.left(path, n))
        )

    keys = F.flatten(
        F.transform(
            F.array_distinct(host_suffixes.cast("array<string>")), append_path_prefixes
        )
    )
    if exact_url_count:
        keys = F.array_append(
            keys, F.concat(F.lit(_EXACT_MATCH_MARKER), canonicalize_url(url))
        )
    parsed_urls = pages.select(
        url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    return parsed_urls.select(url, F.explode_outer(keys).alias("entry"))


def _match_urls(
    pages: DataFrame, entries: DataFrame, size: BloomFilterSize
) -> DataFrame:
    """Return each distinct matched URL with its longest ``rule`` and whether it is ``listed``."""
    is_rule = F.col("labels").isNotNull()
    candidate = F.struct(F.length("entry").alias("length"), "labels", "entry", "blocks")
    url_match = F.struct(
        F.max(F.when(is_rule, candidate)).alias("rule"), F.max(~is_rule).alias("listed")
    )
    hits = BloomLookup(entries, "entry", size).hits(
        _generate_lookup_keys(pages, entries)
    )
    return hits.groupBy("url").agg(url_match)


def _with_url_matches(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None,
    size: BloomFilterSize,
) -> tuple[DataFrame, str]:
    """Return ``pages`` with an added match column (null if unmatched), and that column's name."""
    match_col = unique_column_name(pages, "_found")
    matches = materialize(
        _match_urls(pages, _build_lookup_entries(rules, blocklist), size).toDF(
            "url", match_col
        )
    )
    # The number of matches grows with the number of pages, so never broadcast them.
    return (
        BloomLookup(matches, "url", size, broadcast_bytes=0).annotate(pages),
        match_col,
    )


def _is_blocked(url_match: Column) -> Column:
    return F.coalesce(url_match["rule"]["blocks"], url_match["listed"], F.lit(False))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    size: BloomFilterSize = BloomFilterSize(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` based on each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest matching rule
    takes precedence, with ties going to the longer host. If no rule matches, a page is blocked when
    its URL equals a ``url`` in ``blocklist`` after applying ``canonicalize_url`` to both. Both
    tables can be arbitrarily large.

    A URL that is null, empty or missing ``://`` has an empty host and path, and is allowed. Long
    URLs are not truncated. Duplicate pages are preserved, and ``block`` takes precedence among
    duplicate rules. Rules without a host or verdict are ignored, and a rule without a path matches
    every path. Existing columns with the output names are replaced and others are preserved. Empty
    input produces empty output.
    """
    annotated, match_col = _with_url_matches(pages, rules, blocklist, size)
    url, url_match = F.col("url"), F.col(match_col)
    new_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": url_match["rule"]["entry"],
        "verdict": F.when(_is_blocked(url_match), BLOCK).otherwise(ALLOW),
        "listed": is_true(url_match["listed"]),
    }
    return annotated.withColumns(new_columns).drop(match_col)


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    size: BloomFilterSize = BloomFilterSize(),
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with their columns unchanged."""
    annotated, match_col = _with_url_matches(pages, rules, blocklist, size)
    return annotated.filter(~_is_blocked(F.col(match_col))).drop(match_col)
