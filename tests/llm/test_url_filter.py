"""Test URL verdicts against a linear scan over all rules. All URLs here are fictitious."""

import posixpath
import re
from random import Random
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from deskwatch.llm.bloom import BloomLookup, BloomFilterSize
from deskwatch.llm.queries import URL_RULES, url_verdicts
from deskwatch.llm.queries_sql import URL_VERDICTS_SQL
from deskwatch.llm.url_filter import canonicalize_url, drop_blocked, classify_urls
from tests.llm.corpus import (
    assert_rows_are_unchanged,
    load_corpus_views,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.tables import create_df

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://example.com#/en/",
    "HTTP://WWW.Example.COM/en/",
    "http://www.example.com/EN/",
    "http://ÉXAMPLE.com/en/",
    "http://notexample.com/en/1",
    "http://a.www.example.com/en/?u=http://b.net/es/",
    "http://example.com:8080/en/",
    "x?://net/fr/\n",
    "http://.net/es/",
    f"http://{'a.' * 20_000}net/es/{'b/' * 100_000}",
]


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = (
        host.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        slash + path,
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_url_verdicts_query_matches_sql(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir)
    views = load_corpus_views(sample_dir, "pages")
    assert assert_matches_sql(verdicts, URL_VERDICTS_SQL, sample_dir, **views) > 0


def test_preserves_rows_and_columns_for_edge_case_urls(spark):
    rows = [*enumerate(EDGE_CASE_URLS), *[(None, "http://m.example.com/en/1")] * 2]
    pages = with_conflicting_columns(create_df(spark, PAGES, rows))
    rules = create_df(spark, RULES, URL_RULES)
    classified = classify_urls(pages, with_conflicting_columns(rules))
    expected = [(page_id, *reference_verdict(url, URL_RULES)) for page_id, url in rows]
    assert_same_rows(collect_tuples(classified.select(*VERDICT_COLUMNS)), expected)
    retained_counts = assert_rows_are_unchanged(drop_blocked(pages, rules), pages)
    assert sorted(retained_counts) == [row[0] for row in expected if row[-1] == "allow"]
    assert classify_urls(pages.limit(0), rules).collect() == []
    assert drop_blocked(pages, rules.limit(0), pages.limit(0)).count() == len(rows)


@pytest.mark.parametrize(
    "size", [BloomFilterSize(), BloomFilterSize(max_blocks=1)], ids=["roomy", "full"]
)
def test_large_rule_set_matches_reference_regardless_of_bloom_filter_saturation(
    spark, size
):
    rng = Random(1)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("xyz/", k=rng.randint(2, max_path_chars))
        )

    rules = [
        (*generate_host_and_path(3, 5), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    urls = ["https://{}{}?q".format(*generate_host_and_path(5, 7)) for _ in range(2000)]
    urls += ["https://{}{}".format(*rules[0])] * 1500
    classified = classify_urls(
        create_df(spark, PAGES, enumerate(urls)),
        create_df(spark, RULES, rules),
        size=size,
    )
    expected = [
        (page_id, *reference_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert_same_rows(collect_tuples(classified.select(*VERDICT_COLUMNS)), expected)


def test_edge_case_rules(spark):
    rules = [
        ("A.org", None, "block"),
        ("b.org", "x", "allow"),
        ("b.org", "/x", "block"),
    ]
    rules += [(None, "/", "block"), ("", "", "block"), ("c.org", "/", None)]
    pages = create_df(
        spark, PAGES, enumerate(["ftp://a.org", "ftp://b.org/xy", "ftp://c.org/", ""])
    )
    classified = classify_urls(pages, create_df(spark, RULES, rules)).select(
        "page_id", "rule", "verdict"
    )
    blocked = [(0, "a.org", "block"), (1, "b.org/x", "block")]
    assert_same_rows(
        collect_tuples(classified), [*blocked, (2, None, "allow"), (3, None, "allow")]
    )
    with pytest.raises(Exception, match="'allow' or 'block'"):
        classify_urls(pages, create_df(spark, RULES, [("a.org", "/", "deny")]))


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://me@Shop.Example.:443//a/./b/?z=1&utm_source=x&a=2#t": "shop.example/a/b?a=2&z=1",
        "http://shop.example:8080/A?gclid=1&": "shop.example:8080/A",
        "http://shop.example/": "shop.example",
        "http://%53hop.example/x/%2e%2E/%61%2fb%?%75tm_id=1&q=%7e": "shop.example/a%2Fb%?q=~",
        "http://shop.example/%2561/%zz/%4": "shop.example/%2561/%zz/%4",
        f"http://shop.example{'/a' * 20_000}{'/..' * 19_999}": "shop.example/a",
        "shop.example/a": None,
        None: None,
    }
    actual = create_df(spark, "url string", zip(cases)).select(
        canonicalize_url(F.col("url"))
    )
    assert [url for (url,) in collect_tuples(actual)] == list(cases.values())


def test_percent_encoding_and_dot_segments_match_standard_library(spark):
    rng = Random(3)
    segments = ["a", "b", "..", "..", ".", "", "...", "..a"]
    paths = [
        "/".join(["", "x", *rng.choices(segments, k=rng.randrange(9))])
        for _ in range(500)
    ]
    cases = {path: posixpath.normpath(path).rstrip("/") for path in paths}
    cases |= {f"/x%{byte:02x}": f"/x{quote(bytes([byte]), '')}" for byte in range(256)}
    urls = create_df(spark, "url string", ((f"http://a.org{path}",) for path in cases))
    actual = collect_tuples(urls.select(canonicalize_url(F.col("url"))))
    assert actual == [(f"a.org{path}",) for path in cases.values()]


def test_blocklist_blocks_equivalent_urls_unless_a_rule_matches(spark):
    urls = [
        "http://a.org/1?x=1&y=2",
        "http://a.com/1",
        None,
        "junk",
        "http://a.org/1?y=2&x=1",
    ]
    cases = {
        "https://A.org/1/?y=2&utm_medium=m&x=1#f": (None, "block", True),
        "https://a.org/other/../%31?x=%31&y=2": (None, "block", True),
        "https://a.org/1?x=1": (None, "allow", False),
        "https://m.a.org/1?x=1&y=2": (None, "allow", False),
        "https://a.com/1": ("com/", "allow", True),
        "junk": (None, "allow", False),
    }
    pages = create_df(spark, "url string", zip(cases))
    blocklist = create_df(spark, "url string", zip(urls))
    classified = classify_urls(pages, create_df(spark, RULES, URL_RULES), blocklist)
    assert {row[0]: row[3:] for row in collect_tuples(classified)} == cases


def test_bloom_lookup_has_full_recall_few_false_positives_and_exact_join(spark, capsys):
    def make_keys(*range_args: int):
        return spark.range(*range_args).select(F.col("id").cast("string").alias("key"))

    lookup = BloomLookup(
        make_keys(20_000).withColumn("known", F.lit(True)), "key", broadcast_bytes=0
    )
    assert lookup.possible_hits(make_keys(20_000)).count() == 20_000
    assert 0 < lookup.possible_hits(make_keys(20_000, 120_000)).count() < 1000
    joined = lookup.annotate(make_keys(10_000, 120_000))
    assert_same_rows(
        collect_tuples(joined.groupBy("known").count()),
        [(True, 10_000), (None, 100_000)],
    )
    joined.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Arrow|NestedLoop|Cartesian", plan
    )
