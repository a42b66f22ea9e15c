"""Example-based and property-based tests for column expressions."""

import csv
import io
from decimal import Decimal
from fractions import Fraction
from html import escape
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskwatch.functions.amounts import format_percent, ratio_meets_threshold
from deskwatch.functions.cell_runs import (
    MAX_ROW_WIDTH,
    find_cell_position,
    get_cell_text,
)
from deskwatch.functions.csv_text import csv_fields
from deskwatch.functions.html_tables import parse_row_runs
from deskwatch.functions.ranges import merge_ranges
from deskwatch.functions.text import matches_like_pattern, percent_encode
from deskwatch.sources.files import load_archive_files
from deskwatch.sources.records import read_records
from tests.support.plain_readers import csv_grid
from tests.support.tables import create_df

# Each example triggers a Spark job, so run only a few and batch many values into each.
hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def batches(element_strategy):
    return st.lists(element_strategy, min_size=40, max_size=60)


def evaluate_expression(spark, expression, schema: str, *columns) -> list:
    return [
        row[0]
        for row in create_df(spark, schema, zip(*columns)).select(expression).collect()
    ]


def test_html_cells(spark):
    cases = {
        "<TD> a </TD><th\nclass=x>b</th><td></td>": ["a", "b", None],
        "<td colspan='2'>a</td><td COLSPAN = 0>b</td><td data-colspan=3>c</td>": list(
            "aabc"
        ),
        '<td title="1 > 0"><b>x</b><br/>y < z</td>': ["xy < z"],
        "<td>&nbsp;　a&nbsp;b\n</td><td>&nbsp;</td>": ["a\xa0b", None],
        "<td>&amp;lt; &lt;b&gt; &eacute;&#233;&#xE9;&#128512;&apos;</td>": [
            "&lt; <b> ééé😀'"
        ],
        "<td>B&L &bogus; &#xD800; &#99999999999;</td>": [
            "B&L &bogus; &#xD800; &#99999999999;"
        ],
        "<td>Closed P&sol;L&colon; &num;&AMP;&fjlig;&comma;</td>": [
            "Closed P/L: #&fj,"
        ],
        "<td>-1,234.50</td><td>1,234 USD</td><td>,</td>": [
            "-1234.50",
            "1,234 USD",
            None,
        ],
        "": [],
    }
    parsed_rows = evaluate_expression(
        spark, parse_row_runs(F.concat(F.lit("<tr>"), "row")), "row string", cases
    )
    expanded_rows = [
        [text for text, span in zip(row.cells, row.spans) for _ in range(span)]
        for row in parsed_rows
    ]
    assert expanded_rows == list(cases.values())


def test_cell_is_encoded_as_single_run_for_any_colspan(spark):
    row = (
        f"<tr><td>a<td colspan=2000000>b<!-- <td> --><td>c<td colspan={'9' * 30}>d<td>e"
    )
    runs = F.col("runs")
    positions = (0, 1, 2_000_000, 2_000_001, 10**15)
    parsed_df = create_df(spark, "row string", [(row,)]).select(
        parse_row_runs(F.col("row")).alias("runs")
    )
    texts = F.array(*(get_cell_text(runs, F.lit(position)) for position in positions))
    actual = parsed_df.select(
        "runs.*", texts, find_cell_position(runs, "c"), find_cell_position(runs, "x")
    ).first()
    assert tuple(actual) == (
        list("abcde"),
        [0, 1, 2_000_001, 2_000_002, MAX_ROW_WIDTH],
        [1, 2_000_000, 1, MAX_ROW_WIDTH, 1],
        MAX_ROW_WIDTH,
        list("abbcd"),
        2_000_001,
        None,
    )


def test_cell_positions_are_cumulative_colspans_for_any_row_length(spark):
    spans_by_row = [
        [n % 999 + 1 for n in range(num_cells)] for num_cells in (*range(19), 20_000)
    ]
    rows = [
        "<tr>colspan=" + "".join(f"<td colspan={span}>" for span in spans)
        for spans in spans_by_row
    ]
    parsed_rows = evaluate_expression(
        spark, parse_row_runs(F.col("row")), "row string", rows
    )
    expected = [list(accumulate(spans, initial=0)) for spans in spans_by_row]
    assert [[*row.first_places, row.width] for row in parsed_rows] == expected


def parse_records(
    spark, dialect: str, contents: list[bytes], parse_record=lambda record: record
) -> list:
    """Return each file's parsed records, including the header. Truncated files have no records."""

    def validate_headers(headers_df):
        status = F.when(F.col("is_complete"), "ok")
        return headers_df.withColumns({"status": status, "first": F.col("header")})

    files = load_archive_files(
        create_df(spark, "file_name int, content binary", enumerate(contents))
    )
    records = F.array_compact(F.concat(F.array("first"), "records"))
    parsed = F.transform(F.coalesce(records, F.array()), parse_record)
    records_df = read_records(files, F.lit(dialect), F.lit(0), validate_headers).select(
        "file_name", parsed
    )
    return [file_records for _, file_records in sorted(records_df.collect())]


def test_parses_only_first_complete_table(spark):
    cases = {
        "<!-- <table><tr>no</tr></table> --><TABLE><tr>a</tr><tr></tr></TABLE>": [
            "a",
            "",
        ],
        "<table><thead><tr>a</tr></thead><tr x=1>b</tr></table><table><tr>c</table>": [
            "a",
            "b",
        ],
        "<table><tr>cut off": [],
        "<p>no table</p>": [],
    }
    contents = [html.encode() for html in cases]
    actual = parse_records(
        spark, "html", contents, lambda row: F.regexp_replace(row, "<.*?>", "")
    )
    assert actual == list(cases.values())


def parse_csv(spark, texts: list[str]) -> list:
    return parse_records(spark, "csv", [text.encode() for text in texts], csv_fields)


@hypothesis_settings
@given(batches(st.text('a ,"\r\né', max_size=25)))
def test_csv_parsing_matches_csv_module(spark, texts):
    assert parse_csv(spark, texts) == [csv_grid(text) for text in texts]


def test_very_long_csv_fields_and_records(spark):
    rows = [['a"b,\n' * 20_000], ["x"] * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert parse_csv(spark, [buffer.getvalue()]) == [rows]


@hypothesis_settings
@given(batches(st.text(max_size=10).map(lambda text: f"<tr>{escape(text)}")))
def test_text_round_trips_through_each_encoding(spark, rows):
    codecs = ("utf-8", "utf-8-sig", "utf-16")
    contents = [
        f"<table>{row}</table>".encode(codec) for row in rows for codec in codecs
    ]
    assert parse_records(spark, "html", contents) == [
        [row] for row in rows for _ in codecs
    ]


@hypothesis_settings
@given(
    batches(st.lists(st.sampled_from([0, 10, 65, 0xC3, 0xD8, 0xDC, 0xFF]), max_size=9))
)
def test_decoding_tolerates_invalid_bytes(spark, payloads):
    contents = [
        bom + bytes(payload) for payload in payloads for bom in (b"", b"\xff\xfe")
    ]
    assert len(parse_records(spark, "csv", contents)) == len(contents)


def test_percent_encode_handles_all_byte_values(spark):
    expected = "".join(
        f"%{n:02X}" if n > 127 or chr(n) == "%" else chr(n) for n in range(256)
    )
    escaped = evaluate_expression(
        spark, percent_encode(F.col("name")), "name binary", [bytes(range(256))]
    )
    assert escaped == [expected]


def test_merge_ranges_preserves_largest_gaps():
    ranges = [(50, 50), (1, 9), (2, 3), (10, 12), (15, 15), (90, 99)]
    assert merge_ranges(ranges, 9) == [(1, 12), (15, 15), (50, 50), (90, 99)]
    assert merge_ranges(ranges, 2) == [(1, 50), (90, 99)]
    assert merge_ranges([], 2) == []


@pytest.mark.parametrize(
    ("pattern", "case_sensitive", "expected"),
    [
        ("%HD", False, [True, True, False, True]),
        ("%HD", True, [True, False, False, True]),
        ("_-HD", False, [True, True, False, False]),
        ("real\\%", False, [False, False, False, True]),
    ],
)
def test_like_pattern_matching(spark, pattern, case_sensitive, expected):
    names = ["A-HD", "a-hd", "A-HD ", "real\\X-HD"]
    matches = matches_like_pattern("name", pattern, case_sensitive)
    assert evaluate_expression(spark, matches, "name string", names) == expected


AMOUNT_SCHEMA = "part decimal(28,2), whole decimal(28,2)"
CENTS = st.one_of(st.integers(-40, 40), st.integers(-(10**24), 10**24))


def to_amount_columns(pairs) -> list:
    return list(
        zip(
            *[
                (Decimal(numerator) / 100, Decimal(denominator) / 100)
                for numerator, denominator in pairs
            ]
        )
    )


@hypothesis_settings
@given(batches(st.tuples(CENTS, CENTS.filter(bool))))
def test_format_percent_is_exact_and_rounds_half_to_even(spark, pairs):
    pairs += [
        (1, 16),
        (3, 16),
        (-1, 16),
        (-1, 2000),
        (-1, 5000),
        (10**15 + 1, 2 * 10**18),
    ]
    percent_tenths = [
        round(Fraction(1000 * numerator, denominator))
        for numerator, denominator in pairs
    ]
    formatted = format_percent(F.col("part"), F.col("whole"))
    expected = [f"{Decimal(value).scaleb(-1)}%" for value in percent_tenths]
    assert (
        evaluate_expression(spark, formatted, AMOUNT_SCHEMA, *to_amount_columns(pairs))
        == expected
    )


@hypothesis_settings
@given(batches(st.tuples(CENTS, CENTS)))
def test_ratio_threshold_comparison_is_exact(spark, pairs):
    pairs += [(3, 30), (-3, -30), (10**20 - 1, 10**21), (1, 0), (0, 0), (-1, 0)]
    meets_threshold = ratio_meets_threshold(
        F.col("part"), F.col("whole"), Decimal("0.1")
    )
    expected = [
        Fraction(num, denom) >= Fraction(1, 10) if denom else num > 0
        for num, denom in pairs
    ]
    assert (
        evaluate_expression(
            spark, meets_threshold, AMOUNT_SCHEMA, *to_amount_columns(pairs)
        )
        == expected
    )


def test_ratio_threshold_comparison_is_exact_at_max_decimal_precision(spark):
    schema = "part decimal(38,2), whole decimal(38,2)"
    meets_threshold = ratio_meets_threshold(
        F.col("part"), F.col("whole"), Decimal("0.1")
    )
    assert evaluate_expression(
        spark, meets_threshold, schema, *to_amount_columns([(62, 624), (62, 620)])
    ) == [False, True]
