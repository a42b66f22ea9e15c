"""Parse raw account statement rows into typed, flagged closed trades.

A statement lists its closed trades first, mixed with balance entries and pending orders, followed
by a spacer row and an end marker. Rows after the marker resemble closed trades but are not.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_true
from deskwatch.functions.cell_runs import let
from deskwatch.functions.clock import hold_seconds
from deskwatch.functions.text import (
    contains_ignoring_case,
    parse_decimal,
    parse_timestamp,
)
from deskwatch.operators.skew import SkewAwareLookup, with_group_values
from deskwatch.schemas import LOTS, MONEY, STATEMENT_FIELDS, require_columns
from deskwatch.scratch import materialize
from deskwatch.settings import ScalpingRules

# Case-insensitive markers for the end of the closed trades section and for cent symbols.
MT4_END_MARKER = "Closed P/L:"
MT5_END_MARKER = "Orders"
CENT_MARKER = "cent"

_ROWS_PER_SALT = 50_000
_BYTES_PER_STATEMENT = 64
# Row indices that determine where a statement's closed trades end and whether it is in cents.
_MARKER_INDEX_COLUMNS = ("marker_idx", "first_cent_idx")

# Looks up a row value by name, from either top-level columns or struct fields.
FieldGetter = Callable[[str], Column]


def is_end_marker(get_field: FieldGetter = F.col) -> Column:
    """Check for the platform's end marker: in any cell for MT4, in a trade field for MT5."""
    fields = F.concat_ws("\n", *map(get_field, STATEMENT_FIELDS))
    platform = F.col("platform")
    in_cells = contains_ignoring_case(
        F.array_join(get_field("cells"), "\n"), MT4_END_MARKER
    )
    in_fields = contains_ignoring_case(fields, MT5_END_MARKER)
    return F.when(platform == "mt4", in_cells).when(platform == "mt5", in_fields)


def is_market_trade(
    rules: ScalpingRules = ScalpingRules(), get_field: FieldGetter = F.col
) -> Column:
    """Check that the type is exactly ``buy`` or ``sell``, with a ticket if ``rules`` require it."""
    is_deal = get_field("type").isin("buy", "sell")
    return (
        is_deal
        if rules.keep_missing_tickets
        else is_deal & get_field("ticket").isNotNull()
    )


def _marker_indices(
    row_idx: Column, rules: ScalpingRules, get_field: FieldGetter = F.col
) -> dict[str, Column]:
    """Return ``row_idx`` as ``marker_idx`` for end markers, ``first_cent_idx`` for cent trades."""
    is_cent = is_market_trade(rules, get_field) & contains_ignoring_case(
        get_field("symbol"), CENT_MARKER
    )
    return dict(
        zip(
            _MARKER_INDEX_COLUMNS,
            (F.when(is_end_marker(get_field), row_idx), F.when(is_cent, row_idx)),
        )
    )


def _filter_closed_trades(marked_rows: DataFrame, rules: ScalpingRules) -> DataFrame:
    def is_in_closed_section(name: str) -> Column:
        return F.col(name) <= F.coalesce(F.col("marker_idx") - 2, name)

    return (
        marked_rows.filter(is_market_trade(rules) & is_in_closed_section("row_idx"))
        .withColumn("is_cent_account", is_true(is_in_closed_section("first_cent_idx")))
        .drop("cells", *_MARKER_INDEX_COLUMNS)
    )


def extract_closed_trades(
    rows: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Filter each statement to its closed trades and add ``is_cent_account``.

    Closed trades are at least two rows above the first end marker, if there is one. A statement
    is in cents if any of them has a cent symbol. Both checks rely on two row indices per statement,
    computed in a single aggregation.
    """
    row_idx = F.col("row_idx")
    min_indices = {
        name: (F.min, idx) for name, idx in _marker_indices(row_idx, rules).items()
    }
    marked_rows = with_group_values(
        rows, ["statement_id"], F.floor(row_idx / _ROWS_PER_SALT), min_indices
    )
    return _filter_closed_trades(marked_rows, rules)


@lru_cache
def _row_summaries(parse: Callable[[Column], Column], rules: ScalpingRules) -> Column:
    """Build an expression that extracts each record's marker indices and trade.

    Cached so that streaming queries do not rebuild it for every micro-batch.
    """

    def summarize_record(record: Column, offset: Column) -> Column:
        row_idx = (F.col("first_row") + offset).cast("int")

        def summarize_row(row: Column) -> Column:
            fields = (row[name].alias(name) for name in STATEMENT_FIELDS)
            trade = F.struct(row_idx.alias("row_idx"), *fields)
            summary = _marker_indices(row_idx, rules, row.getField)
            summary["trade"] = F.when(is_market_trade(rules, row.getField), trade)
            return F.struct(*(value.alias(name) for name, value in summary.items()))

        return let(parse(record), summarize_row)

    return F.transform("records", summarize_record)


def extract_block_trades(
    blocks: DataFrame,
    parse: Callable[[Column], Column],
    rules: ScalpingRules = ScalpingRules(),
) -> DataFrame:
    """Extract buys and sells from ``records`` with their block's marker indices, without a shuffle.

    ``parse`` converts a record to a struct of ``cells`` and the trade fields. A block with no
    trades yields one row with a null ``row_idx``. Only a block's first row retains ``is_head``.
    """
    rows = F.col("rows")
    passthrough_columns = blocks.drop("records", "first_row", "is_head").columns
    is_head = F.col("is_head") & ~is_true(F.col("place") > 0)
    return (
        blocks.withColumn("rows", _row_summaries(parse, rules))
        .withColumns({name: F.array_min(rows[name]) for name in _MARKER_INDEX_COLUMNS})
        .select(
            "*",
            F.posexplode_outer(F.array_compact(rows["trade"])).alias("place", "trade"),
        )
        .select(
            *passthrough_columns,
            *_MARKER_INDEX_COLUMNS,
            is_head.alias("is_head"),
            "trade.*",
        )
    )


def propagate_marker_indices(block_trades: DataFrame) -> DataFrame:
    """Replace per-block marker indices with the minimum across each statement's blocks.

    Expects the materialized output of ``extract_block_trades``.
    """
    min_indices = block_trades.groupBy("statement_id").agg(
        *(F.min(name).alias(name) for name in _MARKER_INDEX_COLUMNS)
    )
    row_bytes = F.octet_length("statement_id") + _BYTES_PER_STATEMENT
    lookup = SkewAwareLookup(materialize(min_indices), ["statement_id"], row_bytes)
    return lookup.join(block_trades.drop(*_MARKER_INDEX_COLUMNS), "inner")


def parse_trade_times(rows: DataFrame) -> DataFrame:
    """Parse the open and close times as timestamps. Unparseable values become null."""
    return rows.withColumns(
        {c: parse_timestamp(F.col(c)) for c in ("open_time", "close_time")}
    )


def parse_trade_numbers(rows: DataFrame) -> DataFrame:
    """Parse volume and profit as decimals. Unparseable values become null.

    Profit may use spaces as thousands separators.
    """
    return rows.withColumns(
        {
            "volume": parse_decimal(F.col("volume"), LOTS),
            "profit": parse_decimal(F.replace("profit", F.lit(" ")), MONEY),
        }
    )


def flag_short_trades(
    trades: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Add ``hold_seconds``, ``is_short`` and ``is_scalping``. Both thresholds are exclusive.

    Reversed or missing timestamps give a hold time of 0 seconds, so the trade counts as a scalp.
    """
    hold_time = F.col("hold_seconds")
    return trades.withColumn("hold_seconds", hold_seconds().cast("double")).withColumns(
        {
            "is_short": hold_time < rules.short_seconds,
            "is_scalping": hold_time < rules.scalp_seconds,
        }
    )


def flag_big_wins(
    trades: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Add ``is_1m_big_win`` for scalps above the profit threshold, scaled for cent accounts."""
    cent_threshold = rules.big_win * rules.cent_factor
    threshold = F.when(F.col("is_cent_account"), cent_threshold).otherwise(
        rules.big_win
    )
    is_big_win = F.col("is_scalping") & (F.col("profit") > threshold)
    return trades.withColumn("is_1m_big_win", is_true(is_big_win))


def _parse_and_flag_trades(closed_trades: DataFrame, rules: ScalpingRules) -> DataFrame:
    return (
        closed_trades.transform(parse_trade_times)
        .transform(parse_trade_numbers)
        .transform(flag_short_trades, rules)
        .transform(flag_big_wins, rules)
        .withColumn("profit_volume", F.when(F.col("profit") > 0, F.col("volume")))
    )


def prepare_trades(
    rows: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Convert statement rows to typed closed trades with scalping flags and ``profit_volume``."""
    require_columns(
        rows, ["statement_id", "row_idx", "platform", "cells", *STATEMENT_FIELDS]
    )
    return _parse_and_flag_trades(extract_closed_trades(rows, rules), rules)


def prepare_extracted_trades(
    marked_rows: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Like ``prepare_trades``, but shuffle-free, for rows with statement-level marker indices."""
    return _parse_and_flag_trades(_filter_closed_trades(marked_rows, rules), rules)


def select_big_win_evidence(trades: DataFrame) -> DataFrame:
    """Return the trades that triggered the big-win rule, with the columns compliance reviews."""
    lineage_columns = [
        c
        for c in ("statement_id", "row_idx", "platform", "login")
        if c in trades.columns
    ]
    # Unlike the big-win flag, the hold-time predicate needs no join and filters before the shuffle.
    return trades.filter(F.col("is_scalping") & F.col("is_1m_big_win")).select(
        *lineage_columns, *STATEMENT_FIELDS, "hold_seconds", "is_cent_account"
    )
