"""Compute values and labels for the charts of each symbol's buy/sell profit breakdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import format_percent, safe_ratio, format_signed_amount

_SIDE_PROFIT_COLUMNS = {"buy": "total_profit_long", "sell": "total_profit_short"}


def _total_abs_profit() -> Column:
    return F.abs(_SIDE_PROFIT_COLUMNS["buy"]) + F.abs(_SIDE_PROFIT_COLUMNS["sell"])


def _share_terms(side: str) -> tuple[Column, Column]:
    """Return the numerator and denominator of a side's profit share.

    When buy and sell profit net to zero, MT4 charts show shares of 0 and MT5 charts show each
    side's fraction of absolute profit.
    """
    profit = F.col(_SIDE_PROFIT_COLUMNS[side])
    total = F.col("total_profit")
    breakeven_numerator = F.when(F.col("platform") == "mt4", 0).otherwise(F.abs(profit))
    return (
        F.when(total != 0, profit).otherwise(breakeven_numerator),
        F.when(total != 0, total).otherwise(_total_abs_profit()),
    )


def compute_profit_shares(measures: DataFrame) -> DataFrame:
    """Compute each side's pie chart slice (0 to 1) and signed share of total profit per symbol.

    ``measures`` holds the per-symbol measures and ``platform``. The fractions are null when
    both sides have zero profit.
    """
    sides = _SIDE_PROFIT_COLUMNS.items()
    return measures.select(
        "statement_id",
        "symbol",
        "total_profit",
        *(F.col(profit).alias(f"{side}_profit") for side, profit in sides),
        (_total_abs_profit() != 0).alias("has_profit_data"),
        *(
            safe_ratio(F.abs(profit), _total_abs_profit()).alias(f"{side}_slice")
            for side, profit in sides
        ),
        *(
            safe_ratio(*_share_terms(side)).alias(f"{side}_share")
            for side in _SIDE_PROFIT_COLUMNS
        ),
    )


def label_profit_shares(measures: DataFrame) -> DataFrame:
    """Per symbol, slice labels such as ``Buy 150.0% (+30.00)`` and the chart's caption."""
    symbol = F.coalesce("symbol", F.lit(""))
    amounts = {
        side: format_signed_amount(F.col(profit))
        for side, profit in _SIDE_PROFIT_COLUMNS.items()
    }

    def format_label(side: str) -> Column:
        percent = format_percent(*_share_terms(side))
        amount = F.format_string(" (%s)", amounts[side])
        return F.concat(F.lit(f"{side.title()} "), percent, amount).alias(
            f"{side}_label"
        )

    total = format_signed_amount(F.col("total_profit"))
    caption = F.when(
        _total_abs_profit() != 0,
        F.format_string(
            "%s | Total: %s | Buy: %s | Sell: %s", symbol, total, *amounts.values()
        ),
    ).otherwise(F.concat(symbol, F.lit("\nno profit data")))
    return measures.select(
        "statement_id",
        "symbol",
        format_label("buy"),
        format_label("sell"),
        caption.alias("caption"),
    )
