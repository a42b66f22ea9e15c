"""DuckDB reference queries for the ``statement_archive`` jobs with default parameters."""

from deskwatch.plans.inputs_sql import (
    HOLD_SECONDS,
    sum_lots_sql,
    sum_money_sql,
    share_rule,
)


def _time(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column},
        '\d{{4}}(\.\d\d\.|-\d\d-|/\d\d/)\d\d ([01]\d|2[0-3]):\d\d(:[0-5]\d)?')
        THEN try_strptime(translate({column}, './', '--'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
    END"""


def _parse_decimal_sql(text: str, scale: int) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast({text} AS DECIMAL(18,{scale})) END"""


_TRADES_CTE = f"""
markers AS (
    SELECT statement_id, min(row_idx) AS marker FROM statement_rows
    WHERE CASE platform
        WHEN 'mt4' THEN len(list_filter(cells, lambda c: c ILIKE '%Closed P/L:%')) > 0
        WHEN 'mt5' THEN len(list_filter(
            [ticket, symbol, type, open_time, close_time, volume, profit],
            lambda c: c ILIKE '%Orders%')) > 0
    END
    GROUP BY ALL
),
typed AS (
    SELECT statement_id, row_idx, platform, login, issued_at, ticket, symbol, type,
           {_time("open_time")} AS open_time, {_time("close_time")} AS close_time,
           {_parse_decimal_sql("volume", 4)} AS volume, {_parse_decimal_sql("replace(profit, ' ', '')", 2)} AS profit
    FROM statement_rows LEFT JOIN markers USING (statement_id)
    WHERE type IN ('buy', 'sell') AND ticket IS NOT NULL
      AND (marker IS NULL OR row_idx <= marker - 2)
),
held AS (
    SELECT *, {HOLD_SECONDS}::DOUBLE AS hold_seconds,
           coalesce(bool_or(symbol ILIKE '%cent%') OVER (PARTITION BY statement_id), false)
               AS is_cent_account
    FROM typed
),
trades AS (
    SELECT *, hold_seconds < 120 AS is_short, hold_seconds < 60 AS is_scalping,
           coalesce(hold_seconds < 60 AND profit > if(is_cent_account, 20000, 200), false)
               AS is_1m_big_win,
           CASE WHEN profit > 0 THEN volume END AS profit_volume
    FROM held
)"""

_MEASURES_CTE = f"""{_TRADES_CTE},
measures AS (
    SELECT statement_id, symbol, platform, count(*) AS total_trades,
           sum(hold_seconds) AS total_holding_seconds, {sum_money_sql("profit")} AS total_profit,
           count(*) FILTER (is_short) AS short_trades_2m,
           count(*) FILTER (is_scalping) AS short_trades_1m,
           {sum_money_sql("profit", "is_short")} AS trades_2m_profit,
           bool_or(is_1m_big_win) AS has_1m_big_win,
           {sum_lots_sql("volume")} AS total_lots, {sum_lots_sql("volume", "is_short")} AS trades_2m_lots,
           {sum_lots_sql("profit_volume")} AS profitable_lots,
           count(*) FILTER (type = 'buy') AS trades_long,
           count(*) FILTER (type = 'sell') AS trades_short,
           {sum_money_sql("profit", "type = 'buy'")} AS total_profit_long,
           {sum_money_sql("profit", "type = 'sell'")} AS total_profit_short,
           {sum_lots_sql("profit_volume", "type = 'buy'")} AS profit_volume_long,
           {sum_lots_sql("profit_volume", "type = 'sell'")} AS profit_volume_short
    FROM trades GROUP BY ALL
)"""

_VERDICTS_CTE = f"""{_MEASURES_CTE},
verdicts AS (
    SELECT statement_id, symbol,
           total_holding_seconds / total_trades AS avg_holding_seconds,
           total_profit::DOUBLE / nullif(total_lots, 0)::DOUBLE AS profit_per_lot,
           short_trades_2m / total_trades AS trades_2m_percent,
           CASE WHEN total_profit <> 0
                    THEN (trades_2m_profit * 100)::DOUBLE / (total_profit * 100)::DOUBLE
                WHEN trades_2m_profit = 0 THEN 0
                ELSE sign(trades_2m_profit) * 'inf'::DOUBLE END AS profit_2m_percent,
           {share_rule()} OR has_1m_big_win AS is_scalping,
           concat_ws(' + ',
               if({share_rule()}, 'hold < 120s & count share >= 20% & profit share >= 10%', NULL),
               if(has_1m_big_win, 'hold < 60s & single profit > 200', NULL)) AS reason
    FROM measures
)"""

_SIDES_CTE = f"""{_MEASURES_CTE},
sides AS (
    SELECT statement_id, symbol, total_profit,
           total_profit_long AS buy_profit, total_profit_short AS sell_profit,
           nullif(abs(buy_profit) + abs(sell_profit), 0) AS pie,
           if(total_profit <> 0, total_profit, pie) AS whole,
           if(total_profit <> 0, buy_profit, if(platform = 'mt4', 0, abs(buy_profit))) AS buy_part,
           if(total_profit <> 0, sell_profit, if(platform = 'mt4', 0, abs(sell_profit)))
               AS sell_part
    FROM measures
)"""

CLOSED_TRADES_SQL = f"""
WITH {_TRADES_CTE}
SELECT statement_id, row_idx, ticket, symbol, type, open_time, close_time, volume, profit,
       hold_seconds, is_short, is_scalping, is_cent_account, is_1m_big_win, profit_volume
FROM trades
"""

BIG_WINS_SQL = f"""
WITH {_TRADES_CTE}
SELECT statement_id, row_idx, platform, login, ticket, symbol, type, open_time, close_time, volume,
       profit, hold_seconds, is_cent_account
FROM trades WHERE is_1m_big_win
"""

SYMBOL_MEASURES_SQL = f"WITH {_MEASURES_CTE} SELECT * EXCLUDE (platform) FROM measures"

VERDICTS_SQL = f"""
WITH {_VERDICTS_CTE}
SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY is_scalping DESC,
              trades_2m_percent DESC, profit_2m_percent DESC, symbol NULLS LAST)::INT AS report_rank
FROM verdicts
"""

FULL_REPORT_SQL = f"""
WITH {_VERDICTS_CTE}
SELECT m.*, v.* EXCLUDE (statement_id, symbol),
       coalesce(total_profit_long::DOUBLE / nullif(total_profit, 0), 0) AS profit_long_percent,
       coalesce(total_profit_short::DOUBLE / nullif(total_profit, 0), 0) AS profit_short_percent,
       trades_long / total_trades AS trades_long_percent,
       trades_short / total_trades AS trades_short_percent
FROM measures m
JOIN verdicts v ON m.statement_id = v.statement_id AND m.symbol IS NOT DISTINCT FROM v.symbol
"""

TOP_SYMBOLS_SQL = f"""
WITH {_MEASURES_CTE}
SELECT statement_id,
       row_number() OVER (PARTITION BY statement_id
                          ORDER BY abs(total_profit) DESC, symbol NULLS LAST)::INT AS symbol_rank,
       symbol, total_trades, total_profit
FROM measures QUALIFY symbol_rank <= 12
"""

PROFIT_SHARES_SQL = f"""
WITH {_SIDES_CTE}
SELECT statement_id, symbol, total_profit, buy_profit, sell_profit,
       pie IS NOT NULL AS has_profit_data,
       abs(buy_profit)::DOUBLE / pie AS buy_slice, abs(sell_profit)::DOUBLE / pie AS sell_slice,
       buy_part::DOUBLE / whole AS buy_share, sell_part::DOUBLE / whole AS sell_share
FROM sides
"""


def _format_signed_sql(amount: str) -> str:
    return f"(if({amount} < 0, '', '+') || {amount})"


def _format_percent_sql(numerator: str) -> str:
    percent_tenths = (
        f"round_even(({numerator} * 100000)::DOUBLE / (whole * 100)::DOUBLE, 0)::BIGINT"
    )
    return f"({percent_tenths} * 0.1)::VARCHAR"


PROFIT_SHARE_LABELS_SQL = f"""
WITH {_SIDES_CTE}
SELECT statement_id, symbol,
       'Buy ' || {_format_percent_sql("buy_part")} || '% (' || {_format_signed_sql("buy_profit")} || ')' AS buy_label,
       'Sell ' || {_format_percent_sql("sell_part")} || '% (' || {_format_signed_sql("sell_profit")} || ')' AS sell_label,
       coalesce(symbol, '') || if(pie IS NULL, chr(10) || 'no profit data',
           ' | Total: ' || {_format_signed_sql("total_profit")} || ' | Buy: ' || {_format_signed_sql("buy_profit")}
           || ' | Sell: ' || {_format_signed_sql("sell_profit")}) AS caption
FROM sides
"""

CASE_SUMMARY_SQL = f"""
WITH {_VERDICTS_CTE},
judged AS (
    SELECT t.*, v.is_scalping AS flagged FROM trades t
    JOIN verdicts v ON t.statement_id = v.statement_id AND t.symbol IS NOT DISTINCT FROM v.symbol
)
SELECT s.statement_id, s.platform, s.login,
       coalesce(bool_or(is_cent_account), false) AS is_cent_account,
       count(row_idx) AS total_trades, {sum_money_sql("profit")} AS total_profit,
       count(DISTINCT [symbol]) FILTER (row_idx IS NOT NULL) AS symbols,
       count(DISTINCT [symbol]) FILTER (flagged) AS flagged_symbols,
       {sum_money_sql("profit", "flagged AND is_short")} AS flagged_short_profit,
       count(*) FILTER (is_1m_big_win) AS big_wins
FROM (SELECT DISTINCT statement_id, platform, login FROM statement_rows) s
LEFT JOIN judged USING (statement_id) GROUP BY ALL
"""

BAD_TIME_CHECK_SQL = f"""
WITH {_VERDICTS_CTE},
marked AS (SELECT *, coalesce(close_time >= open_time, false) AS sound FROM trades),
sound_only AS (
    SELECT statement_id, symbol, count(*) AS all_trades, count(*) FILTER (sound) AS total_trades,
           {sum_money_sql("profit", "sound")} AS total_profit,
           count(*) FILTER (sound AND is_short) AS short_trades_2m,
           {sum_money_sql("profit", "sound AND is_short")} AS trades_2m_profit,
           bool_or(sound AND is_1m_big_win) AS big_win
    FROM marked GROUP BY ALL
)
SELECT s.statement_id, s.symbol, all_trades AS total_trades,
       all_trades - s.total_trades AS doubtful_trades, is_scalping,
       {share_rule()} OR big_win AS is_scalping_without
FROM sound_only s
JOIN verdicts v ON s.statement_id = v.statement_id AND s.symbol IS NOT DISTINCT FROM v.symbol
WHERE all_trades > s.total_trades
"""

TRADE_HISTORY_SQL = f"""
WITH {_TRADES_CTE}
SELECT platform, login, ticket, statement_id, symbol, type, open_time, close_time, volume, profit,
       count(DISTINCT statement_id) OVER (PARTITION BY platform, login, ticket) AS statements
FROM trades
QUALIFY row_number() OVER (PARTITION BY platform, login, ticket
                           ORDER BY issued_at DESC, statement_id DESC, row_idx DESC) = 1
"""
