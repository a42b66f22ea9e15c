"""DuckDB SQL equivalents of the ``surveillance`` jobs with default parameters."""

from deskwatch.plans.inputs_sql import (
    CLOSE_DAY,
    CURRENT_TRADES_CTE,
    FLOWS_CTE,
    HOLD_SECONDS,
    IS_FAST,
    IS_ROBOT,
    cash_totals_sql,
    sum_lots_sql,
    sum_money_sql,
    rule_measures_sql,
    share_rule,
)

_SCAN_CTE = f"""{CURRENT_TRADES_CTE},
scan AS (
    SELECT * EXCLUDE (big_wins), {share_rule()} AS rule_a, big_wins > 0 AS rule_b,
           rule_a OR rule_b AS is_scalping
    FROM (SELECT login, symbol, {rule_measures_sql()} FROM current_trades
          WHERE login IS NOT NULL GROUP BY ALL)
)"""

LEDGER_SCAN_SQL = f"WITH {_SCAN_CTE} SELECT * FROM scan"

ROLLING_FLAGS_SQL = f"""
WITH {CURRENT_TRADES_CTE},
dated AS (SELECT *, {CLOSE_DAY} AS closed_on FROM current_trades),
weeks AS (
    SELECT login, trading_day, {rule_measures_sql()}
    FROM (SELECT DISTINCT login, closed_on AS trading_day FROM dated) JOIN dated USING (login)
    WHERE closed_on BETWEEN trading_day - 6 AND trading_day GROUP BY ALL
)
SELECT *, big_wins > 0 OR {share_rule()} AS is_scalping FROM weeks
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {CURRENT_TRADES_CTE},
grid AS (
    SELECT * FROM unnest([60, 120, 180]) s(short_seconds), unnest([10, 20, 30]) c(count_percent),
                  unnest([5, 10, 20]) p(profit_percent)
),
pairs AS (
    SELECT login, symbol, hold_limit, {rule_measures_sql("hold_limit")}
    FROM (SELECT *, unnest([60, 120, 180]) AS hold_limit FROM current_trades)
    WHERE login IS NOT NULL GROUP BY ALL
)
SELECT grid.*, count(login) AS flagged_pairs, count(DISTINCT login) AS flagged_accounts,
       {sum_money_sql("trades_2m_profit")} AS flagged_short_profit
FROM grid LEFT JOIN pairs
  ON hold_limit = short_seconds AND {share_rule("count_percent", "profit_percent")}
GROUP BY ALL
"""

HOLD_PROFILE_SQL = f"""
WITH {CURRENT_TRADES_CTE}
SELECT symbol,
       CASE WHEN ticket_time BETWEEN 0 AND 59 THEN 'under_1m'
            WHEN ticket_time BETWEEN 60 AND 119 THEN 'under_2m'
            WHEN ticket_time BETWEEN 120 AND 180 THEN 'to_3m'
            WHEN ticket_time BETWEEN 181 AND 3599 THEN 'under_1h'
            WHEN ticket_time >= 3600 THEN 'longer' ELSE 'unknown' END AS band,
       count(*) AS trades, count(DISTINCT login) AS accounts,
       {sum_lots_sql("std_lots")} AS total_lots, {sum_money_sql("profit_usd")} AS total_profit,
       count(*) FILTER (profit_usd > 0) / count(*) AS win_rate,
       list_sort(list(profit_usd))[(count(profit_usd) + 1) // 2] AS median_profit,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS trade_share
FROM current_trades GROUP BY symbol, band
"""

WATCHLIST_SQL = f"""
WITH {_SCAN_CTE}, {FLOWS_CTE}
SELECT a.login, account_group,
       (SELECT count(*) FROM scan s WHERE s.login = a.login AND is_scalping) AS scalping_symbols,
       count(*) FILTER ({IS_ROBOT}) AS robot_trades, count(*) FILTER ({IS_FAST}) AS fast_trades,
       {sum_money_sql("profit_usd", IS_FAST)} AS fast_profit,
       (SELECT {sum_money_sql("coalesce(profit, 0) + coalesce(swaps, 0)")} FROM platform_trades p
        WHERE p.login = a.login AND p.cmd <> 6) AS net_profit,
       {cash_totals_sql("f.login = a.login", "distinct_flows")}
FROM accounts a LEFT JOIN current_trades t ON t.login = a.login
WHERE enable = 1 GROUP BY a.login, account_group
"""

WITHDRAWALS_AFTER_WINS_SQL = f"""
WITH {CURRENT_TRADES_CTE}, {FLOWS_CTE}
SELECT flow_id AS withdrawal_id, login, completion_time, usd_amount, count(*) AS big_wins,
       {sum_money_sql("profit_usd")} AS big_win_profit, max(close_time) AS last_win_time
FROM distinct_flows JOIN current_trades USING (login)
WHERE flow = 'withdrawal' AND hold < 60 AND profit_usd > 200
  AND completion_time BETWEEN close_time AND close_time + INTERVAL 72 HOUR
GROUP BY ALL
"""

WITHDRAWAL_TURNOVER_SQL = f"""
WITH {CURRENT_TRADES_CTE}, {FLOWS_CTE},
paired AS (
    SELECT w.flow_id AS withdrawal_id, w.login, w.completion_time, w.usd_amount,
           d.flow_id AS deposit_id, d.completion_time AS deposit_time
    FROM distinct_flows w LEFT JOIN distinct_flows d
      ON d.flow = 'deposit' AND d.login = w.login AND d.completion_time <= w.completion_time
    WHERE w.flow = 'withdrawal' AND w.login IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY w.flow_id
                               ORDER BY d.completion_time DESC, d.flow_id DESC) = 1
)
SELECT p.*, count(ticket) AS trades,
       {sum_lots_sql("std_lots")} AS total_lots, {sum_money_sql("profit_usd")} AS total_profit
FROM paired p LEFT JOIN current_trades t
  ON t.login = p.login AND close_time <= completion_time
 AND close_time > coalesce(deposit_time, TIMESTAMP '-infinity')
GROUP BY ALL
"""

OFF_MARKET_SQL = f"""
WITH {CURRENT_TRADES_CTE}
SELECT ticket, login, t.symbol, cmd, open_time, open_price, low, high,
       (open_price - if(open_price < low, low, high))::DECIMAL(19,6) AS price_gap,
       coalesce((cmd = 1 AND price_gap < 0) OR (cmd = 0 AND price_gap > 0), false)
           AS favours_client,
       profit_usd
FROM current_trades t JOIN (SELECT DISTINCT * FROM minute_bars) b
  ON b.symbol = t.symbol AND bar_time = date_trunc('minute', open_time)
WHERE low IS NOT NULL AND high IS NOT NULL AND (open_price < low OR open_price > high)
"""

MARKOUTS_SQL = f"""
WITH {CURRENT_TRADES_CTE},
marked AS (
    SELECT login, horizon_seconds,
           if(cmd = 1, 1, -1) * 5000 * (low + high - 2 * open_price) / open_price AS markout
    FROM (SELECT *, unnest([60, 120, 180]) AS horizon_seconds FROM current_trades
          WHERE login IS NOT NULL AND open_time IS NOT NULL AND cmd IN (0, 1) AND open_price > 0) t
    LEFT JOIN (SELECT DISTINCT * FROM minute_bars) b ON b.symbol = t.symbol
         AND bar_time = date_trunc('minute', open_time + to_seconds(horizon_seconds))
)
SELECT login, horizon_seconds, count(*) AS trades, count(markout) AS priced_trades,
       avg(markout) AS avg_markout_bps, avg((markout > 0)::INT) AS favourable_share
FROM marked GROUP BY ALL
"""

RULE_BACKTEST_SQL = f"""
WITH known AS (
    SELECT t.*, {HOLD_SECONDS} AS hold FROM trade_ledger t
    JOIN account_reviews r ON r.login = t.login AND t.recorded_at <= r.reviewed_at
    WHERE NOT EXISTS (FROM trade_ledger later WHERE later.ticket = t.ticket
                      AND later.recorded_at > t.recorded_at AND later.recorded_at <= r.reviewed_at)
    QUALIFY row_number() OVER (PARTITION BY ticket, recorded_at) = 1
),
flags AS (
    SELECT login, bool_or({share_rule()}) AS rule_a, bool_or(big_wins > 0) AS rule_b
    FROM (SELECT login, symbol, {rule_measures_sql()} FROM known GROUP BY ALL) GROUP BY login
),
outcomes AS (
    SELECT abusive, unnest(['rule_a', 'rule_b', 'is_scalping']) AS rule_name,
           unnest([rule_a, rule_b, rule_a OR rule_b]) IS TRUE AS flagged
    FROM account_reviews LEFT JOIN flags USING (login) WHERE abusive IS NOT NULL
)
SELECT rule_name, count(*) FILTER (flagged AND abusive) AS true_positives,
       count(*) FILTER (flagged AND NOT abusive) AS false_positives,
       count(*) FILTER (NOT flagged AND abusive) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT abusive) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
FROM (VALUES ('rule_a'), ('rule_b'), ('is_scalping')) rules (rule_name)
LEFT JOIN outcomes USING (rule_name) GROUP BY rule_name
"""
