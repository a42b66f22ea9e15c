"""DuckDB reference queries for the ``robots`` jobs with default parameters."""

from deskwatch.plans.inputs_sql import (
    CLOSE_DAY,
    COMPLETION_DAY,
    CURRENT_TRADES_CTE,
    FLOWS_CTE,
    FROM_REPORT_START,
    IS_ROBOT,
    IN_REPORT_DAY,
    cash_totals_sql,
    sum_lots_sql,
    sum_money_sql,
)

_ROBOT_TRADES_CTE = f"""
robot_trades AS (
    SELECT *, {CLOSE_DAY} AS trading_day FROM trade_ledger
    WHERE {IS_ROBOT} AND close_time IS NOT NULL
),
report_trades AS (SELECT * FROM robot_trades WHERE close_time {IN_REPORT_DAY})"""

_TOTALS = f"{sum_lots_sql('lots')} AS total_lots, {sum_money_sql('profit_usd')} AS total_profit"
_FIRST_GROUP = """
    first(business_group ORDER BY close_time, open_time NULLS LAST, business_group NULLS LAST)"""
_LISTING_COLUMNS = """login, open_time, cmd, symbol, lots, open_price, close_time, close_price,
    business_group, profit_usd AS profit, comment"""
_COHORT_FILTER = (
    f"completion_time {IN_REPORT_DAY} AND login IN (SELECT login FROM report_trades)"
)

ACTIVITY_TOTALS_SQL = f"""
WITH {_ROBOT_TRADES_CTE}, {FLOWS_CTE}
SELECT {_TOTALS}, {cash_totals_sql(_COHORT_FILTER)} FROM report_trades
"""

LOGIN_ACTIVITY_SQL = f"""
WITH {FLOWS_CTE},
commented AS (SELECT * FROM trade_ledger WHERE comment <> '' AND close_time {FROM_REPORT_START}),
recent_flows AS (SELECT * FROM flows WHERE completion_time {FROM_REPORT_START}),
logins AS (SELECT login FROM commented UNION SELECT login FROM recent_flows)
SELECT l.login, count(ticket) AS trade_count, {_TOTALS}, {_FIRST_GROUP} AS business_group,
       {cash_totals_sql("f.login = l.login", "recent_flows")}
FROM logins l LEFT JOIN commented c ON c.login = l.login
WHERE l.login IS NOT NULL GROUP BY l.login
"""

TRADES_BY_COMMENT_SQL = f"""
SELECT {_LISTING_COLUMNS} FROM trade_ledger WHERE {IS_ROBOT} AND close_time {FROM_REPORT_START}
"""

COMMENTED_TRADES_SQL = f"""
SELECT {_LISTING_COLUMNS} FROM trade_ledger
WHERE login IS NOT NULL AND comment <> '' AND close_time {FROM_REPORT_START}
"""

ROBOT_LEADERBOARDS_SQL = f"""
WITH {_ROBOT_TRADES_CTE},
summary AS (
    SELECT login, {_TOTALS}, count(*) AS trade_count, {_FIRST_GROUP} AS business_group
    FROM report_trades WHERE login IS NOT NULL GROUP BY login
)
SELECT 'lots' AS board, row_number() OVER (ORDER BY total_lots DESC, login)::INT AS board_rank, *
FROM summary QUALIFY board_rank <= 30
UNION ALL
SELECT 'profit', row_number() OVER (ORDER BY total_profit DESC, login)::INT AS board_rank, *
FROM summary QUALIFY board_rank <= 30
"""

COHORT_CASH_FLOWS_SQL = (
    f"WITH {_ROBOT_TRADES_CTE}, {FLOWS_CTE} SELECT * FROM flows WHERE {_COHORT_FILTER}"
)

LOGIN_CASH_FLOWS_SQL = f"""
WITH {FLOWS_CTE} SELECT * FROM flows WHERE login IS NOT NULL AND completion_time {FROM_REPORT_START}
"""

ACCOUNT_SUMMARY_SQL = f"""
WITH {_ROBOT_TRADES_CTE}, {FLOWS_CTE}
SELECT login, {_TOTALS}, count(*) AS trade_count, {_FIRST_GROUP} AS business_group,
       min(close_time) AS first_close, max(close_time) AS last_close,
       {cash_totals_sql("f.login = t.login")}
FROM robot_trades t WHERE login IS NOT NULL GROUP BY login
"""

DAY_TOTALS_SQL = f"""
WITH {_ROBOT_TRADES_CTE}
SELECT trading_day, login, {_TOTALS}, count(*) AS trade_count
FROM robot_trades WHERE login IS NOT NULL GROUP BY ALL
"""

_DAILY_COHORT_FILTER = f"""{COMPLETION_DAY} = t.trading_day AND EXISTS (
    SELECT 1 FROM robot_trades r WHERE r.login = f.login AND r.trading_day = t.trading_day)"""

DAILY_RUNS_SQL = f"""
WITH {_ROBOT_TRADES_CTE}, {FLOWS_CTE}
SELECT trading_day, count(DISTINCT login) AS accounts, count(*) AS trade_count, {_TOTALS},
       {cash_totals_sql(_DAILY_COHORT_FILTER)}
FROM robot_trades t GROUP BY trading_day
"""

RESTATEMENT_SQL = f"""
WITH {_ROBOT_TRADES_CTE},
timed AS (SELECT *, recorded_at < trading_day + INTERVAL 34 HOUR AS on_time FROM robot_trades)
SELECT trading_day, login, count(*) FILTER (on_time) AS published_trades,
       {sum_lots_sql("lots", "on_time")} AS published_lots,
       {sum_money_sql("profit_usd", "on_time")} AS published_profit, count(*) AS trade_count, {_TOTALS}
FROM timed WHERE login IS NOT NULL GROUP BY ALL HAVING NOT bool_and(on_time)
"""

_FAMILY_FILTER = (
    "EXISTS (SELECT 1 FROM signed s WHERE s.login = f.login AND s.family = t.family)"
)

FAMILY_REPORT_SQL = rf"""
WITH {FLOWS_CTE},
signed AS (SELECT *, lower(regexp_extract(comment, '^\p{{L}}+')) AS family FROM trade_ledger)
SELECT family, count(DISTINCT login) AS accounts, count(*) AS trade_count, {_TOTALS},
       count(*) FILTER (profit_usd > 0) / count(*) AS win_rate, {cash_totals_sql(_FAMILY_FILTER)}
FROM signed t WHERE family <> '' GROUP BY family
"""

WEEKLY_RETENTION_SQL = f"""
WITH {_ROBOT_TRADES_CTE},
weeks AS (
    SELECT DISTINCT login, date_trunc('week', trading_day)::DATE AS monday
    FROM robot_trades WHERE login IS NOT NULL
),
starts AS (
    SELECT login, min(monday) AS first_week,
           count(*) OVER (PARTITION BY min(monday)) AS cohort_accounts
    FROM weeks GROUP BY login
)
SELECT first_week, ((monday - first_week) // 7)::INT AS weeks_since, count(*) AS active_accounts,
       cohort_accounts, count(*) / cohort_accounts AS retention
FROM weeks JOIN starts USING (login) GROUP BY first_week, weeks_since, cohort_accounts
"""

ADOPTION_EFFECT_SQL = f"""
WITH {CURRENT_TRADES_CTE}, {FLOWS_CTE},
adoptions AS (
    SELECT login, min(close_time) AS adopted_at FROM current_trades WHERE {IS_ROBOT} GROUP BY login
),
events AS (
    SELECT login, close_time AS moment, ticket, std_lots, profit_usd FROM current_trades
    UNION ALL BY NAME
    SELECT login, completion_time AS moment, usd_amount FROM distinct_flows WHERE flow = 'deposit'
),
near AS (
    SELECT *, moment < adopted_at AS early FROM events JOIN adoptions USING (login)
    WHERE moment >= adopted_at - INTERVAL 7 DAY AND moment < adopted_at + INTERVAL 7 DAY
)
SELECT login, adopted_at,
       count(ticket) FILTER (early) AS trades_before,
       count(ticket) FILTER (NOT early) AS trades_after,
       {sum_lots_sql("std_lots", "early")} AS lots_before, {sum_lots_sql("std_lots", "NOT early")} AS lots_after,
       {sum_money_sql("profit_usd", "early")} AS profit_before,
       {sum_money_sql("profit_usd", "NOT early")} AS profit_after,
       {sum_money_sql("usd_amount", "early")} AS deposit_before,
       {sum_money_sql("usd_amount", "NOT early")} AS deposit_after
FROM near GROUP BY ALL
"""

DOUBLING_RUNS_SQL = f"""
WITH {CURRENT_TRADES_CTE},
marked AS (
    SELECT *, lots IS DISTINCT FROM
              2 * lag(lots) OVER (PARTITION BY login, symbol ORDER BY open_time, ticket) AS breaks
    FROM current_trades
    WHERE {IS_ROBOT} AND login IS NOT NULL AND symbol IS NOT NULL AND open_time IS NOT NULL
      AND lots > 0
),
numbered AS (
    SELECT *, sum(breaks::INT) OVER (PARTITION BY login, symbol ORDER BY open_time, ticket) AS run
    FROM marked
)
SELECT arg_min(ticket, lots) AS first_ticket, login, symbol, min(open_time) AS started_at,
       count(*) AS trades, min(lots) AS first_lots, max(lots) AS last_lots,
       {sum_money_sql("profit_usd")} AS total_profit
FROM numbered GROUP BY login, symbol, run HAVING count(*) >= 3
"""
