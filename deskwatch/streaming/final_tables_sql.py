"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from deskwatch.plans.groups_sql import ACCOUNTS_WITH_ORDERS, IN_GROUP, PNL_AGGREGATES
from deskwatch.plans.inputs_sql import (
    CLOSE_DAY,
    COMPLETION_DAY,
    FLOWS_CTE,
    HOLD_SECONDS,
    IS_FAST,
    IS_ROBOT,
    sum_lots_sql,
    sum_money_sql,
    share_rule,
)
from deskwatch.plans.leaderboards_sql import LATEST_MAILS_CTE
from deskwatch.plans.robots_sql import DAY_TOTALS_SQL
from deskwatch.plans.statement_archive_sql import FULL_REPORT_SQL

PUBLISHED_DAYS_SQL = f"""
SELECT * FROM ({DAY_TOTALS_SQL})
WHERE trading_day + INTERVAL 34 HOUR
      <= (SELECT max(close_time) FROM trade_ledger WHERE {IS_ROBOT} AND login IS NOT NULL)
"""

FAST_DAY_TOTALS_SQL = f"""
SELECT {CLOSE_DAY} AS trading_day, login, business_group, count(*) AS trade_count,
       {sum_lots_sql("std_lots")} AS total_lots, sum(profit_usd)::DECIMAL(28,2) AS total_profit_usd
FROM trade_ledger WHERE {IS_FAST} AND close_time IS NOT NULL GROUP BY ALL
"""

BIG_WIN_ALERTS_SQL = f"""
SELECT ticket, login, account_group, symbol, close_time, {HOLD_SECONDS}::DOUBLE AS hold_seconds, profit_usd,
       recorded_at
FROM trade_ledger LEFT JOIN accounts USING (login) WHERE {HOLD_SECONDS} < 60 AND profit_usd > 200
QUALIFY row_number() OVER (PARTITION BY ticket ORDER BY recorded_at) = 1
"""

SCALPING_STATE_SQL = f"""
WITH so_far AS (
    SELECT login, symbol, recorded_at, count(*) OVER w AS total_trades,
           coalesce(sum(profit_usd) OVER w, 0) AS total_profit,
           count(*) FILTER (hold < 120) OVER w AS short_trades_2m,
           coalesce(sum(profit_usd) FILTER (hold < 120) OVER w, 0) AS trades_2m_profit,
           count(*) FILTER (hold < 60 AND profit_usd > 200) OVER w AS big_wins
    FROM (SELECT *, {HOLD_SECONDS} AS hold FROM trade_ledger WHERE login IS NOT NULL)
    WINDOW w AS (PARTITION BY login, symbol ORDER BY recorded_at)
)
SELECT login, symbol, max(total_trades) AS total_trades, max(short_trades_2m) AS short_trades_2m,
       arg_max(flagged, recorded_at) AS is_scalping,
       min(recorded_at) FILTER (flagged) AS first_flagged_at
FROM (SELECT *, big_wins > 0 OR {share_rule()} AS flagged FROM so_far) GROUP BY ALL
"""

FAST_BURSTS_SQL = f"""
WITH fast AS (
    SELECT *, coalesce(close_time > lag(close_time) OVER (PARTITION BY login ORDER BY close_time)
                                    + INTERVAL 180 SECOND, true) AS starts
    FROM trade_ledger WHERE {IS_FAST} AND login IS NOT NULL AND close_time IS NOT NULL
)
SELECT login, min(close_time) AS first_close, max(close_time) AS last_close,
       count(*) AS trade_count,
       {sum_lots_sql("std_lots")} AS total_lots, {sum_money_sql("profit_usd")} AS total_profit
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY login ORDER BY close_time) AS burst FROM fast)
GROUP BY login, burst
HAVING count(*) >= 3 AND max(close_time) + INTERVAL 63 MINUTE <= (SELECT max(close_time) FROM fast)
"""

STATEMENT_FINDINGS_SQL = f"""
SELECT statement_id, symbol, platform AS layout, total_trades, short_trades_2m, total_profit,
       trades_2m_profit, has_1m_big_win
FROM ({FULL_REPORT_SQL}) WHERE is_scalping
"""

MAIL_SNAPSHOTS_SQL = f"""
WITH {LATEST_MAILS_CTE}
SELECT mailbox, received_date, message_id, r.* EXCLUDE (file_path)
FROM newest_mails JOIN workbook_rows r ON r.file_path = workbook.file_path
"""

ROBOT_DAY_CASH_FLOWS_SQL = f"""
WITH {FLOWS_CTE}
SELECT flow, flow_id, {COMPLETION_DAY} AS trading_day, login, usd_amount, completion_time
FROM distinct_flows f
WHERE EXISTS (SELECT 1 FROM trade_ledger t
              WHERE t.login = f.login AND {IS_ROBOT} AND {CLOSE_DAY} = {COMPLETION_DAY})
"""

LIVE_GROUP_PNL_SQL = f"""
SELECT a.login, count(ticket) AS trades, {PNL_AGGREGATES}
FROM {ACCOUNTS_WITH_ORDERS} WHERE {IN_GROUP} GROUP BY ALL
"""
