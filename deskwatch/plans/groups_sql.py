"""DuckDB reference queries for the ``groups`` jobs with default parameters."""

from deskwatch.plans.inputs_sql import CURRENT_TRADES_CTE, sum_lots_sql, sum_money_sql

IN_GROUP = "enable = 1 AND account_group ILIKE '%HD'"
ACCOUNTS_WITH_ORDERS = (
    "accounts a LEFT JOIN platform_trades t ON t.login = a.login AND cmd <> 6"
)

_IS_RECENT = "close_time BETWEEN TIMESTAMP '2025-10-20 00:00:00' AND TIMESTAMP '2025-10-20 23:59:59'"
PNL_AGGREGATES = f"""
    {sum_lots_sql("volume * 0.01")} AS total_lot,
    {sum_money_sql("profit")} AS total_profit, {sum_money_sql("swaps")} AS total_swaps,
    {sum_money_sql("coalesce(profit, 0) + coalesce(swaps, 0)")} AS net_profit,
    {sum_money_sql("profit", _IS_RECENT)} AS recent_week_net_profit"""

GROUP_PNL_SQL = f"SELECT a.login, {PNL_AGGREGATES} FROM {ACCOUNTS_WITH_ORDERS} WHERE {IN_GROUP} GROUP BY ALL"

GROUP_TRADES_SQL = f"""
SELECT * FROM platform_trades
WHERE cmd <> 6 AND login IN (SELECT login FROM accounts WHERE {IN_GROUP})
"""

INACTIVE_ACCOUNTS_SQL = f"""
SELECT a.login, account_group, count(ticket) AS balance_entries, {sum_money_sql("profit")} AS balance_total
FROM accounts a LEFT JOIN platform_trades t ON t.login = a.login AND cmd = 6
WHERE {IN_GROUP}
  AND NOT EXISTS (SELECT 1 FROM platform_trades o WHERE o.login = a.login AND o.cmd <> 6)
GROUP BY ALL
"""

_LEVEL_TOTALS = f"""count(DISTINCT login) AS accounts,
    count(DISTINCT login) FILTER (ticket IS NOT NULL) AS traded_accounts, {PNL_AGGREGATES}"""

GROUP_ROLLUP_SQL = f"""
WITH orders AS (
    SELECT a.login, account_group, upper(right(account_group, 2)) AS suffix, t.* EXCLUDE (login)
    FROM {ACCOUNTS_WITH_ORDERS} WHERE enable = 1
)
SELECT 'group' AS level, suffix, account_group, {_LEVEL_TOTALS} FROM orders GROUP BY ALL
UNION ALL SELECT 'suffix', suffix, NULL, {_LEVEL_TOTALS} FROM orders GROUP BY suffix
UNION ALL SELECT 'all', NULL, NULL, {_LEVEL_TOTALS} FROM orders
"""

WEEKLY_PNL_SQL = f"""
WITH weeks AS (
    SELECT a.login, date_trunc('week', close_time)::DATE AS week_start, count(*) AS trades,
           {sum_lots_sql("volume * 0.01")} AS week_lot,
           {sum_money_sql("profit")} AS week_profit, {sum_money_sql("swaps")} AS week_swaps
    FROM {ACCOUNTS_WITH_ORDERS}
    WHERE {IN_GROUP} AND close_time > TIMESTAMP '1970-01-01' GROUP BY ALL
)
SELECT *, (sum(week_profit + week_swaps) OVER (PARTITION BY login ORDER BY week_start))
              ::DECIMAL(28,2) AS running_net_profit
FROM weeks
"""

GROUP_HISTORY_SQL = f"""
WITH {CURRENT_TRADES_CTE},
marked AS (
    SELECT *, business_group IS DISTINCT FROM
              lag(business_group) OVER (PARTITION BY login ORDER BY close_time, ticket) AS moved
    FROM current_trades
    WHERE login IS NOT NULL AND close_time IS NOT NULL AND business_group IS NOT NULL
),
numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY login ORDER BY close_time, ticket))::INT
                  AS period_no
    FROM marked
)
SELECT login, period_no, business_group, min(close_time) AS valid_from,
       lead(min(close_time)) OVER (PARTITION BY login ORDER BY period_no) AS valid_to,
       count(*) AS trades
FROM numbered GROUP BY login, period_no, business_group
"""
