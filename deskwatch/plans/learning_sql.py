"""DuckDB reference queries for the model-independent columns of the ``learning`` jobs."""

from deskwatch.plans.inputs_sql import CURRENT_TRADES_CTE, IS_ROBOT

ACCOUNT_ROLES_SQL = """
SELECT login,
       CASE WHEN abusive IS NULL THEN 'unlabelled'
            WHEN reviewed_at < '2025-10-10' THEN 'train' ELSE 'test' END AS role,
       abusive
FROM accounts FULL JOIN account_reviews USING (login)
"""

TRADE_ROLES_SQL = f"""
WITH {CURRENT_TRADES_CTE}
SELECT ticket, login,
       CASE WHEN coalesce(comment, '') = '' THEN 'unlabelled'
            WHEN close_time < '2025-10-10' THEN 'train' ELSE 'test' END AS role,
       CASE WHEN comment <> '' THEN {IS_ROBOT} END AS is_robot
FROM current_trades WHERE close_time IS NOT NULL
"""

STYLE_FEATURES_SQL = f"""
WITH {CURRENT_TRADES_CTE}
SELECT login, count(*) FILTER (ticket_time < 120) / count(*) AS short_share,
       count(*) FILTER (profit_usd > 0) / count(*) AS win_rate,
       count(*) FILTER ({IS_ROBOT}) / count(*) AS robot_share,
       avg(ln(1 + ticket_time)) AS log_hold, avg(ln(std_lots)) AS log_lots
FROM current_trades WHERE login IS NOT NULL AND ticket_time >= 0 AND std_lots > 0
GROUP BY login HAVING count(*) >= 5
"""
