"""DuckDB SQL for the exact values that the jobs in ``estimates`` approximate."""

from deskwatch.plans.inputs_sql import CLOSE_DAY, IS_FAST, IS_ROBOT

ACTIVE_ACCOUNTS_SQL = f"""
WITH active AS (
    SELECT DISTINCT login, {CLOSE_DAY} AS day,
           unnest(['all', if({IS_ROBOT}, 'robot', NULL), if({IS_FAST}, 'fast', NULL)]) AS segment
    FROM trade_ledger WHERE login IS NOT NULL
)
SELECT segment, trading_day, count(*) FILTER (day = trading_day) AS day_accounts,
       count(DISTINCT login) AS week_accounts
FROM (SELECT DISTINCT segment, day AS trading_day FROM active) JOIN active USING (segment)
WHERE day BETWEEN trading_day - 6 AND trading_day GROUP BY ALL
"""

SORTED_HOLDS_SQL = """
SELECT symbol, strftime(close_time, '%Y%m')::INT AS close_month,
       list_sort(list(ticket_time)) AS holds
FROM trade_ledger WHERE close_time IS NOT NULL AND ticket_time >= 0 GROUP BY ALL
"""

COMMENT_COUNTS_SQL = """
SELECT lower(comment) AS signature, count(*) AS trade_count
FROM trade_ledger WHERE comment <> '' GROUP BY ALL
"""

FAMILY_LOGINS_SQL = r"""
SELECT lower(regexp_extract(comment, '^\p{L}+')) AS family, list(DISTINCT login) AS logins
FROM trade_ledger WHERE login IS NOT NULL AND family <> '' GROUP BY ALL
"""
