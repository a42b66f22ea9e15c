"""DuckDB reference queries for the ``ledger_upkeep`` jobs with default parameters."""

from deskwatch.plans.inputs_sql import (
    CURRENT_TRADES_CTE,
    IS_ROBOT,
    sum_lots_sql,
    sum_money_sql,
)

EXTRACT_TOTALS_SQL = f"""
SELECT strftime(close_time, '%Y%m')::INT AS close_month, business_group, count(*) AS row_count,
       count(*) FILTER ({IS_ROBOT}) AS robot_rows,
       count(*) FILTER (comment IS NULL) AS null_comments,
       count(*) FILTER (comment = '') AS empty_comments,
       {sum_lots_sql("lots")} AS total_lots, {sum_money_sql("profit_usd")} AS total_profit,
       min(close_time) AS first_close, max(close_time) AS last_close
FROM trade_ledger WHERE close_time IS NOT NULL GROUP BY ALL
"""

MONTH_TOTALS_SQL = f"""
SELECT strftime(close_time, '%Y%m')::INT AS close_month, count(*) AS row_count,
       count(DISTINCT ticket) AS tickets,
       {sum_lots_sql("lots")} AS total_lots, {sum_money_sql("profit_usd")} AS total_profit,
       min(close_time) AS first_close, max(close_time) AS last_close
FROM trade_ledger GROUP BY ALL
"""

CURRENT_TRADES_SQL = (
    f"WITH {CURRENT_TRADES_CTE} SELECT * EXCLUDE (hold) FROM current_trades"
)

QUALITY_COUNTS_SQL = """
WITH counts AS (
    SELECT count(*) FILTER (login IS NULL) AS missing_login,
           count(login) FILTER (login NOT IN (SELECT login FROM accounts)) AS unknown_login,
           count(*) FILTER (open_time IS NULL OR close_time IS NULL) AS missing_time,
           count(*) FILTER (close_time < open_time) AS reversed_times,
           count(*) FILTER (ticket_time <> date_diff('second', open_time, close_time))
               AS wrong_ticket_time,
           count(*) FILTER (lots IS NULL OR std_lots IS NULL OR profit_usd IS NULL)
               AS missing_amount,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_ledger)) AS repeated_row,
           count(*) FILTER (recorded_at < latest) AS superseded,
           count(*) AS total_rows
    FROM (SELECT *, max(recorded_at) OVER (PARTITION BY ticket) AS latest FROM trade_ledger)
)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)
"""
