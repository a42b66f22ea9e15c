"""DuckDB reference query for ``range_sync`` after a full sync from the default report start."""

from deskwatch.plans.inputs_sql import FROM_REPORT_START, sum_money_sql

DAILY_CONTROL_TOTALS_SQL = f"""
SELECT source_table, (moment - INTERVAL 9 HOUR)::DATE AS trading_day, count(*) AS row_count,
       count(DISTINCT login) AS accounts, {sum_money_sql("usd")} AS total_usd
FROM (
    SELECT 'trade_ledger', close_time, login, profit_usd FROM trade_ledger
    UNION ALL SELECT 'deposits', completion_time, login, usd_amount FROM deposits
    UNION ALL SELECT 'withdrawals', completion_time, login, usd_amount FROM withdrawals
) copied (source_table, moment, login, usd)
WHERE moment {FROM_REPORT_START} GROUP BY ALL
"""
