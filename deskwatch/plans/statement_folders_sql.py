"""DuckDB SQL equivalents of the ``statement_folders`` jobs with default parameters.

SQL cannot parse the files, so these queries expect the parsed rows in ``statement_rows`` and a
``statement_statuses`` view (file_name, layout, status, missing_columns).
"""

from deskwatch.plans.statement_archive_sql import FULL_REPORT_SQL

MT4_REPORT_SQL = (
    f"SELECT * EXCLUDE (platform) FROM ({FULL_REPORT_SQL}) WHERE platform = 'mt4'"
)

MT5_REPORT_SQL = f"""
SELECT * EXCLUDE (platform, profit_long_percent, profit_short_percent, trades_long_percent,
                  trades_short_percent)
FROM ({FULL_REPORT_SQL}) WHERE platform = 'mt5'
"""

FILE_STATUS_SQL = f"""
SELECT s.*, CASE WHEN status = 'ok' THEN coalesce(sum(total_trades), 0)::BIGINT END AS trades,
       CASE WHEN status = 'ok' THEN count(statement_id) END AS symbols,
       CASE WHEN status = 'ok' THEN count(*) FILTER (is_scalping) END AS flagged_symbols
FROM statement_statuses s LEFT JOIN ({FULL_REPORT_SQL}) ON statement_id = file_name
GROUP BY file_name, layout, status, missing_columns
"""
