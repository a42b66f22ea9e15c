"""DuckDB reference query for the ``followup`` job with default parameters.

Requires a ``workbook_rows`` view containing the rows of the CSV attachments.
"""

from deskwatch.plans.inputs_sql import IS_FAST
from deskwatch.plans.leaderboards_sql import LATEST_MAILS_CTE
from deskwatch.plans.statement_archive_sql import CASE_SUMMARY_SQL

FOLLOWUP_SQL = f"""
WITH {LATEST_MAILS_CTE},
fast AS (
    SELECT received_date, login, business_group, sum(std_lots) AS lots, sum(profit_usd) AS profit
    FROM (SELECT DISTINCT received_date FROM newest_mails) JOIN trade_ledger
      ON close_time BETWEEN received_date - INTERVAL 15 HOUR AND received_date + INTERVAL 9 HOUR
    WHERE {IS_FAST} GROUP BY ALL
),
entries AS (
    SELECT received_date AS report_date, unnest(['snapshot_lots', 'snapshot_profit']) AS board,
           sid, login, account_group, volume_lots AS lots, net_profit AS profit
    FROM newest_mails JOIN workbook_rows r
      ON r.file_path = list_filter(attachments, lambda a: a.file_name LIKE '%.csv')[1].file_path
    WHERE coalesce(sid, '') NOT IN ('mt4_3', 'mt5_1')
    UNION ALL
    SELECT received_date, unnest(['fast_lots', 'fast_profit']), NULL, * EXCLUDE (received_date)
    FROM fast
),
newest AS (
    SELECT login, statement_id, issued_at, flagged_symbols, big_wins FROM ({CASE_SUMMARY_SQL})
    JOIN (SELECT DISTINCT statement_id, issued_at FROM statement_rows) USING (statement_id)
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY issued_at DESC, statement_id DESC) = 1
)
SELECT report_date, board,
       row_number() OVER (PARTITION BY report_date, board
                          ORDER BY if(board LIKE '%lots', lots, profit) DESC,
                          sid, login, account_group, lots, profit)::INT AS board_rank,
       sid, login, account_group, lots::DECIMAL(28,4) AS lots, profit::DECIMAL(28,2) AS profit,
       statement_id, issued_at, flagged_symbols, big_wins,
       CASE WHEN statement_id IS NULL THEN 'no_statement'
            WHEN flagged_symbols > 0 THEN 'scalping' ELSE 'clear' END AS status
FROM entries LEFT JOIN newest USING (login) QUALIFY board_rank <= if(board LIKE 'fast%', 10, 20)
"""
