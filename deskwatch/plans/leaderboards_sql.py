"""DuckDB reference queries for the ``leaderboards`` jobs with default parameters.

The queries cannot read workbooks directly, so those that need them require two additional views:
``workbook_files`` (file_path, status) and ``workbook_rows`` (file_path and the snapshot columns).
"""

from deskwatch.plans.inputs_sql import CLOSE_DAY, IS_FAST, IN_REPORT_DAY

LATEST_MAILS_CTE = """
newest_mails AS (
    SELECT *, received_time::DATE AS received_date,
           count(*) OVER (PARTITION BY mailbox, received_time::DATE) AS matching_mails,
           list_filter(attachments, lambda a: a.file_name LIKE '%.xlsx')[1] AS workbook
    FROM mail_messages
    WHERE contains(subject, 'All-client') AND lower(sender) = 'reports@riskfeed.example'
    QUALIFY row_number() OVER (PARTITION BY mailbox, received_time::DATE
                               ORDER BY received_time DESC, message_id) = 1
)"""

_IS_INCLUDED_SERVER = "coalesce(sid, '') NOT IN ('mt4_3', 'mt5_1')"
_FAST_SUMS = """
    sum(std_lots)::DECIMAL(28,4) AS total_lots,
    sum(profit_usd)::DECIMAL(28,2) AS total_profit_usd"""

FAST_TOTALS_SQL = f"""
SELECT login, business_group, count(*) AS trade_count, {_FAST_SUMS}
FROM trade_ledger WHERE {IS_FAST} AND close_time {IN_REPORT_DAY} GROUP BY ALL
"""

MORNING_BOARDS_SQL = f"""
WITH {LATEST_MAILS_CTE},
entries AS (
    SELECT unnest(['snapshot_lots', 'snapshot_profit']) AS board, sid, login, account_group,
           volume_lots::DECIMAL(28,4) AS lots, net_profit::DECIMAL(28,2) AS profit
    FROM newest_mails JOIN workbook_rows r ON r.file_path = workbook.file_path
    WHERE received_date = DATE '2025-09-22' AND {_IS_INCLUDED_SERVER}
    UNION ALL
    SELECT unnest(['fast_lots', 'fast_profit']), NULL, login, business_group, total_lots,
           total_profit_usd
    FROM ({FAST_TOTALS_SQL})
)
SELECT board,
       row_number() OVER (PARTITION BY board ORDER BY if(board LIKE '%lots', lots, profit) DESC,
                          sid, login, account_group, lots, profit)::INT AS board_rank,
       * EXCLUDE (board)
FROM entries QUALIFY board_rank <= if(board LIKE 'fast%', 10, 20)
"""

LATEST_ATTACHMENTS_SQL = f"""
WITH {LATEST_MAILS_CTE},
picks AS (
    SELECT *, list_filter(attachments, lambda a: ends_with(a.file_name, suffix))[1] AS pick
    FROM (SELECT *, unnest(['.csv', '.xlsx']) AS suffix FROM newest_mails)
)
SELECT mailbox, received_date, suffix, message_id, received_time, pick.file_name, pick.file_path
FROM picks WHERE pick.file_name IS NOT NULL
"""

DELIVERY_AUDIT_SQL = f"""
WITH {LATEST_MAILS_CTE},
calendar AS (
    SELECT mailbox, unnest(generate_series(min(received_time)::DATE, max(received_time)::DATE,
                                           INTERVAL 1 DAY))::DATE AS received_date
    FROM mail_messages GROUP BY mailbox
)
SELECT mailbox, received_date, coalesce(matching_mails, 0) AS matching_mails, message_id,
       CASE WHEN message_id IS NULL THEN 'no_mail'
            WHEN workbook.file_name IS NULL THEN 'no_attachment'
            ELSE coalesce(f.status, 'unreadable') END AS status,
       CASE WHEN f.status = 'ok'
            THEN (SELECT count(*) FROM workbook_rows r WHERE r.file_path = f.file_path)
       END AS row_count
FROM calendar LEFT JOIN newest_mails USING (mailbox, received_date)
LEFT JOIN workbook_files f ON f.file_path = workbook.file_path
"""

SNAPSHOT_BOARDS_SQL = f"""
SELECT snapshot_date, board,
       row_number() OVER (PARTITION BY snapshot_date, board
                          ORDER BY if(board = 'lots', volume_lots, net_profit) DESC,
                          sid, login, account_group, volume_lots, net_profit)::INT AS board_rank,
       sid, login, account_group, volume_lots, net_profit
FROM (SELECT *, unnest(['lots', 'profit']) AS board FROM client_snapshot WHERE {_IS_INCLUDED_SERVER})
QUALIFY board_rank <= 20
"""

FAST_BOARDS_SQL = f"""
WITH summary AS (
    SELECT {CLOSE_DAY} AS trading_day, login, business_group, {_FAST_SUMS}
    FROM trade_ledger WHERE {IS_FAST} AND close_time IS NOT NULL GROUP BY ALL
)
SELECT trading_day, board,
       row_number() OVER (PARTITION BY trading_day, board
                          ORDER BY if(board = 'lots', total_lots, total_profit_usd) DESC,
                          login, business_group)::INT AS board_rank,
       login, business_group, total_lots, total_profit_usd
FROM (SELECT *, unnest(['lots', 'profit']) AS board FROM summary) QUALIFY board_rank <= 10
"""

STREAKS_SQL = f"""
WITH listed AS (
    SELECT board, login, trading_day, min(board_rank) AS best,
           trading_day - row_number() OVER (PARTITION BY board, login ORDER BY trading_day)::INT
               AS streak
    FROM ({FAST_BOARDS_SQL}) WHERE login IS NOT NULL GROUP BY board, login, trading_day
)
SELECT board, login, min(trading_day) AS first_day, max(trading_day) AS last_day,
       count(*)::INT AS days, min(best) AS best_rank
FROM listed GROUP BY board, login, streak
"""

SNAPSHOT_CHANGES_SQL = """
WITH daily AS (
    SELECT snapshot_date, sid, login, sum(volume_lots)::DECIMAL(28,4) AS volume_lots,
           sum(net_profit)::DECIMAL(28,2) AS net_profit
    FROM (SELECT DISTINCT * FROM client_snapshot WHERE login IS NOT NULL) GROUP BY ALL
)
SELECT *, lag(snapshot_date) OVER listings AS previous_date,
       (volume_lots - lag(volume_lots) OVER listings)::DECIMAL(28,4) AS lots_change,
       (net_profit - lag(net_profit) OVER listings)::DECIMAL(28,2) AS profit_change
FROM daily WINDOW listings AS (PARTITION BY sid, login ORDER BY snapshot_date)
"""
