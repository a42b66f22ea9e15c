"""DuckDB reference queries for the ``copy_trading`` jobs with default parameters."""

from deskwatch.plans.inputs_sql import CURRENT_TRADES_CTE, sum_money_sql

_LINKS_CTES = """
entries AS (
    SELECT *, count(*) OVER (PARTITION BY login) AS total
    FROM (SELECT DISTINCT login, symbol, cmd, open_time FROM trade_ledger)
    WHERE login IS NOT NULL AND symbol IS NOT NULL AND cmd IS NOT NULL AND open_time IS NOT NULL
),
links AS MATERIALIZED (
    SELECT f.login AS follower, l.login AS leader,
           count(DISTINCT (f.symbol, f.cmd, f.open_time)) AS followed,
           f.total AS follower_entries, l.total AS leader_entries
    FROM entries f JOIN (SELECT *, unnest([0, 1, 2]) AS delay FROM entries) l
      ON f.symbol = l.symbol AND f.cmd = l.cmd AND f.open_time = l.open_time + to_seconds(delay)
    WHERE f.login <> l.login GROUP BY ALL
    HAVING followed >= 5 AND 5 * followed >= greatest(follower_entries, leader_entries)
),
edges AS MATERIALIZED (
    SELECT follower AS here, leader AS there FROM links UNION SELECT leader, follower FROM links
)"""

COPY_LINKS_SQL = f"WITH {_LINKS_CTES} SELECT * FROM links"

RINGS_SQL = f"""
WITH RECURSIVE {_LINKS_CTES}, {CURRENT_TRADES_CTE},
reach AS (
    SELECT here AS login, here AS other FROM edges
    UNION SELECT login, there FROM reach JOIN edges ON here = other
)
SELECT r.login, min(other) AS ring_id, count(DISTINCT other) AS ring_size,
       {sum_money_sql("profit_usd")} AS ring_profit
FROM reach r LEFT JOIN current_trades t ON t.login = r.other GROUP BY r.login
"""

ABUSE_DISTANCE_SQL = f"""
WITH RECURSIVE {_LINKS_CTES},
walks AS (
    SELECT login, 0 AS hops, login AS nearest_source FROM account_reviews WHERE abusive
    UNION
    SELECT there, hops + 1, nearest_source FROM walks JOIN edges ON here = login
    WHERE hops < (SELECT count(DISTINCT here) FROM edges)
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY login ORDER BY hops, nearest_source) = 1
"""
