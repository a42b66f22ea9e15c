"""DuckDB reference queries for the ``risk`` jobs with default parameters."""

from deskwatch.plans.inputs_sql import (
    CLOSE_DAY,
    COMPLETION_DAY,
    CURRENT_TRADES_CTE,
    FLOWS_CTE,
    IS_ROBOT,
    sum_lots_sql,
    sum_money_sql,
)

_RETRACEMENT_CTES = """
extremes AS (
    SELECT s.symbol, open_time, close_time, count(*) AS bars,
           min(low) AS lowest, max(high) AS highest
    FROM (SELECT *,
                 unnest(generate_series(open_time::DATE, close_time::DATE, INTERVAL 1 DAY)) AS day
          FROM (SELECT DISTINCT symbol, open_time, close_time FROM trade_ledger)) s
    JOIN (SELECT DISTINCT * FROM minute_bars) b
      ON b.symbol = s.symbol AND bar_time::DATE = day AND bar_time BETWEEN open_time AND close_time
    GROUP BY ALL
),
retraced AS (
    SELECT *, coalesce(bars, 0) AS bar_count,
           CASE WHEN bars IS NULL THEN 0 WHEN cmd = 1 THEN open_price - lowest
                ELSE highest - open_price END::DECIMAL(19,6) AS retracement
    FROM trade_ledger LEFT JOIN extremes USING (symbol, open_time, close_time)
)"""

RETRACEMENT_SQL = f"""
WITH {_RETRACEMENT_CTES} SELECT ticket, recorded_at, symbol, cmd, bar_count, retracement FROM retraced
"""

LOT_SIZE_STATS_SQL = f"""
WITH {_RETRACEMENT_CTES}
SELECT lots, count(profit_usd) AS trade_count, {sum_money_sql("profit_usd")} AS total_profit,
       avg(profit_usd) AS avg_profit, avg(retracement) AS avg_retracement,
       count(*) FILTER (profit_usd > 0) / count(*) AS win_rate
FROM retraced WHERE {IS_ROBOT} AND lots IS NOT NULL GROUP BY lots
"""

DAILY_BALANCE_SQL = f"""
WITH {CURRENT_TRADES_CTE}, {FLOWS_CTE},
days AS (
    SELECT login, trading_day, {sum_money_sql("usd_amount", "flow = 'deposit'")} AS deposited,
           {sum_money_sql("usd_amount", "flow = 'withdrawal'")} AS withdrawn,
           {sum_money_sql("profit_usd")} AS profit
    FROM (SELECT login, {CLOSE_DAY} AS trading_day, profit_usd FROM current_trades
          UNION ALL BY NAME
          SELECT login, {COMPLETION_DAY} AS trading_day, flow, usd_amount FROM distinct_flows)
    WHERE login IS NOT NULL AND trading_day IS NOT NULL GROUP BY ALL
)
SELECT *, (deposited - withdrawn + profit)::DECIMAL(28,2) AS net_change,
       (sum(deposited - withdrawn + profit) OVER (PARTITION BY login ORDER BY trading_day))
           ::DECIMAL(28,2) AS running_change
FROM days
"""

DRAWDOWN_SQL = f"""
WITH {CURRENT_TRADES_CTE},
curve AS (
    SELECT *, sum(coalesce(profit_usd, 0)) OVER (PARTITION BY login ORDER BY close_time) AS point
    FROM current_trades WHERE login IS NOT NULL AND close_time IS NOT NULL
),
falls AS (
    SELECT *, greatest(max(point) OVER (PARTITION BY login ORDER BY close_time), 0) - point AS fall
    FROM curve
)
SELECT login, count(*) AS trades, {sum_money_sql("profit_usd")} AS total_profit,
       greatest(max(point), 0)::DECIMAL(28,2) AS peak_profit,
       max(fall)::DECIMAL(28,2) AS max_drawdown,
       first(close_time ORDER BY fall DESC, close_time) FILTER (fall > 0) AS trough_time
FROM falls GROUP BY login
"""

PEAK_POSITIONS_SQL = f"""
WITH {CURRENT_TRADES_CTE},
positions AS (SELECT * FROM current_trades WHERE std_lots > 0 AND open_time < close_time),
at_each_open AS (
    SELECT login, moment, sum(std_lots) AS open_lots, count(*) AS open_trades
    FROM (SELECT DISTINCT login, open_time AS moment FROM positions) JOIN positions USING (login)
    WHERE open_time <= moment AND moment < close_time GROUP BY ALL
)
SELECT login, max(open_lots)::DECIMAL(28,4) AS peak_lots,
       first(moment ORDER BY open_lots DESC, moment) AS peak_time, max(open_trades) AS peak_trades
FROM at_each_open GROUP BY login
"""

HOURLY_EXPOSURE_SQL = f"""
WITH {CURRENT_TRADES_CTE},
spanned AS (
    SELECT *, unnest(range(date_trunc('hour', open_time), close_time, INTERVAL 1 HOUR)) AS at_hour
    FROM current_trades WHERE cmd IN (0, 1) AND symbol IS NOT NULL AND std_lots IS NOT NULL
)
SELECT symbol, at_hour, count(*) AS open_trades,
       {sum_lots_sql("std_lots", "cmd = 1")} AS long_lots, {sum_lots_sql("std_lots", "cmd = 0")} AS short_lots,
       {sum_lots_sql("if(cmd = 1, std_lots, -std_lots)")} AS net_lots
FROM spanned WHERE open_time <= at_hour GROUP BY ALL
"""

DAILY_RANGES_SQL = """
SELECT symbol, bar_time::DATE AS bar_date, count(DISTINCT bar_time) AS bar_count,
       min(low) AS low, max(high) AS high
FROM minute_bars GROUP BY ALL
"""

# Also requires ``indexed_bars``, a snapshot of the minute bars taken at indexing time.
CHANGED_BAR_DAYS_SQL = f"""
WITH differing AS (
    (FROM minute_bars EXCEPT ALL FROM indexed_bars)
    UNION ALL (FROM indexed_bars EXCEPT ALL FROM minute_bars)
),
changed AS (SELECT DISTINCT symbol, bar_time::DATE AS bar_date FROM differing),
indexed AS (SELECT DISTINCT symbol, bar_time::DATE AS bar_date, true AS known FROM indexed_bars),
ranges AS ({DAILY_RANGES_SQL})
SELECT symbol, bar_date,
       CASE WHEN known IS NULL THEN 'new' WHEN bar_count IS NULL THEN 'withdrawn'
            ELSE 'corrected' END AS change,
       coalesce(bar_count, 0) AS bar_count, low, high
FROM changed LEFT JOIN indexed USING (symbol, bar_date) LEFT JOIN ranges USING (symbol, bar_date)
"""

VALUED_POSITIONS_SQL = f"""
WITH {CURRENT_TRADES_CTE},
used AS (
    SELECT *, if(cmd = 1, std_lots, -std_lots)::DECIMAL(28,4) AS signed_lots FROM current_trades
    WHERE cmd IN (0, 1) AND std_lots > 0
      AND COLUMNS(['login', 'symbol', 'open_price', 'open_time', 'close_time']) IS NOT NULL
),
point_values AS (
    SELECT symbol, sum(abs(profit_usd))::DOUBLE
               / nullif(sum(abs((close_price - open_price) * signed_lots)), 0) AS point_value
    FROM used WHERE profit_usd IS NOT NULL AND close_price IS NOT NULL GROUP BY symbol
),
held AS (
    FROM (SELECT *, unnest(range(open_time::DATE + TIME '09:00', close_time, INTERVAL 1 DAY))
                        AS cut_time
          FROM used)
    WHERE open_time <= cut_time
),
marks AS (
    SELECT DISTINCT symbol, bar_time AS mark_time, (low::DECIMAL(19,6) + high) * 0.5 AS mark
    FROM minute_bars WHERE low IS NOT NULL AND high IS NOT NULL
)
SELECT login, h.symbol, cut_time, count(*) AS open_trades, {sum_lots_sql("signed_lots")} AS net_lots,
       mark_time, mark::DECIMAL(19,7) AS mark, point_value,
       point_value * sum(signed_lots * (mark - open_price))::DOUBLE AS floating_profit
FROM held h
ASOF LEFT JOIN marks m ON h.symbol = m.symbol AND cut_time > mark_time
LEFT JOIN point_values p ON p.symbol = h.symbol
GROUP BY login, h.symbol, cut_time, mark_time, mark, point_value
"""
