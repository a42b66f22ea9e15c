"""DuckDB SQL fragments shared by the reference queries."""

IS_ROBOT = "comment LIKE '期迹%'"
IS_FAST = "std_lots BETWEEN 0.1 AND 50 AND ticket_time BETWEEN 0 AND 180"
IN_REPORT_DAY = (
    "BETWEEN TIMESTAMP '2025-09-21 09:00:00' AND TIMESTAMP '2025-09-22 09:00:00'"
)
FROM_REPORT_START = ">= TIMESTAMP '2025-09-21 09:00:00'"
CLOSE_DAY = "(close_time - INTERVAL 9 HOUR)::DATE"
COMPLETION_DAY = "(completion_time - INTERVAL 9 HOUR)::DATE"
HOLD_SECONDS = "greatest(coalesce(date_diff('second', open_time, close_time), 0), 0)"

CURRENT_TRADES_CTE = f"""
current_trades AS (
    SELECT *, {HOLD_SECONDS} AS hold FROM trade_ledger
    QUALIFY row_number() OVER (PARTITION BY ticket ORDER BY recorded_at DESC) = 1
)"""

FLOWS_CTE = """
flows AS (
    SELECT * FROM (
        SELECT 'deposit' AS flow, deposit_id AS flow_id, * EXCLUDE (deposit_id) FROM deposits
        UNION ALL
        SELECT 'withdrawal', withdrawal_id, * EXCLUDE (withdrawal_id) FROM withdrawals
    ) WHERE account_type = 1 AND completion_time IS NOT NULL
),
distinct_flows AS (SELECT DISTINCT * FROM flows)"""


def sum_money_sql(amount: str, where: str = "true") -> str:
    """Build a filtered sum of a money expression, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(28,2)"


def sum_lots_sql(amount: str, where: str = "true") -> str:
    """Build a filtered sum of a lot expression, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(28,4)"


def cash_totals_sql(predicate: str, flows: str = "flows") -> str:
    """Build ``total_deposit`` and ``total_withdraw`` subqueries over matching flows.

    ``predicate`` can reference the flows table by the alias ``f``.
    """
    return f"""
    (SELECT {sum_money_sql("usd_amount")} FROM {flows} f WHERE flow = 'deposit' AND {predicate})
        AS total_deposit,
    (SELECT {sum_money_sql("usd_amount")} FROM {flows} f WHERE flow = 'withdrawal' AND {predicate})
        AS total_withdraw"""


def share_rule(count_percent: str = "20", profit_percent: str = "10") -> str:
    """Build the predicate on short-duration trades' count and profit shares, in whole percents."""
    return f"""(100 * short_trades_2m >= {count_percent} * total_trades AND CASE
        WHEN total_profit = 0 THEN trades_2m_profit > 0
        ELSE 100 * trades_2m_profit * sign(total_profit) >= {profit_percent} * abs(total_profit)
    END)"""


def rule_measures_sql(short_seconds: str = "120") -> str:
    """Build the scalping rule aggregates over ledger rows with a ``hold`` column."""
    return f"""
    count(*) AS total_trades, {sum_money_sql("profit_usd")} AS total_profit,
    count(*) FILTER (hold < {short_seconds}) AS short_trades_2m,
    {sum_money_sql("profit_usd", f"hold < {short_seconds}")} AS trades_2m_profit,
    count(*) FILTER (hold < 60 AND profit_usd > 200) AS big_wins"""
