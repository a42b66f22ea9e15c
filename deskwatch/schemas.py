"""Input table schemas and shared decimal types."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
LOTS = DecimalType(18, 4)
PRICE = DecimalType(18, 6)
MONEY_TOTAL = DecimalType(28, 2)
LOTS_TOTAL = DecimalType(28, 4)

_ID = LongType()
_CODE = IntegerType()
_TEXT = StringType()
# Timestamps are in broker time, with second precision and no time zone.
_TIME = TimestampNTZType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_CASH_FLOW_FIELDS = {
    "login": _ID,
    "account_type": _CODE,
    "usd_amount": MONEY,
    "completion_time": _TIME,
}

# The seven trade fields of a raw statement row.
STATEMENT_FIELDS = (
    "ticket",
    "symbol",
    "type",
    "open_time",
    "close_time",
    "volume",
    "profit",
)

TABLE_SCHEMAS = {
    "trade_ledger": _build_schema(
        ticket=_ID,
        login=_ID,
        open_time=_TIME,
        cmd=_CODE,
        symbol=_TEXT,
        lots=LOTS,
        std_lots=LOTS,
        open_price=PRICE,
        close_time=_TIME,
        close_price=PRICE,
        business_group=_TEXT,
        profit_usd=MONEY,
        comment=_TEXT,
        ticket_time=LongType(),
        recorded_at=_TIME,
    ),
    "accounts": _build_schema(login=_ID, enable=_CODE, account_group=_TEXT),
    "deposits": _build_schema(deposit_id=_ID, **_CASH_FLOW_FIELDS),
    "withdrawals": _build_schema(withdrawal_id=_ID, **_CASH_FLOW_FIELDS),
    "platform_trades": _build_schema(
        ticket=_ID,
        login=_ID,
        cmd=_CODE,
        volume=LongType(),
        profit=MONEY,
        swaps=MONEY,
        close_time=_TIME,
    ),
    "statement_rows": _build_schema(
        statement_id=_TEXT,
        row_idx=IntegerType(),
        platform=_TEXT,
        login=_ID,
        issued_at=_TIME,
        cells=ArrayType(_TEXT),
        **dict.fromkeys(STATEMENT_FIELDS, _TEXT),
    ),
    "mail_messages": _build_schema(
        message_id=_ID,
        mailbox=_TEXT,
        subject=_TEXT,
        sender=_TEXT,
        received_time=_TIME,
        attachments=ArrayType(_build_schema(file_name=_TEXT, file_path=_TEXT)),
    ),
    "client_snapshot": _build_schema(
        snapshot_date=DateType(),
        sid=_TEXT,
        login=_ID,
        account_group=_TEXT,
        volume_lots=LOTS,
        net_profit=MONEY,
    ),
    "minute_bars": _build_schema(symbol=_TEXT, bar_time=_TIME, low=PRICE, high=PRICE),
    "account_reviews": _build_schema(
        login=_ID, reviewed_at=_TIME, abusive=BooleanType()
    ),
}


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the missing required columns."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(f"missing required columns: {', '.join(missing_cols)}")
    return df
