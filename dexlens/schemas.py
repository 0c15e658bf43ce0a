"""Declared schemas of the inputs and of the enriched output table.

Inputs are always read with these schemas, never inferred, so a changed source
fails loudly instead of silently changing column types.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    types = {
        "string": StringType(),
        "long": LongType(),
        "double": DoubleType(),
        "int": IntegerType(),
        "timestamp": TimestampType(),
        "date": DateType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


SWAPS = _struct(
    "block_time timestamp, signature string, raydium_market_id string, base_coin string,"
    " quote_coin string, direction string, base_pool_balance_before long,"
    " base_pool_balance_after long, quote_pool_balance_before long, quote_pool_balance_after long"
)

TRADES = _struct(
    "block_time timestamp, signature string, signing_wallet string, coin string, direction string,"
    " slot long, tx_idx long, coin_amount long, lamports long, provided_gas_fee long,"
    " provided_gas_limit long, fee long, consumed_gas long"
)

TRADE_COLUMNS = [f.name for f in TRADES.fields]

FIRST_TRADES = _struct("coin string, token_first_trade_time_utc string, token_first_trade_dt date")

CANDLE_PAGES = _struct(
    "page_id long, fetched_at timestamp, symbol string, start_ms long, end_ms long, body string"
)

MINUTE_PRICES = _struct("minute timestamp, sol_price double")

ENRICHED = _struct(
    "transaction_id string, block_date_utc date, block_time_utc string, block_time_gtm3 string,"
    " signature string, signing_wallet string, coin string, raydium_market_id string, slot long,"
    " tx_idx long, direction string, coin_amount double, sol_amount double, provided_gas_fee long,"
    " provided_gas_limit long, fee double, consumed_gas long, quote_pool_balance_before double,"
    " quote_pool_balance_after double, base_pool_balance_before double,"
    " base_pool_balance_after double, price_before_deal double, price_after_deal double,"
    " slippage_perc double, sol_price double, usdt_amount double, liquidity_before double,"
    " liquidity_after double, token_first_trade_dt date, token_first_trade_time_utc string,"
    " mev_transactio_flg int, mev_victim_flg int, mev_type string"
)

ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]
