"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Jobs that write (the enriched table, cycles, rebuilds, appends, state updates)
write below the shared checkpoint folder of the session, in a new folder per run,
and return what they wrote read back. Everything else returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.operators import enrich as en
from dexlens.operators import mev, quality, reports, tokens, wallets
from dexlens.operators.normalize import normalize_swaps as _normalize_swaps
from dexlens.operators.normalize import prepare_trades as _prepare_trades
from dexlens.operators.normalize import time_window as _time_window
from dexlens.plans import batch, cycles, staging, summaries, tables
from dexlens.session import scratch_path
from dexlens.sources import candles
from dexlens.sources.tables import read_candle_pages, read_first_trades, read_swaps, read_trades

# Parameters of the example runs below; callers of the operators pass their own.
EXAMPLE_WINDOW = ("2025-02-15 23:55:00", "2025-02-16 00:05:00")
EXAMPLE_DAY = "2025-02-16"
EXAMPLE_REBUILD = ["2025-02-16", "2025-02-17"]
EXAMPLE_REPORT_DAYS = ("2025-02-15", "2025-02-19")
EXAMPLE_GROUPS = 8
EXAMPLE_OVERLAP = (("2025-02-14 00:00:00", "2025-02-17 00:00:00"), ("2025-02-16 00:00:00", "2025-02-21 00:00:00"))


# Inputs and their slices.

def time_window(spark: SparkSession, source: str) -> DataFrame:
    start, end = EXAMPLE_WINDOW
    return _time_window(read_trades(spark, source), start, end)


def normalize_swaps(spark: SparkSession, source: str) -> DataFrame:
    return _normalize_swaps(read_swaps(spark, source))


def prepare_trades(spark: SparkSession, source: str) -> DataFrame:
    return _prepare_trades(read_trades(spark, source))


# Prices.

def decode_candles(spark: SparkSession, source: str) -> DataFrame:
    return candles.decode_candles(read_candle_pages(spark, source))


def minute_prices(spark: SparkSession, source: str) -> DataFrame:
    return candles.minute_prices(read_candle_pages(spark, source))


def candle_page_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Quarantined pages, written apart from the decoded candles and read back."""
    out = scratch_path(spark, "candle_quarantine")
    pages = read_candle_pages(spark, source)
    candles.candle_page_quarantine(pages).write.parquet(f"{out}/quarantine")
    candles.decode_candles(pages).write.parquet(f"{out}/candles")
    return spark.read.parquet(f"{out}/quarantine")


def sol_price_daily(spark: SparkSession, source: str) -> DataFrame:
    return reports.sol_price_daily(candles.minute_prices(read_candle_pages(spark, source)))


def price_gaps(spark: SparkSession, source: str) -> DataFrame:
    prices = candles.minute_prices(read_candle_pages(spark, source))
    return quality.price_gaps(read_trades(spark, source), prices)


# First trades.

def first_trades(spark: SparkSession, source: str) -> DataFrame:
    return tokens.first_trades(read_swaps(spark, source))


def replay_first_trade_dict(spark: SparkSession, source: str) -> DataFrame:
    return tokens.replay_first_trade_dict(read_swaps(spark, source), read_first_trades(spark, source))


def new_tokens(spark: SparkSession, source: str) -> DataFrame:
    """The daily first-trade update for one example day, appended to a copy of the stored table."""
    state = scratch_path(spark, "first_trades")
    tables.init_state(read_first_trades(spark, source), state)
    day = dt.date.fromisoformat(EXAMPLE_DAY)
    return cycles.add_new_tokens(spark, source, state, [day])


def stale_first_trades(spark: SparkSession, source: str) -> DataFrame:
    return tokens.stale_first_trades(read_swaps(spark, source), read_first_trades(spark, source))


# Enrichment steps.

def attach_reserves(spark: SparkSession, source: str) -> DataFrame:
    return en.attach_reserves(read_trades(spark, source), read_swaps(spark, source))


def trade_ids(spark: SparkSession, source: str) -> DataFrame:
    m = en.matched_trades(read_trades(spark, source), read_swaps(spark, source))
    return m.select("signature", "coin", "direction", "slot", "tx_idx", "raydium_market_id", "transaction_id")


def scale_units(spark: SparkSession, source: str) -> DataFrame:
    return en.scale_units(read_trades(spark, source), read_swaps(spark, source))


def price_impact(spark: SparkSession, source: str) -> DataFrame:
    return en.price_impact(read_trades(spark, source), read_swaps(spark, source))


def usdt_valuation(spark: SparkSession, source: str) -> DataFrame:
    inputs = batch.load_inputs(spark, source)
    m = en.add_metrics(en.matched_trades(inputs.trades, inputs.swaps))
    m = en.add_values(m, batch.price_table(inputs.pages))
    return m.select("signature", "coin", "direction", "slot", "tx_idx", "raydium_market_id",
                    "sol_price", "usdt_amount", "liquidity_before", "liquidity_after")


def attach_first_trade(spark: SparkSession, source: str) -> DataFrame:
    inputs = batch.load_inputs(spark, source)
    dictionary = batch.first_trade_table(tokens.replay_first_trade_dict(inputs.swaps, inputs.known))
    return en.join_first_trades(_prepare_trades(inputs.trades), dictionary).select(
        "signature", "coin", "direction", "slot", "tx_idx", "signing_wallet",
        "token_first_trade_time_utc", "token_first_trade_dt",
    )


def _enriched(spark: SparkSession, source: str) -> DataFrame:
    return batch.build_enriched(batch.load_inputs(spark, source))


def _base(spark: SparkSession, source: str) -> DataFrame:
    """Enriched rows without sandwich labels and first trades, for reports that use neither."""
    return batch.enriched_base(batch.load_inputs(spark, source))


def _labelled(spark: SparkSession, source: str) -> DataFrame:
    """Enriched rows with sandwich labels, for reports that use no first trades."""
    return mev.label_mev(_base(spark, source).repartitionByRange("slot"))


def _matched(spark: SparkSession, source: str) -> DataFrame:
    return en.matched_trades(read_trades(spark, source), read_swaps(spark, source))


# The enriched table and its maintenance.

def enriched_trades(spark: SparkSession, source: str) -> DataFrame:
    """The enriched table over the whole input, written partitioned by date and read back."""
    return batch.enriched_trades(spark, source, scratch_path(spark, "enriched"))


def enrich_window(spark: SparkSession, source: str) -> DataFrame:
    """Consecutive daily cycles over the input's whole span; the union of what they appended."""
    target, state = scratch_path(spark, "enriched"), scratch_path(spark, "first_trades")
    tables.init_state(read_first_trades(spark, source), state)
    lo, hi = cycles.input_span(spark, source)
    return cycles.backfill(spark, source, target, state, lo, hi)


def incremental_append(spark: SparkSession, source: str) -> DataFrame:
    """Two overlapping cycles into one table; the final table holds every row once."""
    target, state = scratch_path(spark, "enriched"), scratch_path(spark, "first_trades")
    tables.init_state(read_first_trades(spark, source), state)
    prices = batch.price_table(tables.materialize(candles.minute_prices(read_candle_pages(spark, source))))
    for start, end in EXAMPLE_OVERLAP:
        cycles.enrich_window(spark, source, target, state, start, end, prices=prices)
    return batch.read_enriched(spark, target)


def rebuild_days(spark: SparkSession, source: str) -> DataFrame:
    """Writes the whole table, then rebuilds two days in place; returns those days' content."""
    target = scratch_path(spark, "enriched")
    batch.enriched_trades(spark, source, target)
    return cycles.rebuild_days(spark, source, target, EXAMPLE_REBUILD)


def stage_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    """Stores the clean raw tables and counts their rows per date."""
    location = scratch_path(spark, "staged")
    return staging.stage_raw_tables(spark, source, location, staging.table_names(location), EXAMPLE_GROUPS)


def duplicate_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Keys stored more than once in a freshly written enriched table (empty when correct)."""
    table = enriched_trades(spark, source)
    return quality.duplicate_keys(table).select("transaction_id", F.col("copies").cast("long"))


# Sandwiches.

def sandwiches(spark: SparkSession, source: str) -> DataFrame:
    return mev.find_sandwiches(_matched(spark, source))


def coin_range_report(spark: SparkSession, source: str) -> DataFrame:
    """Stores daily summaries of the enriched rows and answers a range of days from them."""
    path = scratch_path(spark, "summaries")
    summaries.store_summaries(_base(spark, source), path)
    return summaries.coin_range_report(spark, path, *EXAMPLE_REPORT_DAYS)


def multi_victim_sandwiches(spark: SparkSession, source: str) -> DataFrame:
    return mev.multi_victim_sandwiches(en.add_metrics(_matched(spark, source)))


def sandwich_listing(spark: SparkSession, source: str) -> DataFrame:
    return mev.sandwich_listing(en.add_metrics(_matched(spark, source)))


def sandwich_victims(spark: SparkSession, source: str) -> DataFrame:
    return mev.sandwich_victims(_matched(spark, source))


def sandwich_legs(spark: SparkSession, source: str) -> DataFrame:
    return mev.sandwich_legs(_matched(spark, source))


def mev_labels(spark: SparkSession, source: str) -> DataFrame:
    return mev.mev_labels(_matched(spark, source))


def sandwich_chains(spark: SparkSession, source: str) -> DataFrame:
    return mev.sandwich_chains(_matched(spark, source))


def sandwich_profit(spark: SparkSession, source: str) -> DataFrame:
    return mev.sandwich_profit(_base(spark, source)).select(*mev.PROFIT_COLUMNS)


def sandwich_pool_daily(spark: SparkSession, source: str) -> DataFrame:
    return mev.sandwich_pool_daily(_base(spark, source))


def attacker_summary(spark: SparkSession, source: str) -> DataFrame:
    return mev.attacker_summary(_base(spark, source))


def stored_mev_report(spark: SparkSession, source: str) -> DataFrame:
    """Writes the enriched table, then reports attackers per day from a few of its dates alone."""
    target = scratch_path(spark, "enriched")
    batch.enriched_trades(spark, source, target)
    return mev.attacker_daily(batch.read_stored_days(spark, target, *EXAMPLE_REPORT_DAYS))


def victim_summary(spark: SparkSession, source: str) -> DataFrame:
    return mev.victim_summary(_base(spark, source))


def victim_loss_estimate(spark: SparkSession, source: str) -> DataFrame:
    return mev.victim_loss_estimate(_base(spark, source))


def victim_loss_daily(spark: SparkSession, source: str) -> DataFrame:
    return mev.victim_loss_daily(_base(spark, source))


def attacker_wallet_clusters(spark: SparkSession, source: str) -> DataFrame:
    return mev.attacker_wallet_clusters(_matched(spark, source))


def mev_daily_share(spark: SparkSession, source: str) -> DataFrame:
    return reports.mev_daily_share(_labelled(spark, source))


def attacker_fee_premium(spark: SparkSession, source: str) -> DataFrame:
    return reports.attacker_fee_premium(_labelled(spark, source))


# Data quality.

def trades_without_swap(spark: SparkSession, source: str) -> DataFrame:
    return quality.trades_without_swap(read_trades(spark, source), read_swaps(spark, source))


def swaps_without_trade(spark: SparkSession, source: str) -> DataFrame:
    return quality.swaps_without_trade(read_trades(spark, source), read_swaps(spark, source))


def multi_swap_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.multi_swap_keys(read_trades(spark, source), read_swaps(spark, source))


def non_sol_pairs(spark: SparkSession, source: str) -> DataFrame:
    return quality.non_sol_pairs(read_swaps(spark, source))


def zero_reserve_swaps(spark: SparkSession, source: str) -> DataFrame:
    return quality.zero_reserve_swaps(read_swaps(spark, source))


def reserve_continuity_breaks(spark: SparkSession, source: str) -> DataFrame:
    return quality.reserve_continuity_breaks(read_trades(spark, source), read_swaps(spark, source))


def duplicate_trade_rows(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_trade_rows(read_trades(spark, source))


def direction_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return quality.direction_anomalies(read_swaps(spark, source))


# Reports.

def coin_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    return reports.coin_daily_summary(_base(spark, source))


def top_coins_daily(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_coins_daily(_base(spark, source))


def market_minute_ohlc(spark: SparkSession, source: str) -> DataFrame:
    return reports.market_minute_ohlc(_base(spark, source))


def pool_liquidity_daily(spark: SparkSession, source: str) -> DataFrame:
    return reports.pool_liquidity_daily(_base(spark, source))


def wallet_activity(spark: SparkSession, source: str) -> DataFrame:
    return reports.wallet_activity(_labelled(spark, source))


def wallet_token_pnl(spark: SparkSession, source: str) -> DataFrame:
    return reports.wallet_token_pnl(read_trades(spark, source))


def realized_gains(spark: SparkSession, source: str) -> DataFrame:
    return wallets.realized_gains(read_trades(spark, source))


def launch_snipers(spark: SparkSession, source: str) -> DataFrame:
    inputs = batch.load_inputs(spark, source)
    dictionary = batch.first_trade_table(tokens.replay_first_trade_dict(inputs.swaps, inputs.known))
    return wallets.launch_snipers(inputs.trades, dictionary)


def token_launch_cohort(spark: SparkSession, source: str) -> DataFrame:
    inputs = batch.load_inputs(spark, source)
    dictionary = tokens.replay_first_trade_dict(inputs.swaps, inputs.known)
    return reports.token_launch_cohort(batch.build_enriched(inputs), dictionary)


def token_age_volume(spark: SparkSession, source: str) -> DataFrame:
    return reports.token_age_volume(_enriched(spark, source))


def whale_trades(spark: SparkSession, source: str) -> DataFrame:
    return reports.whale_trades(_labelled(spark, source))


def high_slippage_trades(spark: SparkSession, source: str) -> DataFrame:
    return reports.high_slippage_trades(_labelled(spark, source))


def price_impact_by_size(spark: SparkSession, source: str) -> DataFrame:
    return reports.price_impact_by_size(_base(spark, source))


def hourly_volume_rollup(spark: SparkSession, source: str) -> DataFrame:
    return reports.hourly_volume_rollup(_base(spark, source))


def gas_fee_stats(spark: SparkSession, source: str) -> DataFrame:
    return reports.gas_fee_stats(read_trades(spark, source))


def cross_pool_arbitrage(spark: SparkSession, source: str) -> DataFrame:
    trades = read_trades(spark, source)
    return reports.cross_pool_arbitrage(en.matched_trades(trades, read_swaps(spark, source)), trades)


def approx_distinct_wallets(spark: SparkSession, source: str) -> DataFrame:
    return reports.approx_distinct_wallets(read_trades(spark, source))


def slippage_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return reports.slippage_quantiles(_base(spark, source))


def heavy_hitter_wallets(spark: SparkSession, source: str) -> DataFrame:
    return reports.heavy_hitter_wallets(read_trades(spark, source))


# Streams. Each reads its inputs as streams to the end (availableNow), then drains
# the windows the watermark has not passed, and returns the resulting table.

def _streams(spark: SparkSession, source: str):
    from dexlens import schemas
    from dexlens.sources.tables import stream_table

    return (
        stream_table(spark, source, "trades", schemas.TRADES),
        stream_table(spark, source, "swaps", schemas.SWAPS),
    )


def stream_enriched(spark: SparkSession, source: str) -> DataFrame:
    from dexlens.streaming import jobs

    work = scratch_path(spark, "stream_enriched")
    state, target = f"{work}/first_trades", f"{work}/enriched"
    inputs = batch.load_inputs(spark, source)
    tables.init_state(inputs.known, state)
    handler = jobs.EnrichWindows(lambda: batch.price_table(read_candle_pages(spark, source)), state, target)
    trades, swaps = _streams(spark, source)
    query = jobs.enrich_stream(trades, swaps, handler, f"{work}/checkpoint")
    query.awaitTermination()
    jobs.drain_windows(inputs.trades, inputs.swaps, query, handler)
    return batch.read_enriched(spark, target)


def stream_matched_trades(spark: SparkSession, source: str) -> DataFrame:
    """Both tables read as streams and then declared finished."""
    from dexlens.streaming import matching

    work = scratch_path(spark, "stream_matches")
    query = matching.match_stream(*_streams(spark, source), f"{work}/matches", f"{work}/checkpoint")
    query.awaitTermination()
    matching.finish_matches(read_trades(spark, source), query, f"{work}/matches")
    return matching.read_matches(spark, f"{work}/matches")


def stream_sandwich_alerts(spark: SparkSession, source: str) -> DataFrame:
    from dexlens.streaming import jobs

    work = scratch_path(spark, "stream_sandwiches")
    target = f"{work}/alerts"
    handler = jobs.SandwichAlerts(target)
    trades, swaps = _streams(spark, source)
    query = jobs.enrich_stream(trades, swaps, handler, f"{work}/checkpoint")
    query.awaitTermination()
    jobs.drain_windows(read_trades(spark, source), read_swaps(spark, source), query, handler)
    return tables.read_or_empty(spark, target, mev_schema()).select(*mev.SANDWICH_COLUMNS)


def mev_schema():
    """Schema of the stored sandwich alerts: the listing's columns and the victim's UTC date."""
    from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

    types = {"slot": LongType(), "victim_tx_idx": LongType()}
    fields = [StructField(c, types.get(c, StringType())) for c in mev.SANDWICH_COLUMNS]
    return StructType(fields + [StructField("block_date_utc", DateType())])


def _first_trade_streams(spark: SparkSession, source: str, with_alerts: bool):
    from dexlens import schemas
    from dexlens.sources.tables import stream_table
    from dexlens.streaming import jobs

    work = scratch_path(spark, "stream_first_trades")
    state, alerts = f"{work}/first_trades", (f"{work}/alerts" if with_alerts else None)
    tables.init_state(read_first_trades(spark, source), state)
    query = jobs.first_trades_stream(stream_table(spark, source, "swaps", schemas.SWAPS), state,
                                     f"{work}/checkpoint", alerts)
    query.awaitTermination()
    jobs.drain_first_trades(read_swaps(spark, source), query, state, alerts)
    return state, alerts


def stream_first_trades(spark: SparkSession, source: str) -> DataFrame:
    state, _ = _first_trade_streams(spark, source, with_alerts=False)
    return tokens.listed_first_trades(tables.read_state(spark, state))


def stream_new_token_alerts(spark: SparkSession, source: str) -> DataFrame:
    _, alerts = _first_trade_streams(spark, source, with_alerts=True)
    return spark.read.parquet(alerts).select("coin", "first_swap_time", "raydium_market_id", "quote_side_sol")


def stream_minute_volume(spark: SparkSession, source: str) -> DataFrame:
    from dexlens import schemas
    from dexlens.sources.tables import stream_table
    from dexlens.streaming import jobs

    work = scratch_path(spark, "stream_minute_volume")
    target = f"{work}/volume"
    query = jobs.minute_volume_stream(stream_table(spark, source, "trades", schemas.TRADES), target,
                                      f"{work}/checkpoint")
    query.awaitTermination()
    jobs.drain_minute_volume(read_trades(spark, source), query, target)
    return spark.read.parquet(target).select("minute", "coin", "trades", "buys", "wallets", "sol_volume", "coin_volume")


def stream_minute_prices(spark: SparkSession, source: str) -> DataFrame:
    from dexlens import schemas
    from dexlens.sources.tables import stream_table
    from dexlens.streaming import jobs

    work = scratch_path(spark, "stream_minute_prices")
    state = f"{work}/prices"
    query = jobs.price_stream(stream_table(spark, source, "candle_pages", schemas.CANDLE_PAGES, 4), state,
                              f"{work}/quarantine", f"{work}/checkpoint")
    query.awaitTermination()
    return jobs.read_prices(spark, state)
