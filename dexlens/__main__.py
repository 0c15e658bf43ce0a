"""Command line: ``python -m dexlens <command> ...`` (or the same under ``spark-submit``).

    build    --source S --target T                          whole history, partitioned by date
    cycle    --source S --target T --state F --start A --end B [--include-end]
    backfill --source S --target T --state F --start A --end B [--step-hours H]
    rebuild  --source S --target T --dates 2025-02-16,2025-02-17
    report   NAME --source S --out O                         any job of dexlens.plans.runs, written as Parquet
    stored-report NAME --table T --first 2025-02-16 --last 2025-02-17 --out O
             a report from those dates of the stored enriched table, without the raw inputs
    stream   --source S --target T --state F --checkpoint C [--once]
             enrich from the trade and swap streams; --once reads what is there, drains and stops

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
are taken from spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from dexlens.operators import mev, reports
from dexlens.plans import batch, cycles, maintenance, runs, tables
from dexlens.sources import read_first_trades


#: Reports that take the rows of the enriched table.
STORED_REPORTS = {f.__name__: f for f in (
    mev.find_sandwiches, mev.sandwich_listing, mev.sandwich_profit, mev.sandwich_pool_daily, mev.attacker_daily, mev.attacker_summary,
    mev.victim_summary, mev.victim_loss_daily, reports.coin_daily_summary, reports.top_coins_daily, reports.market_minute_ohlc,
    reports.pool_liquidity_daily, reports.mev_daily_share, reports.attacker_fee_premium,
)}


def _jobs() -> dict:
    return {n: f for n, f in inspect.getmembers(runs, inspect.isfunction)
            if not n.startswith("_") and f.__module__ == runs.__name__ and n != "mev_schema"}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="dexlens")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("build", "cycle", "backfill", "rebuild", "repair"):
        c = sub.add_parser(name)
        c.add_argument("--source", required=True)
        c.add_argument("--target", required=True)
        if name in ("cycle", "backfill"):
            c.add_argument("--state", required=True)
            c.add_argument("--start", required=True)
            c.add_argument("--end", required=True)
        if name == "cycle":
            c.add_argument("--include-end", action="store_true")
        if name == "backfill":
            c.add_argument("--step-hours", type=float, default=24.0)
        if name == "rebuild":
            c.add_argument("--dates", required=True)
    sub.add_parser("compact").add_argument("--target", required=True)
    st = sub.add_parser("stream")
    for opt in ("--source", "--target", "--state", "--checkpoint"):
        st.add_argument(opt, required=True)
    st.add_argument("--once", action="store_true", help="stop at the end of the stored input")
    st.add_argument("--finished", action="store_true", help="with --once: no more input follows, so also process the last windows")
    r = sub.add_parser("report")
    r.add_argument("name", choices=sorted(_jobs()))
    r.add_argument("--source", required=True)
    r.add_argument("--out", required=True)
    sr = sub.add_parser("stored-report")
    sr.add_argument("name", choices=sorted(STORED_REPORTS))
    for opt in ("--table", "--first", "--last", "--out"):
        sr.add_argument(opt, required=True)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"dexlens-{args.command}").getOrCreate()
    if args.command in ("cycle", "backfill", "stream"):
        stored = tables.read_state(spark, args.state)
        if stored.limit(1).count() == 0:
            tables.init_state(read_first_trades(spark, args.source), args.state)
    if args.command == "build":
        batch.enriched_trades(spark, args.source, args.target)
    elif args.command == "cycle":
        cycles.enrich_window(spark, args.source, args.target, args.state, args.start, args.end, args.include_end)
    elif args.command == "backfill":
        cycles.backfill(spark, args.source, args.target, args.state, args.start, args.end,
                        step=dt.timedelta(hours=args.step_hours))
    elif args.command == "rebuild":
        cycles.rebuild_days(spark, args.source, args.target, args.dates.split(","))
    elif args.command == "repair":
        maintenance.repair_stored_windows(spark, args.source, args.target).orderBy("window_start").show(1000, truncate=False)
    elif args.command == "compact":
        maintenance.compact_stored_table(spark, args.target).orderBy("block_date_utc").show(1000, truncate=False)
    elif args.command == "stream":
        _stream(spark, args)
    elif args.command == "stored-report":
        rows = batch.read_stored_days(spark, args.table, args.first, args.last)
        STORED_REPORTS[args.name](rows).write.mode("overwrite").parquet(args.out)
    else:
        _jobs()[args.name](spark, args.source).write.mode("overwrite").parquet(args.out)


def _stream(spark: SparkSession, args) -> None:
    from dexlens import schemas
    from dexlens.sources import read_candle_pages
    from dexlens.sources.tables import stream_table
    from dexlens.streaming import jobs

    handler = jobs.EnrichWindows(lambda: batch.price_table(read_candle_pages(spark, args.source)), args.state, args.target)
    query = jobs.enrich_stream(
        stream_table(spark, args.source, "trades", schemas.TRADES),
        stream_table(spark, args.source, "swaps", schemas.SWAPS),
        handler,
        args.checkpoint,
        available_now=args.once,
    )
    query.awaitTermination()
    if args.once and args.finished:
        inputs = batch.load_inputs(spark, args.source)
        jobs.drain_windows(inputs.trades, inputs.swaps, query, handler)


if __name__ == "__main__":
    main()
