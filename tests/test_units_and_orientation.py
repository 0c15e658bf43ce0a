"""Orientation, units, prices and time labels on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dexlens.constants import SOL_MINT
from dexlens.operators.enrich import add_metrics, value_columns
from dexlens.operators.normalize import normalize_swaps, prepare_trades, time_window
from dexlens.schemas import SWAPS, TRADES


def swap_row(base, quote, direction):
    return (dt.datetime(2025, 2, 14, 12), "sig", "M", base, quote, direction, 1, 2, 3, 4)


@pytest.mark.parametrize(
    "base,quote,direction,coin,out,reserves",
    [
        (SOL_MINT, "X", "B", "X", "S", (1, 2, 3, 4)),
        (SOL_MINT, "X", "S", "X", "B", (1, 2, 3, 4)),
        ("X", SOL_MINT, "B", "X", "B", (3, 4, 1, 2)),
        ("X", SOL_MINT, "S", "X", "S", (3, 4, 1, 2)),
        ("X", "Y", "B", "X", None, (3, 4, 1, 2)),
        ("X", SOL_MINT, "b", "X", None, (3, 4, 1, 2)),
        ("X", SOL_MINT, None, "X", None, (3, 4, 1, 2)),
    ],
)
def test_orientation(spark, base, quote, direction, coin, out, reserves):
    r = normalize_swaps(spark.createDataFrame([swap_row(base, quote, direction)], SWAPS)).first()
    assert (r.coin, r.direction) == (coin, out)
    got = (r.base_pool_balance_before_corrected, r.base_pool_balance_after_corrected,
           r.quote_pool_balance_before_corrected, r.quote_pool_balance_after_corrected)
    assert got == reserves


def test_copies_differing_only_in_time_collapse(spark):
    a = swap_row(SOL_MINT, "X", "B")
    b = (dt.datetime(2025, 2, 14, 12, 0, 1),) + a[1:]
    assert normalize_swaps(spark.createDataFrame([a, b, a], SWAPS)).count() == 1


def test_metrics_example(spark):
    # SOL reserve 100e9 -> 125e9, token reserve 1e12 -> 8e11, lamports -25e9, fee 5000, price 200.
    row = {
        "coin_amount": -5_000_000, "lamports": -25_000_000_000, "fee": 5000,
        "provided_gas_fee": -7, "provided_gas_limit": 200000, "consumed_gas": 1000,
        "base_pool_balance_before_corrected": 100_000_000_000, "base_pool_balance_after_corrected": 125_000_000_000,
        "quote_pool_balance_before_corrected": 1_000_000_000_000, "quote_pool_balance_after_corrected": 800_000_000_000,
    }
    df = spark.createDataFrame([row]).withColumn("sol_price", F.lit(200.0))
    r = add_metrics(df).withColumns(value_columns()).first()
    assert r.sol_amount == pytest.approx(25, rel=1e-12)
    assert r.fee == pytest.approx(0.000005, rel=1e-12)
    assert r.usdt_amount == pytest.approx(5000, rel=1e-12)
    assert r.price_before_deal == pytest.approx(0.0001, rel=1e-12)
    assert r.price_after_deal == pytest.approx(0.00015625, rel=1e-12)
    assert r.slippage_perc == pytest.approx(0.5625, rel=1e-12)
    assert r.liquidity_before == pytest.approx(40000, rel=1e-12)
    assert r.liquidity_after == pytest.approx(50000, rel=1e-12)
    assert r.provided_gas_fee == 7
    assert r.coin_amount == 5.0


def test_zero_reserve_gives_null_prices(spark):
    row = {
        "coin_amount": 1, "lamports": 1, "fee": 1, "provided_gas_fee": None, "provided_gas_limit": None,
        "consumed_gas": 1, "base_pool_balance_before_corrected": 5, "base_pool_balance_after_corrected": 5,
        "quote_pool_balance_before_corrected": 0, "quote_pool_balance_after_corrected": 7,
    }
    df = spark.createDataFrame([row], "coin_amount long, lamports long, fee long, provided_gas_fee long, "
                               "provided_gas_limit long, consumed_gas long, base_pool_balance_before_corrected long, "
                               "base_pool_balance_after_corrected long, quote_pool_balance_before_corrected long, "
                               "quote_pool_balance_after_corrected long")
    r = add_metrics(df.withColumn("sol_price", F.lit(None).cast("double"))).withColumns(value_columns()).first()
    assert r.price_before_deal is None and r.slippage_perc is None and r.price_after_deal is not None
    assert r.usdt_amount is None and r.provided_gas_fee is None


def trade(ts, sig="s"):
    return (ts, sig, "W", "C", "B", 1, 1, 1, 1, None, None, 1, 1)


def test_time_labels(spark):
    df = spark.createDataFrame([trade(dt.datetime(2025, 2, 14, 21, 30, 5))], TRADES)
    r = prepare_trades(df).first()
    assert r.block_time_utc == "2025-02-14 21:30:05"
    assert r.block_time_gtm3 == "2025-02-15 00:30:05"
    assert r.block_date_utc == dt.date(2025, 2, 14)
    assert r.minute == dt.datetime(2025, 2, 14, 21, 30)


def test_half_open_windows(spark):
    times = [dt.datetime(2025, 2, 14, 12, m, s) for m in (4, 5, 9, 10) for s in (0, 59)]
    df = spark.createDataFrame([trade(t, f"s{i}") for i, t in enumerate(times)], TRADES)
    a = time_window(df, "2025-02-14 12:00:00", "2025-02-14 12:05:00").count()
    b = time_window(df, "2025-02-14 12:05:00", "2025-02-14 12:10:00").count()
    c = time_window(df, "2025-02-14 12:10:00", "2025-02-14 12:15:00").count()
    assert (a, b, c) == (2, 4, 2)
    assert time_window(df, "2025-02-14 12:00:00", "2025-02-14 12:05:00", include_end=True).count() == 3


def test_unsigned_amounts_wrap_before_magnitude(spark):
    from decimal import Decimal

    from dexlens.functions.columns import signed

    df = spark.createDataFrame(
        [(Decimal(18446744073709551611),), (Decimal(7),)], "v decimal(20,0)"
    )
    got = [r.m for r in df.select(F.abs(signed("v", unsigned=True)).alias("m")).collect()]
    assert got == [5, 7]
    row = {
        "coin_amount": Decimal(18446744073709551611), "lamports": Decimal(3_000_000_000), "fee": Decimal(5000),
        "provided_gas_fee": Decimal(1), "provided_gas_limit": Decimal(2), "consumed_gas": Decimal(3),
        "base_pool_balance_before_corrected": 1, "base_pool_balance_after_corrected": 1,
        "quote_pool_balance_before_corrected": 1, "quote_pool_balance_after_corrected": 1,
    }
    schema = ("coin_amount decimal(20,0), lamports decimal(20,0), fee decimal(20,0), provided_gas_fee decimal(20,0), "
              "provided_gas_limit decimal(20,0), consumed_gas decimal(20,0), base_pool_balance_before_corrected long, "
              "base_pool_balance_after_corrected long, quote_pool_balance_before_corrected long, "
              "quote_pool_balance_after_corrected long")
    r = add_metrics(spark.createDataFrame([row], schema)).first()
    assert r.coin_amount == pytest.approx(5e-6, rel=1e-12)
    assert r.sol_amount == pytest.approx(3.0, rel=1e-12)


def test_cluster_settings_scale_with_input():
    from dexlens.session import cluster_settings

    small = cluster_settings(10 * 1024**3)
    big = cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
