"""Decoding of stored price-service responses. The responses are made up for the tests."""

import datetime as dt

from dexlens.schemas import CANDLE_PAGES
from dexlens.sources.candles import candle_page_quarantine, decode_candles, minute_prices

T0 = 1739576400000  # 2025-02-14 23:40:00 UTC


def candle(open_ms, close, trades):
    return f'[{open_ms},"1","2","3","{close}","5",{open_ms + 59999},"7",{trades},"9","10","0"]'


def pages(spark, bodies):
    rows = [(i, dt.datetime(2025, 2, 15, 0, 0, i), "SOLUSDT", 0, 0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, CANDLE_PAGES)


def test_sample_page_and_rounding(spark):
    df = pages(spark, [f"[{candle(T0, '187.43', 8)}]"])
    r = minute_prices(df).first()
    assert r.minute == dt.datetime(2025, 2, 14, 23, 40)
    assert r.sol_price == 187.42999267578125
    c = decode_candles(df).first()
    assert (c.open, c.close, c.trade_count, c.taker_quote_volume) == (1.0, 187.43, 8, 10.0)
    assert c.close_time == dt.datetime(2025, 2, 14, 23, 40, 59, 999000)


def test_best_candle_wins_and_bad_closes_are_skipped(spark):
    bodies = [
        f"[{candle(T0, '100.5', 10)},{candle(T0 + 60000, 'n/a', 99)}]",
        f"[{candle(T0, '200.5', 20)},{candle(T0 + 60000, '', 50)}]",
        f"[{candle(T0, '300.5', 20)}]",
        '{"code":-1003,"msg":"busy"}',
        f"[{candle(T0, '1', 1)},[",
        "[]",
    ]
    df = pages(spark, bodies)
    got = {r.minute: r.sol_price for r in minute_prices(df).collect()}
    assert got == {dt.datetime(2025, 2, 14, 23, 40): 300.5}
    q = {r.page_id: r.reason for r in candle_page_quarantine(df).collect()}
    assert q == {3: "error", 4: "malformed"}
    assert decode_candles(df).count() == 5
