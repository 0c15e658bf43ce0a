"""Approximate reports stay within their stated error against exact results."""

import math

from pyspark.sql import functions as F

from dexlens.operators import reports
from dexlens.operators.normalize import distinct_trades
from dexlens.plans import batch
from dexlens.sources import read_trades
from tests.conftest import sf


def test_distinct_wallets_close_to_exact(spark):
    trades = read_trades(spark, sf("sf0.01"))
    est = reports.approx_distinct_wallets(trades)
    exact = trades.groupBy(F.to_date("block_time").alias("block_date_utc"), "coin").agg(
        F.countDistinct("signing_wallet").alias("exact")
    )
    rows = est.join(exact, ["block_date_utc", "coin"], "full").collect()
    assert rows
    for r in rows:
        if r.exact > 100:
            assert abs(r.wallets - r.exact) <= 0.15 * r.exact
        else:
            assert abs(r.wallets - r.exact) <= 10


def test_slippage_quantiles_rank_error(spark):
    inputs = batch.load_inputs(spark, sf("sf0.01"))
    enriched = batch.build_enriched(inputs).where(F.col("slippage_perc").isNotNull())
    q = {(r.block_date_utc, r.coin): r for r in reports.slippage_quantiles(enriched).collect()}
    groups = enriched.groupBy("block_date_utc", "coin").agg(F.sort_array(F.collect_list("slippage_perc")).alias("v"))
    for g in groups.collect():
        values = g.v
        n = len(values)
        r = q[(g.block_date_utc, g.coin)]
        assert r.rows == n
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate is one of the values"
            slack = max(1, math.ceil(0.01 * n))
            assert min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters_bounds(spark):
    trades = read_trades(spark, sf("sf0.01"))
    d = distinct_trades(trades)
    n = d.count()
    exact = {r.signing_wallet: r["count"] for r in d.groupBy("signing_wallet").count().collect()}
    got = {r.signing_wallet: r.est_rows for r in reports.heavy_hitter_wallets(trades).collect()}
    assert got
    for w, c in exact.items():
        if c > n / 100:
            assert w in got
        if c < n / 200:
            assert w not in got
    for w, e in got.items():
        assert abs(e - exact[w]) <= n / 1000
