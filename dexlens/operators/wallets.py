"""What single wallets did with the tokens they traded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.constants import NATIVE_DECIMALS, TIME_LABEL_FORMAT, TOKEN_DECIMALS
from dexlens.functions.columns import scale, scale_factor
from dexlens.functions.ranking import running_balance
from dexlens.operators.normalize import distinct_trades

LAUNCH_SECONDS = 60


def launch_snipers(trades: DataFrame, first_trades: DataFrame, seconds: int = LAUNCH_SECONDS,
                   native_decimals: int = NATIVE_DECIMALS) -> DataFrame:
    """Wallets that bought tokens within ``seconds`` of their first trade, and their SOL in and out of those tokens.

    ``first_trades`` has one row per coin. Rows are spread by wallet and coin after
    the join, so a coin with a large share of all trades does not end in one task.
    """
    launched = first_trades.select("coin", F.to_timestamp("token_first_trade_time_utc", TIME_LABEL_FORMAT).alias("launch"))
    age = F.unix_seconds("block_time") - F.unix_seconds("launch")
    buy, sol = F.col("direction") == "B", F.abs("lamports")
    early = F.coalesce(buy & (age >= 0) & (age < seconds), F.lit(False))
    per_coin = (
        distinct_trades(trades)
        .join(launched, "coin")
        .select("signing_wallet", "coin", F.when(early, sol).alias("early"), F.when(buy, sol).alias("spent"),
                F.when(F.col("direction") == "S", sol).alias("received"))
        .repartition("signing_wallet", "coin")
        .groupBy("signing_wallet", "coin")
        .agg(*[F.sum(c).alias(c) for c in ("early", "spent", "received")])
        .where(F.col("early").isNotNull())
    )

    def total(name: str):
        return scale(F.coalesce(F.sum(name), F.lit(0)), native_decimals)

    return per_coin.groupBy("signing_wallet").agg(
        F.count(F.lit(1)).alias("launches"),
        total("early").alias("early_sol"),
        total("spent").alias("spent_sol"),
        total("received").alias("received_sol"),
        (total("received") - total("spent")).alias("net_sol"),
    )


def realized_gains(trades: DataFrame, token_decimals: int = TOKEN_DECIMALS, native_decimals: int = NATIVE_DECIMALS) -> DataFrame:
    """Per wallet and token, the SOL gained on tokens bought and sold again, first in first out.

    A sale finds no tokens when the wallet has sold more than it bought so far. The
    highest such excess up to a row is what was sold unmatched until then, and the
    rest of the sales is matched. First in, first out, the matched tokens are the
    first ones bought, so costs and holding times follow from running sums and no
    sale is paired with its purchases. The sums pass from task to task, so a wallet
    that makes a large share of all trades is spread over many.
    """
    tokens = F.abs("coin_amount").cast("decimal(20,0)")
    buy = F.col("direction") == "B"
    zero = F.lit(0).cast("decimal(30,0)")
    rows = distinct_trades(trades).where(F.col("direction").isin("B", "S")).select(
        "signing_wallet", "coin", "slot", "tx_idx", "direction", "block_time", F.abs("lamports").alias("sol"), tokens.alias("tokens"),
        F.when(buy, tokens).otherwise(0).alias("bought"), F.when(buy, 0).otherwise(tokens).alias("sold"),
    )
    order = ["slot", "tx_idx", "direction", "block_time", "tokens", "sol"]
    sums = running_balance(rows, ["signing_wallet", "coin"], order, "bought", "sold")
    # The excess rises only on sales, so what a sale adds to it is that sale's unmatched part.
    matched_sale = F.col("sold") - (F.col("shortfall") - F.col("prev_shortfall"))
    matched_total = F.col("key_removed") - F.col("key_shortfall")
    used = F.greatest(zero, F.least(F.col("bought"), matched_total - F.col("sum_added") + F.col("bought")))
    part = F.when(buy, used).otherwise(matched_sale).cast("decimal(20,0)")
    value = F.coalesce(F.try_divide(F.col("sol").cast("double") * part.cast("double"), F.col("tokens").cast("double")), F.lit(0.0))
    seconds = part * F.unix_seconds("block_time").cast("decimal(12,0)")
    token, sol = F.lit(scale_factor(token_decimals)), F.lit(scale_factor(native_decimals))
    done = sums.groupBy("signing_wallet", "coin").agg(
        F.max(matched_total).alias("matched"), F.max("key_shortfall").alias("unmatched"), F.sum("bought").alias("bought"),
        F.sum(F.when(buy, value).otherwise(0.0)).alias("cost"), F.sum(F.when(buy, 0.0).otherwise(value)).alias("proceeds"),
        F.sum(F.when(buy, -seconds).otherwise(seconds)).alias("held"), F.max(~buy).alias("sells"),
    )
    return done.where("sells").select(
        "signing_wallet", "coin",
        (F.col("matched").cast("double") * token).alias("matched_tokens"),
        (F.col("unmatched").cast("double") * token).alias("unmatched_tokens"),
        ((F.col("bought") - F.col("matched")).cast("double") * token).alias("open_tokens"),
        (F.col("cost") * sol).alias("cost_sol"),
        (F.col("proceeds") * sol).alias("proceeds_sol"),
        ((F.col("proceeds") - F.col("cost")) * sol).alias("gain_sol"),
        F.try_divide(F.col("held").cast("double"), F.col("matched").cast("double")).alias("hold_seconds"),
    )
