"""Backtest of a trading strategy: enter and leave at MACD crossings, filtered by RSI and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.indicators import FULL_GATE, FULL_HISTORY, volume_mean, with_crossings, with_full_indicators
from tickwise.operators.sequence import DEFAULT_CHUNK_ROWS, before_chunks, chunked, unchunk
from tickwise.session import checkpointed


def strategy_rows(ticks: DataFrame, max_rsi: float = 70.0, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Indicator rows with a price, each with whether it ``buys`` and the ``round`` it is in.

    A row buys at a bullish crossing with RSI below ``max_rsi`` and more volume than on average over 20
    ticks. A round ends with a bearish crossing. So the first row of a round that buys opens its
    only trade, and its last row closes it.
    """
    marked = with_crossings(with_full_indicators(chunked(ticks, FULL_HISTORY, chunk_rows), extras=volume_mean()))
    rows = unchunk(marked).where((F.col("_n") >= FULL_GATE) & (F.col("price") > 0))
    # Rounded, so that noise in the last digits decides nothing.
    volume = F.round(F.try_divide("volume_24h", F.nullif("volume_mean", F.lit(0.0))), 6)
    buys = (F.col("crossing") == "BULLISH") & (F.round("rsi", 6) < max_rsi) & (volume > 1)
    rows = checkpointed(rows.select(
        "symbol", "ts", "price", "_n", F.floor((F.col("_n") - 1) / chunk_rows).alias("_chunk"),
        F.coalesce(buys, F.lit(False)).alias("buys"), F.coalesce(F.col("crossing") == "BEARISH", F.lit(False)).alias("_leaves"),
    ))
    rows = before_chunks(rows, F.col("_leaves").cast("long"), F.sum, "round")
    return checkpointed(rows.withColumn("round", F.coalesce("round", F.lit(0))).drop("_leaves"))


def strategy_trades(rows: DataFrame) -> DataFrame:
    """The trade of each round: ``bought_at``, ``bought``, ``sold_at`` and ``sold``; null if it has none.

    A position still open on a symbol's last row is sold there. ``before`` is the account's value, which
    starts at 1, when the round begins.
    """
    tick = F.struct("_n", "ts", "price", "_chunk")
    rounds = rows.groupBy("symbol", "round").agg(F.min(F.when(F.col("buys"), tick)).alias("buy"), F.max(tick).alias("sell"))
    rounds = rounds.select(
        "symbol", "round", F.col("buy._n").alias("bought_n"), F.col("buy.ts").alias("bought_at"), F.col("buy.price").alias("bought"),
        F.when(F.col("buy").isNotNull(), F.col("sell.ts")).alias("sold_at"), F.when(F.col("buy").isNotNull(), F.col("sell.price")).alias("sold"),
        F.col("sell._n").alias("_n"), F.col("sell._chunk").alias("_chunk"),
    )
    gain = F.coalesce(F.ln(F.col("sold") / F.col("bought")), F.lit(0.0))
    return checkpointed(before_chunks(rounds, gain, F.sum, "before").withColumn("before", F.exp(F.coalesce("before", F.lit(0.0)))).drop("_n", "_chunk"))


def strategy_results(rows: DataFrame, trades: DataFrame) -> DataFrame:
    """Per symbol: trades, wins, the account's growth against holding, and its worst fall from a peak."""
    end = F.col("before") * F.coalesce(F.col("sold") / F.col("bought"), F.lit(1.0))
    totals = trades.groupBy("symbol").agg(
        F.count("bought").alias("trades"), F.count_if(F.col("sold") > F.col("bought")).alias("wins"), F.max_by(end, F.col("round")).alias("growth")
    )
    value = F.col("before") * F.when(F.col("_n") >= F.col("bought_n"), F.col("price") / F.col("bought")).otherwise(1.0)
    worth = rows.join(trades.select("symbol", "round", "before", "bought_n", "bought"), ["symbol", "round"]).withColumn("value", value)
    worth = before_chunks(worth, F.col("value"), F.max, "peak").groupBy("symbol").agg(
        (F.max_by("price", "_n") / F.min_by("price", "_n")).alias("hold_growth"),
        F.min(F.col("value") / F.greatest("value", "peak")).alias("worst_to_peak"),
    )
    return totals.join(worth, "symbol").select("symbol", "trades", "wins", "growth", "hold_growth", "worst_to_peak")
