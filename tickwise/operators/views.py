"""Dashboard read views over ticks and indicator rows: look-backs, panels and top-k lists."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def instant(text: str) -> Column:
    """A UTC instant from 'yyyy-MM-dd HH:mm:ss' text (the session zone is UTC)."""
    return F.to_timestamp(F.lit(text))


def minus(t: Column, delta: timedelta) -> Column:
    """t minus a fixed duration."""
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delta.total_seconds()))


def price_history(ticks: DataFrame, symbol: str, as_of: str, hours: float = 24, inclusive: bool = True) -> DataFrame:
    """One symbol's ticks in (or from) as_of - hours up to as_of, oldest first."""
    end = instant(as_of)
    start = minus(end, timedelta(hours=hours))
    lower = F.col("ts") >= start if inclusive else F.col("ts") > start
    return (
        ticks.where((F.col("symbol") == symbol) & lower & (F.col("ts") <= end))
        .orderBy("ts", "seq")
        .select("ts", "price", "volume_24h", "market_cap")
    )


def recent_ticks(ind: DataFrame, as_of: str, hours: float = 1) -> DataFrame:
    """All symbols' indicator rows with as_of - hours < ts <= as_of, newest first.

    The time filter applies to finished indicator rows, never before the windows,
    so every row keeps its full look-back.
    """
    end = instant(as_of)
    return (
        ind.where((F.col("ts") > minus(end, timedelta(hours=hours))) & (F.col("ts") <= end))
        .orderBy(F.col("ts").desc(), F.col("symbol"))
        .select("symbol", "ts", "price", "change_pct_24h", "volume_24h", "rsi", "trend_signal", "momentum_signal")
    )


def panel_series(ind: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Time-ordered price and indicator projection for a symbol list; empty means all."""
    rows = ind.where(F.col("symbol").isin(list(symbols))) if symbols else ind
    return rows.orderBy("symbol", "ts").select(
        "symbol", "ts", "price", "rsi", "macd", "macd_signal", "bollinger_upper", "bollinger_lower"
    )


def price_band_overlay(ticks: DataFrame, ind: DataFrame, symbol: str) -> DataFrame:
    """A symbol's every tick with SMA 20 and the bands where an indicator row exists."""
    t = ticks.where(F.col("symbol") == symbol).select("symbol", "ts", "price")
    i = ind.where(F.col("symbol") == symbol).select("symbol", "ts", "sma_20", "bollinger_upper", "bollinger_lower")
    return t.join(i, ["symbol", "ts"], "left").orderBy("ts").select(
        "ts", "price", "sma_20", "bollinger_upper", "bollinger_lower"
    )


def latest_rows(ticks: DataFrame, k: int = 100) -> DataFrame:
    """The k newest ticks of the whole table, ties by larger seq then symbol."""
    return ticks.orderBy(F.col("ts").desc(), F.col("seq").desc(), F.col("symbol")).limit(k).select(
        "symbol", "ts", "seq", "price"
    )


def symbol_list(ticks: DataFrame) -> DataFrame:
    """Sorted distinct canonical symbols."""
    return ticks.select("symbol").where(F.col("symbol").isNotNull()).distinct().orderBy("symbol")


def latest_instant_caps(ticks: DataFrame) -> DataFrame:
    """Ticks at the single latest event time of the whole table, ranked by market cap.

    The global maximum is a one-row aggregate; the semi join against it is a
    broadcast of one row.
    """
    top = ticks.agg(F.max("ts").alias("ts"))
    at = ticks.join(F.broadcast(top), "ts", "left_semi")
    w = Window.orderBy(F.col("market_cap").desc(), F.col("symbol"))
    return at.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "market_cap")


def retention_purge(ticks: DataFrame, as_of: str, days: float = 7) -> DataFrame:
    """Ticks with ts >= as_of - days; older rows are removed. Purging twice equals once."""
    bound = minus(instant(as_of), timedelta(days=days))
    return ticks.where(F.col("ts") >= bound).select(
        "symbol", "ts", "seq", "price", "volume_24h", "market_cap", "change_pct_24h"
    )
