"""Dashboard read jobs over ticks and indicator rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import alerts as al
from tickwise.operators import views as vw
from tickwise.operators.indicators import indicator_table
from tickwise.plans.indicator_jobs import load_indicators, load_ticks
from tickwise.plans.sqlparts import INDICATORS_SQL, TICKS_SQL
from tickwise.session import scratch_path
from tickwise.sources.store import read_stored, replace_parts

AS_OF = "2025-03-03 00:00:00"
_AS_OF_SQL = f"TIMESTAMP '{AS_OF}'"


def price_history_table(spark: SparkSession, tables_dir: str, symbol: str = "ETH", as_of: str = AS_OF,
                        hours: float = 24, inclusive: bool = True) -> DataFrame:
    """One symbol's ticks in the look-back before as_of, oldest first."""
    return vw.price_history(load_ticks(spark, tables_dir), symbol, as_of, hours, inclusive)


PRICE_HISTORY_SQL = f"""
SELECT ts, price, volume_24h, market_cap FROM ({TICKS_SQL})
WHERE symbol = 'ETH' AND ts >= {_AS_OF_SQL} - INTERVAL 24 HOUR AND ts <= {_AS_OF_SQL}
ORDER BY ts, seq
"""


def recent_tick_table(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, hours: float = 1) -> DataFrame:
    """All symbols' indicator rows from the hour before as_of, newest first."""
    return vw.recent_ticks(load_indicators(spark, tables_dir), as_of, hours)


RECENT_TICKS_SQL = f"""
SELECT symbol, ts, price, change_pct_24h, volume_24h, rsi, trend_signal, momentum_signal
FROM ({INDICATORS_SQL}) WHERE ts > {_AS_OF_SQL} - INTERVAL 1 HOUR AND ts <= {_AS_OF_SQL}
"""


def panel_series_table(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Price and indicator panel rows for BTC, ETH and SOL (an empty list means all)."""
    chosen = ["BTC", "ETH", "SOL"] if symbols is None else symbols
    return vw.panel_series(load_indicators(spark, tables_dir), chosen)


PANEL_SERIES_SQL = f"""
SELECT symbol, ts, price, rsi, macd, macd_signal, bollinger_upper, bollinger_lower
FROM ({INDICATORS_SQL}) WHERE symbol IN ('BTC', 'ETH', 'SOL')
"""


def price_band_overlay_table(spark: SparkSession, tables_dir: str, symbol: str = "BTC") -> DataFrame:
    """BTC's ticks aligned with SMA 20 and both bands where indicator rows exist."""
    ticks = load_ticks(spark, tables_dir)
    ticks_one = ticks.where(ticks.symbol == symbol)
    return vw.price_band_overlay(ticks_one, indicator_table(ticks_one), symbol)


PRICE_BAND_OVERLAY_SQL = f"""
SELECT t.ts, t.price, i.sma_20, i.bollinger_upper, i.bollinger_lower
FROM ({TICKS_SQL}) t LEFT JOIN ({INDICATORS_SQL}) i ON t.symbol = i.symbol AND t.ts = i.ts
WHERE t.symbol = 'BTC'
"""


def latest_indicator_rows(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Each symbol's twenty newest indicator rows."""
    rows = load_indicators(spark, tables_dir).select("symbol", "ts", "seq", "price", "rsi", "macd")
    return al.latest_per_symbol(rows, k).select("symbol", "rn", "ts", "price", "rsi", "macd")


LATEST_PER_SYMBOL_SQL = f"""
SELECT symbol, CAST(rn AS INTEGER) AS rn, ts, price, rsi, macd FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) AS rn FROM ({INDICATORS_SQL})
) WHERE rn <= 20
"""


def latest_tick_rows(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The hundred newest ticks of the whole tick table."""
    return vw.latest_rows(load_ticks(spark, tables_dir), k)


LATEST_ROWS_SQL = f"""
SELECT symbol, ts, seq, price FROM ({TICKS_SQL}) ORDER BY ts DESC, seq DESC, symbol LIMIT 100
"""


def symbol_list_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct canonical symbols."""
    return vw.symbol_list(load_ticks(spark, tables_dir))


SYMBOL_LIST_SQL = f"SELECT DISTINCT symbol FROM ({TICKS_SQL}) ORDER BY symbol"


def latest_instant_cap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks at the single latest event time, ranked by market cap."""
    return vw.latest_instant_caps(load_ticks(spark, tables_dir))


LATEST_INSTANT_CAPS_SQL = f"""
WITH t AS ({TICKS_SQL})
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, symbol) AS INTEGER) AS rank, symbol, market_cap
FROM t WHERE ts = (SELECT max(ts) FROM t)
"""


def retention_purge_table(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: float = 7) -> DataFrame:
    """Ticks no older than seven days before as_of, read from the purged tick table.

    Dates before the bound are dropped as whole partitions; only the date of the bound is rewritten.
    """
    ticks, root = load_ticks(spark, tables_dir), scratch_path(spark, "tick-table")
    replace_parts(spark, root, ticks, F.to_date("ts"))
    bound = datetime.fromisoformat(as_of) - timedelta(days=days)
    stored = read_stored(spark, root, ticks)
    old = [str(r[0]) for r in stored.where(F.col("ts") < F.lit(str(bound)).cast("timestamp")).select(F.to_date("ts")).distinct().collect()]
    edge = read_stored(spark, root, ticks, [str(bound.date())])
    replace_parts(spark, root, edge.where(F.col("ts") >= F.lit(str(bound)).cast("timestamp")), F.to_date("ts"), drop=old)
    return vw.retention_purge(read_stored(spark, root, ticks), as_of, days)


RETENTION_PURGE_SQL = f"""
SELECT symbol, ts, seq, price, volume_24h, market_cap, change_pct_24h FROM ({TICKS_SQL})
WHERE ts >= {_AS_OF_SQL} - INTERVAL 7 DAY
"""
