"""Jobs over the canonical tick table: the indicator profiles and per-tick series views.

Each job takes (spark, tables_dir), reads the landed tables it needs and returns a
DataFrame. The ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.operators.ticks import TICK_COLUMNS, canonicalize_ticks
from tickwise.plans.sqlparts import (
    ALL_INDICATORS_SQL, INDICATORS_SQL, PARTIAL_ROWS_SQL, SIMPLE_ROWS_SQL, TICKS_SQL,
)
from tickwise.session import scratch_path
from tickwise.sources.store import read_stored, replace_parts
from tickwise.sources.tables import read_table


def load_ticks(spark: SparkSession, tables_dir: str, columns: list[str] = TICK_COLUMNS) -> DataFrame:
    """Canonical ticks from the landed ``quotes`` table, with all or some of their columns."""
    return canonicalize_ticks(read_table(spark, tables_dir, "quotes"), columns)


def load_indicators(spark: SparkSession, tables_dir: str, extras: dict | None = None) -> DataFrame:
    """The full indicator table from the landed ``quotes`` table."""
    return ind.indicator_table(load_ticks(spark, tables_dir, ind.FULL_INPUTS), extras=extras)


def tick_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical tick per (symbol, ts) from both message dialects, largest seq winning."""
    return load_ticks(spark, tables_dir)


TICK_TABLE_SQL = TICKS_SQL


def indicator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per symbol, SMAs, EMAs, MACD and signal, RSI, bands, volatility and three signals.

    The table is stored by event date, and the result is read from there.
    """
    rows, root = load_indicators(spark, tables_dir), scratch_path(spark, "indicators")
    replace_parts(spark, root, rows, F.to_date("ts"))
    return read_stored(spark, root, rows)


INDICATOR_TABLE_SQL = INDICATORS_SQL


def simple_indicator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMA 20, RSI 14, volatility and BUY/SELL from each symbol's 20th tick."""
    return ind.simple_indicators(load_ticks(spark, tables_dir))


SIMPLE_INDICATORS_SQL = SIMPLE_ROWS_SQL


def partial_indicator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream job's partial-window profile from each symbol's first tick."""
    return ind.partial_indicators(load_ticks(spark, tables_dir))


PARTIAL_INDICATORS_SQL = f"SELECT symbol, ts, seq, price, sma_5, sma_20, rsi, volatility, trend FROM ({PARTIAL_ROWS_SQL})"


def price_change_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous price, difference and percent change per tick."""
    return ind.price_changes(load_ticks(spark, tables_dir))


PRICE_CHANGES_SQL = f"""
SELECT symbol, ts, seq, price, prev_price, price - prev_price AS price_diff,
       (price - prev_price) / nullif(prev_price, 0) * 100 AS pct_change
FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_price FROM ({TICKS_SQL}))
"""


def recursive_ema_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive span-12 EMA seeded with the first price of each row's 101-row window."""
    return ind.ema_recursive(load_ticks(spark, tables_dir), span=12)


RECURSIVE_EMA_SQL = f"""
SELECT symbol, ts, seq, price,
       list_reduce(p_, lambda e, x: CAST({2.0 / 13.0!r} AS DOUBLE) * x + CAST({1.0 - 2.0 / 13.0!r} AS DOUBLE) * e) AS ema
FROM (SELECT *, list(price) OVER (PARTITION BY symbol ORDER BY ts, seq
                                  ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS p_
      FROM ({TICKS_SQL}))
"""


def padded_bollinger_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart Bollinger bands with population deviation and padded first 19 rows."""
    return ind.bollinger_padded(load_ticks(spark, tables_dir))


BOLLINGER_PADDED_SQL = f"""
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS n,
    avg(price) OVER (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m_,
    stddev_pop(price) OVER (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s_
  FROM ({TICKS_SQL})
), p AS (
  SELECT symbol, max(CASE WHEN n = 1 THEN price END) AS first_, max(CASE WHEN n = 20 THEN s_ END) AS dev20_
  FROM a GROUP BY symbol
), b AS (
  SELECT a.symbol, ts, seq, price,
         CASE WHEN n >= 20 THEN m_ ELSE first_ END AS middle,
         CASE WHEN n >= 20 THEN s_ ELSE coalesce(dev20_, 0) END AS dev_
  FROM a JOIN p ON a.symbol = p.symbol
)
SELECT symbol, ts, seq, price, middle, middle + 2 * dev_ AS upper, middle - 2 * dev_ AS lower FROM b
"""


def pseudo_candle_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tick candle from consecutive prices and the 24-hour change magnitude."""
    return ind.pseudo_candles(load_ticks(spark, tables_dir))


PSEUDO_CANDLES_SQL = f"""
SELECT symbol, ts, seq, lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq) AS open,
       price * (1 + abs(change_pct_24h) / 100.0) AS high,
       price * (1 - abs(change_pct_24h) / 100.0) AS low,
       price AS close
FROM ({TICKS_SQL})
"""


def volume_confirmation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume against its 20-row mean crossed with price direction."""
    return ind.volume_confirmation(load_ticks(spark, tables_dir))


VOLUME_CONFIRMATION_SQL = f"""
WITH a AS (
  SELECT symbol, ts, seq, price, volume_24h,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS n,
         avg(volume_24h) OVER (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vm_,
         lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_
  FROM ({TICKS_SQL})
), b AS (
  SELECT symbol, ts, seq,
         CASE WHEN n >= 20 THEN volume_24h / nullif(vm_, 0) END AS vol_ratio,
         CASE WHEN price > prev_ THEN 'up' WHEN price < prev_ THEN 'down' ELSE 'flat' END AS direction
  FROM a
)
SELECT symbol, ts, seq, vol_ratio, direction,
       CASE WHEN vol_ratio IS NULL OR direction = 'flat' THEN NULL
            WHEN vol_ratio > 1 AND direction = 'up' THEN 'strong_up'
            WHEN direction = 'up' THEN 'weak_up'
            WHEN vol_ratio > 1 THEN 'strong_down' ELSE 'weak_down' END AS class
FROM b
"""


def macd_crossover_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks where MACD crosses its signal line, bullish or bearish."""
    return ind.macd_crossovers(load_ticks(spark, tables_dir))


MACD_CROSSOVERS_SQL = f"""
WITH g AS (
  SELECT symbol, ts, seq, macd, macd_signal,
         CASE WHEN abs(macd - macd_signal) < 1e-12 * abs(price) THEN 0 ELSE macd - macd_signal END AS gap_
  FROM ({ALL_INDICATORS_SQL})
), p AS (SELECT *, lag(gap_) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_ FROM g)
SELECT symbol, ts, seq, macd, macd_signal,
       CASE WHEN gap_ > 0 AND prev_ <= 0 THEN 'BULLISH' ELSE 'BEARISH' END AS direction
FROM p WHERE (gap_ > 0 AND prev_ <= 0) OR (gap_ < 0 AND prev_ >= 0)
"""


def confluence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of four documented buy conditions per indicator row."""
    rows = load_indicators(spark, tables_dir, extras=ind.volume_mean(20))
    return ind.confluence_score(rows)


CONFLUENCE_SCORE_SQL = f"""
WITH c AS (
  SELECT symbol, ts, seq,
    CAST(coalesce(price > sma_20 OR ema_12 > ema_26, false) AS INT)
    + CAST(coalesce(macd > macd_signal OR rsi < 40, false) AS INT)
    + CAST(coalesce(price <= bollinger_lower * 1.02
                    OR (bollinger_upper - bollinger_lower) / nullif(sma_20, 0) < 0.04, false) AS INT)
    + CAST(coalesce(volume_24h > volume_mean, false) AS INT) AS score
  FROM ({ALL_INDICATORS_SQL}) WHERE n >= 50
)
SELECT symbol, ts, seq, score,
       CASE WHEN score = 4 THEN 'strong' WHEN score = 3 THEN 'medium' ELSE 'weak' END AS strength
FROM c
"""
