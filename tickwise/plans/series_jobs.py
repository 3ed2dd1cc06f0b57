"""Chart series jobs: period returns, candles, resampled grids, correlation and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import series as sr
from tickwise.plans.indicator_jobs import load_ticks
from tickwise.plans.market_jobs import load_snapshot
from tickwise.plans.sqlparts import SNAPSHOT_SQL, TICKS_SQL

AS_OF = "2025-03-03 00:00:00"
_END = f"TIMESTAMP '{AS_OF}'"
T = f"({TICKS_SQL})"
S = f"({SNAPSHOT_SQL})"


def period_return_table(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, timeframe: str = "24H") -> DataFrame:
    """Per symbol, percent return from first to last tick in the 24 hours before as_of."""
    return sr.period_return(load_ticks(spark, tables_dir), as_of, timeframe)


def _period_sql(hours: int) -> str:
    return f"""
SELECT symbol, arg_min(price, ts) AS first_price, arg_max(price, ts) AS last_price,
       (arg_max(price, ts) - arg_min(price, ts)) / nullif(arg_min(price, ts), 0) * 100 AS return_pct
FROM {T} WHERE ts > {_END} - INTERVAL {hours} HOUR AND ts <= {_END} GROUP BY symbol
"""


PERIOD_RETURN_SQL = _period_sql(24)


def ohlc_candle_table(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, timeframe: str = "7D") -> DataFrame:
    """Four-hour OHLC candles per symbol over the 7 days before as_of."""
    return sr.ohlc_candles(load_ticks(spark, tables_dir), as_of, timeframe)


_W4H = 4 * 3600 * 1_000_000

OHLC_CANDLES_SQL = f"""
SELECT symbol, make_timestamp(CAST(floor(epoch_us(ts) / {_W4H}) AS BIGINT) * {_W4H}) AS bucket_start,
       arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
       arg_max(price, ts) >= arg_min(price, ts) AS is_up, count(*) AS ticks
FROM {T} WHERE ts > {_END} - INTERVAL 7 DAY AND ts <= {_END} GROUP BY 1, 2
"""


def candle_range_table(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, timeframe: str = "7D") -> DataFrame:
    """Each candle's range against the largest range of its symbol."""
    return sr.candle_range(sr.ohlc_candles(load_ticks(spark, tables_dir), as_of, timeframe))


CANDLE_RANGE_SQL = f"""
WITH c AS ({OHLC_CANDLES_SQL}), b AS (SELECT symbol, max(high - low) AS best FROM c GROUP BY symbol)
SELECT c.symbol, bucket_start,
       CASE WHEN best = 0 THEN 0.1 ELSE least(greatest((high - low) / best, 0.1), 1.0) END AS rel
FROM c JOIN b ON c.symbol = b.symbol
"""


def series_resample_table(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, timeframe: str = "24H") -> DataFrame:
    """Hourly price and volume grid for the 24 hours ending at as_of, carried forward."""
    return sr.series_resample(load_ticks(spark, tables_dir), as_of, timeframe)


def _grid_sql(symbols_sql: str) -> str:
    return f"""
WITH t AS {T},
g AS (
  SELECT s.symbol, {_END} - (24 - i) * INTERVAL 1 HOUR AS point
  FROM ({symbols_sql}) s CROSS JOIN range(1, 25) r(i)
)
SELECT g.symbol, g.point, t.price, t.volume_24h
FROM g ASOF LEFT JOIN t ON g.symbol = t.symbol AND t.ts <= g.point
"""


SERIES_RESAMPLE_SQL = _grid_sql(f"SELECT DISTINCT symbol FROM {T}")


def correlation_table(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Pearson correlation of hourly prices for all ordered pairs of the six largest assets."""
    ticks = load_ticks(spark, tables_dir)
    return sr.correlation_matrix(ticks, load_snapshot(spark, tables_dir), as_of)


_TOP6 = f"SELECT symbol FROM {S} ORDER BY market_cap DESC, symbol LIMIT 6"

CORRELATION_MATRIX_SQL = f"""
WITH g AS (SELECT * FROM ({_grid_sql(_TOP6)}) WHERE price IS NOT NULL),
p AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b FROM ({_TOP6}) a CROSS JOIN ({_TOP6}) b),
s AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, covar_pop(a.price, b.price) AS c,
         stddev_pop(a.price) AS sa, stddev_pop(b.price) AS sb
  FROM g a JOIN g b ON a.point = b.point GROUP BY 1, 2
)
SELECT p.symbol_a, p.symbol_b, least(greatest(coalesce(c / nullif(sa * sb, 0), 0), -1), 1) AS corr
FROM p LEFT JOIN s ON p.symbol_a = s.symbol_a AND p.symbol_b = s.symbol_b
"""


def momentum_heatmap_table(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Returns over five horizons for the eight assets with the largest 24-hour change."""
    ticks = load_ticks(spark, tables_dir)
    return sr.momentum_heatmap(ticks, load_snapshot(spark, tables_dir), as_of)


_HORIZONS = [("1H", 1), ("4H", 4), ("24H", 24), ("7D", 168), ("30D", 720)]

MOMENTUM_HEATMAP_SQL = f"""
WITH c AS (SELECT symbol FROM {S} ORDER BY change_pct_24h DESC, symbol LIMIT 8),
h AS (SELECT * FROM (VALUES {", ".join(f"('{n}', {h})" for n, h in _HORIZONS)}) v(horizon, hours)),
r AS (
  SELECT c.symbol, h.horizon,
         (arg_max(t.price, t.ts) - arg_min(t.price, t.ts)) / nullif(arg_min(t.price, t.ts), 0) * 100 AS return_pct
  FROM c CROSS JOIN h JOIN {T} t ON t.symbol = c.symbol
  WHERE t.ts > {_END} - h.hours * INTERVAL 1 HOUR AND t.ts <= {_END}
  GROUP BY 1, 2
)
SELECT c.symbol, h.horizon, r.return_pct FROM c CROSS JOIN h LEFT JOIN r ON r.symbol = c.symbol AND r.horizon = h.horizon
"""


def risk_return_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviation of tick percent changes, 24-hour change and cap for the twelve largest assets."""
    ticks = load_ticks(spark, tables_dir)
    return sr.risk_return(ticks, load_snapshot(spark, tables_dir))


RISK_RETURN_SQL = f"""
WITH c AS (SELECT symbol, change_pct_24h, market_cap FROM {S} ORDER BY market_cap DESC, symbol LIMIT 12),
p AS (
  SELECT symbol, (price - lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq))
         / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq), 0) * 100 AS pct
  FROM {T}
),
r AS (SELECT symbol, stddev_pop(pct) AS risk FROM p GROUP BY symbol)
SELECT c.symbol, r.risk, c.change_pct_24h, c.market_cap FROM c LEFT JOIN r ON c.symbol = r.symbol
"""


def minmax_normalize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest assets' prices scaled to 0..1 over their own series."""
    ticks = load_ticks(spark, tables_dir)
    return sr.minmax_normalize(ticks, load_snapshot(spark, tables_dir))


MINMAX_NORMALIZE_SQL = f"""
WITH c AS (SELECT symbol FROM {S} ORDER BY market_cap DESC, symbol LIMIT 5),
t AS (SELECT * FROM {T} WHERE symbol IN (SELECT symbol FROM c)),
b AS (SELECT symbol, min(price) AS lo, max(price) AS hi FROM t GROUP BY symbol)
SELECT t.symbol, t.ts, (t.price - b.lo) / CASE WHEN b.hi - b.lo < 1e-9 THEN 1 ELSE b.hi - b.lo END AS norm
FROM t JOIN b ON t.symbol = b.symbol
"""
