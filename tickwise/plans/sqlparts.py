"""SQL fragments shared by the check queries that sit beside each job.

The check queries run in DuckDB over the landed tables registered as views under
their own names. They state what a job returns in plain SQL so tests can compare
the Spark plan with an independent engine. Timestamps come out as naive UTC.
"""

from __future__ import annotations


def _decay(span: int) -> str:
    return f"CAST({1.0 - 2.0 / (span + 1.0)!r} AS DOUBLE)"


def trim_sql(text: str) -> str:
    """``text`` without spaces, tabs and line breaks around it."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


# Canonical ticks: both dialects unified, largest seq per (symbol, ts).
TICKS_SQL = f"""
SELECT symbol, ts, seq, source, price, volume_24h, market_cap, change_pct_24h, price_eur FROM (
  SELECT upper({trim_sql('q.symbol')}) AS symbol, timezone('UTC', q.ts) AS ts, q.seq, q.source,
         coalesce(nullif(q.price_usd, 0), q.current_price, 0) AS price,
         coalesce(nullif(q.volume_24h_usd, 0), q.total_volume, 0) AS volume_24h,
         coalesce(nullif(q.market_cap_usd, 0), q.market_cap, 0) AS market_cap,
         coalesce(nullif(q.change_24h, 0), q.price_change_percentage_24h, 0) AS change_pct_24h,
         q.price_eur,
         row_number() OVER (PARTITION BY upper({trim_sql('q.symbol')}), q.ts ORDER BY q.seq DESC) AS rn_
  FROM quotes q
  WHERE upper({trim_sql('q.symbol')}) <> ''
) WHERE rn_ = 1
"""

# Latest tick per symbol.
SNAPSHOT_SQL = f"""
SELECT symbol, ts, seq, price, volume_24h, market_cap, change_pct_24h, price_eur FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) AS rn_
  FROM ({TICKS_SQL})
) WHERE rn_ = 1
"""

_W = "PARTITION BY symbol ORDER BY ts, seq"

# Relative gap below which two computed levels count as equal (rounding noise).
TIE = 1e-12


def gt(a: str, b: str) -> str:
    """a > b beyond rounding noise."""
    return f"({a} - {b} > {TIE!r} * greatest(abs({a}), abs({b})))"


def lt(a: str, b: str) -> str:
    """a < b beyond rounding noise."""
    return gt(b, a)


def _rows(k: int) -> str:
    return f"({_W} ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"


def _wmean(lst: str, span: int) -> str:
    d = _decay(span)
    return (
        f"(list_reduce(list_prepend(CAST(0 AS DOUBLE), {lst}), lambda acc, x: acc * {d} + x) / "
        f"list_reduce(list_prepend(CAST(0 AS DOUBLE), list_transform({lst}, lambda x: CAST(1 AS DOUBLE))), "
        f"lambda acc, x: acc * {d} + x))"
    )


# Every full-profile indicator on every tick, with the row number n; no gate.
ALL_INDICATORS_SQL = f"""
WITH n_ AS (
  SELECT *, row_number() OVER ({_W}) AS n,
         coalesce(price - lag(price) OVER ({_W}), 0) AS d_
  FROM ({TICKS_SQL})
), a_ AS (
  SELECT *,
    avg(price) OVER {_rows(5)} AS sma_5,
    avg(price) OVER {_rows(10)} AS sma_10,
    avg(price) OVER {_rows(20)} AS sma_20,
    avg(price) OVER {_rows(50)} AS sma_50,
    stddev_samp(price) OVER {_rows(20)} AS volatility,
    stddev_pop(price) OVER {_rows(101)} AS dev_long_,
    list(price) OVER {_rows(101)} AS p_,
    sum(greatest(d_, 0)) OVER {_rows(14)} AS g_,
    sum(greatest(-d_, 0)) OVER {_rows(14)} AS l_,
    avg(volume_24h) OVER {_rows(20)} AS volume_mean
  FROM n_
), e_ AS (
  SELECT *, {_wmean('p_', 12)} AS ema_12, {_wmean('p_', 26)} AS ema_26 FROM a_
), m_ AS (
  SELECT *, ema_12 - ema_26 AS macd FROM e_
), s_ AS (
  SELECT *, list(macd) OVER {_rows(101)} AS ml_ FROM m_
)
SELECT symbol, ts, seq, n, price, volume_24h, change_pct_24h, market_cap,
       sma_5, sma_10, sma_20, sma_50, ema_12, ema_26, macd,
       {_wmean('ml_', 9)} AS macd_signal,
       g_ * 100.0 / nullif(g_ + l_, 0) AS rsi,
       sma_20 + 2 * volatility AS bollinger_upper,
       sma_20 - 2 * volatility AS bollinger_lower,
       volatility,
       CASE WHEN {gt('sma_5', 'sma_10')} THEN 'BULLISH' ELSE 'BEARISH' END AS trend_signal,
       CASE WHEN g_ * 100.0 / nullif(g_ + l_, 0) < 30 THEN 'STRONG_BUY'
            WHEN g_ * 100.0 / nullif(g_ + l_, 0) > 70 THEN 'STRONG_SELL' ELSE 'HOLD' END AS momentum_signal,
       CASE WHEN volatility > 1.5 * dev_long_ THEN 'HIGH' ELSE 'NORMAL' END AS volatility_signal,
       volume_mean
FROM s_
"""

INDICATOR_COLUMNS_SQL = (
    "symbol, ts, seq, price, volume_24h, change_pct_24h, sma_5, sma_10, sma_20, sma_50, ema_12, ema_26, "
    "macd, macd_signal, rsi, bollinger_upper, bollinger_lower, volatility, trend_signal, momentum_signal, "
    "volatility_signal"
)

# The gated indicator table.
INDICATORS_SQL = f"SELECT {INDICATOR_COLUMNS_SQL} FROM ({ALL_INDICATORS_SQL}) WHERE n >= 50"

# Simple-profile rows (from each symbol's 20th tick).
SIMPLE_ROWS_SQL = f"""
SELECT symbol, ts, seq, price, sma_20, rsi, volatility,
       CASE WHEN {gt('price', 'sma_20')} THEN 'BUY' ELSE 'SELL' END AS signal
FROM ({ALL_INDICATORS_SQL}) WHERE n >= 20
"""


def partial_rows_sql(ticks: str) -> str:
    """Partial-window profile rows from each symbol's first tick, with the tick's 24-hour change."""
    return f"""
WITH d AS (
  SELECT *, price - lag(price) OVER ({_W}) AS d_ FROM ({ticks})
), a AS (
  SELECT *,
    avg(price) OVER {_rows(5)} AS sma_5,
    avg(price) OVER {_rows(20)} AS sma_20,
    stddev_samp(price) OVER {_rows(20)} AS volatility,
    avg(CASE WHEN d_ > 0 THEN d_ WHEN d_ IS NOT NULL THEN 0 END) OVER {_rows(20)} AS g_,
    avg(CASE WHEN d_ < 0 THEN -d_ WHEN d_ IS NOT NULL THEN 0 END) OVER {_rows(20)} AS l_
  FROM d
)
SELECT symbol, ts, seq, price, sma_5, sma_20, 100.0 - 100.0 / (1.0 + g_ / nullif(l_, 0)) AS rsi, volatility,
       CASE WHEN {gt('sma_5', 'sma_20')} THEN 'BULLISH' WHEN {lt('sma_5', 'sma_20')} THEN 'BEARISH'
            ELSE 'NEUTRAL' END AS trend,
       change_pct_24h
FROM a
"""


PARTIAL_ROWS_SQL = partial_rows_sql(TICKS_SQL)
