"""Technical indicators per symbol: moving averages, EMA, MACD, RSI, bands, volatility, signals.

All periods count rows, not time. Every frame is bounded, so the windows run over
chunks of each series (see ``sequence``) instead of whole symbols.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import above, below, recursive_ema
from tickwise.operators.sequence import CHUNK, DEFAULT_CHUNK_ROWS, chunk_group, chunk_window, chunked, frame, unchunk

# EMA and the MACD signal average the current value and at most 100 earlier ones.
EMA_HISTORY = 101
# Rows of look-back a full indicator row needs: a signal over 101 MACD values, each
# over 101 prices, plus one more row for a crossover.
FULL_HISTORY = 2 * (EMA_HISTORY - 1) + 1
FULL_GATE = 50
# Rows before its own that a partial-profile row looks back on: 20 differences need 21 prices.
PARTIAL_HISTORY = 20

FULL_COLUMNS = [
    "symbol", "ts", "seq", "price", "volume_24h", "change_pct_24h",
    "sma_5", "sma_10", "sma_20", "sma_50", "ema_12", "ema_26", "macd", "macd_signal", "rsi",
    "bollinger_upper", "bollinger_lower", "volatility", "trend_signal", "momentum_signal", "volatility_signal",
]


#: What the full profile reads of a tick. Ticks are stored between steps, so other columns are left behind first.
FULL_INPUTS = ["symbol", "ts", "seq", "price", "volume_24h", "change_pct_24h"]

PARTIAL_COLUMNS = ["symbol", "ts", "seq", "price", "sma_5", "sma_20", "rsi", "volatility", "trend"]


def _decay(span: int) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def _diff(first_value) -> F.Column:
    """Price minus previous price; ``first_value`` on a symbol's first row."""
    prev = F.lag("price").over(chunk_window())
    return F.when(F.col("_n") == 1, first_value).otherwise(F.col("price") - prev)


def rsi_sums(diff: F.Column, rows: int = 14) -> F.Column:
    """100 * G / (G + L) over the last ``rows`` diffs; NULL when there is no movement."""
    gain = F.sum(F.greatest(diff, F.lit(0.0))).over(frame(rows))
    loss = F.sum(F.greatest(-diff, F.lit(0.0))).over(frame(rows))
    return F.try_divide(gain * 100.0, gain + loss)


#: Columns that ``_window_columns`` adds. The last two are of the row before, for crossings.
WINDOW_COLUMNS = [
    "sma_5", "sma_10", "sma_20", "sma_50", "ema_12", "ema_26", "macd", "macd_signal", "rsi", "volatility", "_dev_long",
    "_price_before", "_macd_gap_before",
]


def _window_columns(fast: int, slow: int, signal: int) -> Callable[[pa.Table], pa.Table]:
    """What adds every value that looks back on prices to the rows of some chunks.

    Most series are short, so the chunks are computed together; ``row`` is a row's place in its chunk, counted from 1.
    The function holds all it needs, so workers can run it without this package.
    """
    decays = {span: _decay(span) for span in (fast, slow, signal)}

    def from_gaps(values: np.ndarray, row: np.ndarray, take: Callable[[np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
        # What ``take`` makes of how far the last values lie from each one, oldest first; 0 where the chunk has none.
        # Means and deviations made of these are exact where all values are equal. Few rows at a time stay in the cache.
        seen = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.zeros(EMA_HISTORY - 1), values]), EMA_HISTORY)
        parts = []
        for at in range(0, len(values), 1000):
            some = slice(at, at + 1000)
            gaps, place = seen[some] - values[some, None], row[some]
            early = np.flatnonzero(place < EMA_HISTORY)
            gaps[early] = np.where(np.arange(EMA_HISTORY) < EMA_HISTORY - place[early, None], 0.0, gaps[early])
            parts.append(take(gaps))
        return [np.concatenate(columns) for columns in zip(*parts)]

    def decayed_sum(gaps: np.ndarray, span: int) -> np.ndarray:
        return np.einsum("ij,j->i", gaps, (decays[span] ** np.arange(EMA_HISTORY))[::-1])

    def decayed_mean(values: np.ndarray, near: np.ndarray, row: np.ndarray, span: int) -> np.ndarray:
        # sum(d^i x[-1-i]) / sum(d^i) over the last EMA_HISTORY values
        return values + near / np.cumsum(decays[span] ** np.arange(EMA_HISTORY))[np.minimum(row, EMA_HISTORY) - 1]

    def last_sum(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        total = np.zeros(len(values))
        for k in range(min(rows, len(values)) - 1, -1, -1):
            total[k:] += np.where(row[k:] > k, values[:len(values) - k], 0.0)
        return total

    def windows(price: np.ndarray, row: np.ndarray) -> list[tuple[np.ndarray, np.ndarray | None]]:
        # Each of WINDOW_COLUMNS, with where it is missing.
        lengths = [5, 10, 20, 50, EMA_HISTORY]
        *sums, squares, squares_long, near_fast, near_slow = from_gaps(price, row, lambda gaps: [
            *(gaps[:, -n:].sum(axis=1) for n in lengths), *(np.einsum("ij,ij->i", gaps[:, -n:], gaps[:, -n:]) for n in (20, EMA_HISTORY)),
            decayed_sum(gaps, fast), decayed_sum(gaps, slow),
        ])
        total = dict(zip(lengths, sums))

        def mean(rows: int) -> np.ndarray:
            return price + total[rows] / np.minimum(row, rows)

        def deviation(squares: np.ndarray, rows: int, fewer: int) -> np.ndarray:
            n = np.minimum(row, rows)
            return np.sqrt(np.maximum(squares - total[rows] ** 2 / n, 0.0) / np.maximum(n - fewer, 1))

        ema_fast, ema_slow = decayed_mean(price, near_fast, row, fast), decayed_mean(price, near_slow, row, slow)
        macd = ema_fast - ema_slow
        macd_signal = decayed_mean(macd, from_gaps(macd, row, lambda gaps: [decayed_sum(gaps, signal)])[0], row, signal)
        first = row == 1
        steps = np.where(first, 0.0, np.diff(price, prepend=price[:1]))
        gain, moved = last_sum(np.maximum(steps, 0.0), row, 14), last_sum(np.maximum(-steps, 0.0), row, 14)
        moved += gain
        return [
            (mean(5), None), (mean(10), None), (last_sum(price, row, 20) / np.minimum(row, 20), None), (mean(50), None), (ema_fast, None),
            (ema_slow, None), (macd, None), (macd_signal, None), (gain * 100.0 / np.where(moved == 0, 1.0, moved), moved == 0),
            (deviation(squares, 20, 1), first), (deviation(squares_long, EMA_HISTORY, 0), None), (np.roll(price, 1), first),
            (np.roll(macd - macd_signal, 1), first),
        ]

    def add(chunks: pa.Table) -> pa.Table:
        # Spark takes times back in UTC only, whatever the session's zone.
        fields = [f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) and f.type.tz else f for f in chunks.schema]
        series = chunks["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.lexsort((chunks["_n"].to_numpy(), chunks["_chunk"].to_numpy(), series))
        chunks = chunks.cast(pa.schema(fields)).take(pa.array(order))
        series, chunk, place = series[order], chunks["_chunk"].to_numpy(), np.arange(len(order))
        starts = np.concatenate([[True], (series[1:] != series[:-1]) | (chunk[1:] != chunk[:-1])])
        row = place - np.maximum.accumulate(np.where(starts, place, 0)) + 1
        for name, (column, missing) in zip(WINDOW_COLUMNS, windows(chunks["price"].to_numpy(), row)):
            chunks = chunks.append_column(name, pa.array(column, mask=missing))
        return chunks

    return add


def with_full_indicators(ch: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
                         extras: dict | None = None) -> DataFrame:
    """Add every full-profile column on chunked rows, for every row (no gate).

    Prices are never NULL, as in canonical ticks. Spark deals the chunks to tasks in groups; within one, each
    window column is computed for all rows at once. ``extras`` maps names to further window columns, for which
    the chunks are dealt one by one.
    """
    rows = ch.select("*", *(c.alias(name) for name, c in (extras or {}).items()))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema] + [T.StructField(name, T.DoubleType()) for name in WINDOW_COLUMNS])
    return (
        rows.groupBy(*(CHUNK if extras else [chunk_group()])).applyInArrow(_window_columns(fast, slow, signal), schema)
        .withColumn("bollinger_upper", F.col("sma_20") + 2 * F.col("volatility"))
        .withColumn("bollinger_lower", F.col("sma_20") - 2 * F.col("volatility"))
        .withColumn("trend_signal", F.when(above(F.col("sma_5"), F.col("sma_10")), "BULLISH").otherwise("BEARISH"))
        .withColumn(
            "momentum_signal",
            F.when(F.col("rsi") < 30, "STRONG_BUY").when(F.col("rsi") > 70, "STRONG_SELL").otherwise("HOLD"),
        )
        .withColumn(
            "volatility_signal",
            F.when(F.col("volatility") > 1.5 * F.col("_dev_long"), "HIGH").otherwise("NORMAL"),
        )
        .drop("_dev_long")
    )


def indicator_table(ticks: DataFrame, gate: int = FULL_GATE, chunk_rows: int = DEFAULT_CHUNK_ROWS, extras: dict | None = None) -> DataFrame:
    """The builder's full indicator set, one row per tick from each symbol's ``gate``-th tick.

    Earlier ticks only feed history. Results do not depend on batching, chunking or
    partitioning: every value is a function of the symbol's preceding rows only.
    """
    ch = chunked(ticks if extras else ticks.select(*FULL_INPUTS), FULL_HISTORY, chunk_rows, CHUNK if extras else [chunk_group()])
    out = unchunk(with_full_indicators(ch, extras=extras))
    return out.where(F.col("_n") >= gate).select(*FULL_COLUMNS, *(extras or {}).keys())


def with_crossings(ind: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Add ``crossing``: BULLISH or BEARISH where MACD crosses its signal line, else NULL.

    The gap is taken as 0 when it is below ``tolerance`` x price, so rounding noise on
    a flat series is not a cross. A symbol's first row never crosses. ``ind`` comes from ``with_full_indicators``.
    """
    def gap(raw: F.Column, price: str) -> F.Column:
        return F.when(F.abs(raw) < F.lit(tolerance) * F.abs(F.col(price)), F.lit(0.0)).otherwise(raw)

    return (
        ind.withColumn("_gap", gap(F.col("macd") - F.col("macd_signal"), "price"))
        .withColumn("_prev_gap", gap(F.col("_macd_gap_before"), "_price_before"))
        .withColumn(
            "crossing",
            F.when((F.col("_gap") > 0) & (F.col("_prev_gap") <= 0), "BULLISH")
            .when((F.col("_gap") < 0) & (F.col("_prev_gap") >= 0), "BEARISH"),
        )
        .drop("_gap", "_prev_gap", "_macd_gap_before", "_price_before")
    )


def macd_crossovers(ticks: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, tolerance: float = 1e-12) -> DataFrame:
    """Ticks where MACD crosses its signal line, over every tick (before the 50-row gate)."""
    ch = chunked(ticks.select(*FULL_INPUTS), FULL_HISTORY, chunk_rows, [chunk_group()])
    marked = with_crossings(with_full_indicators(ch), tolerance)
    return unchunk(marked).where(F.col("crossing").isNotNull()).select(
        "symbol", "ts", "seq", "macd", "macd_signal", F.col("crossing").alias("direction")
    )


def indicator_table_with_crossings(ticks: DataFrame, gate: int = FULL_GATE, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The gated indicator table plus the ``crossing`` column, in one windowed pass.

    Volume and 24-hour change are only passed on, and may be missing from ``ticks`` and so from the result.
    """
    ch = chunked(ticks.select(*(c for c in FULL_INPUTS if c in ticks.columns)), FULL_HISTORY, chunk_rows, [chunk_group()])
    out = unchunk(with_crossings(with_full_indicators(ch)))
    return out.where(F.col("_n") >= gate).select(*(c for c in FULL_COLUMNS if c in out.columns), "crossing")


def simple_indicators(ticks: DataFrame, gate: int = 20, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """SMA 20, RSI 14, sample volatility and BUY/SELL (price vs SMA 20) from the 20th tick."""
    ch = chunked(ticks, 20, chunk_rows)
    step = ch.select(
        "*",
        F.avg("price").over(frame(20)).alias("sma_20"),
        F.stddev_samp("price").over(frame(20)).alias("volatility"),
        _diff(F.lit(0.0)).alias("_diff"),
    ).withColumn("rsi", rsi_sums(F.col("_diff"), 14))
    out = unchunk(step).where(F.col("_n") >= gate)
    return out.select(
        "symbol", "ts", "seq", "price", "sma_20", "rsi", "volatility",
        F.when(above(F.col("price"), F.col("sma_20")), "BUY").otherwise("SELL").alias("signal"),
    )


def partial_indicators(ticks: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, keep: list[str] | None = None) -> DataFrame:
    """The stream job's profile, from the first tick: windows hold what is there.

    SMA 5 and 20, sample volatility over 20 rows, a 20-row RSI of mean gains over mean
    losses (NULL when there are no losses), and a three-way SMA 5 / SMA 20 trend.
    """
    return unchunk(with_partial_indicators(chunked(ticks, PARTIAL_HISTORY, chunk_rows))).select(*PARTIAL_COLUMNS, *(keep or []))


def with_partial_indicators(ch: DataFrame) -> DataFrame:
    """Add every partial-profile column on chunked rows."""
    step = ch.select(
        "*",
        F.avg("price").over(frame(5)).alias("sma_5"),
        F.avg("price").over(frame(20)).alias("sma_20"),
        F.stddev_samp("price").over(frame(20)).alias("volatility"),
        _diff(F.lit(None).cast("double")).alias("_diff"),
    )
    gain = F.avg(F.when(F.col("_diff") > 0, F.col("_diff")).when(F.col("_diff").isNotNull(), 0.0)).over(frame(20))
    loss = F.avg(F.when(F.col("_diff") < 0, -F.col("_diff")).when(F.col("_diff").isNotNull(), 0.0)).over(frame(20))
    ratio = F.try_divide(gain, F.nullif(loss, F.lit(0.0)))
    trend = F.when(above(F.col("sma_5"), F.col("sma_20")), "BULLISH").when(below(F.col("sma_5"), F.col("sma_20")), "BEARISH")
    return step.withColumn("rsi", F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio)).withColumn("trend", trend.otherwise("NEUTRAL")).drop("_diff")


def ema_recursive(ticks: DataFrame, span: int = 12, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Recursive EMA seeded with the first price of the row's 101-row window."""
    ch = chunked(ticks, EMA_HISTORY, chunk_rows)
    alpha = 2.0 / (span + 1.0)
    step = ch.withColumn("ema", recursive_ema(F.collect_list("price").over(frame(EMA_HISTORY)), alpha))
    return unchunk(step).select("symbol", "ts", "seq", "price", "ema")


def bollinger_padded(ticks: DataFrame, n: int = 20, k: float = 2.0, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Chart bands with population deviation; rows before the n-th use padding.

    Rows 1..n-1 use the symbol's first price as the middle and row n's deviation (0
    if the symbol is shorter). All of them lie in a series' first chunk.
    """
    ch = chunked(ticks, n, chunk_rows)
    step = ch.select(
        "*",
        F.avg("price").over(frame(n)).alias("_mid"),
        F.stddev_pop("price").over(frame(n)).alias("_dev"),
    )
    whole = Window.partitionBy("symbol", "_chunk")
    joined = unchunk(step.select(
        "*",
        F.max(F.when(F.col("_n") == 1, F.col("price"))).over(whole).alias("_first"),
        F.max(F.when(F.col("_n") == n, F.col("_dev"))).over(whole).alias("_dev_n"),
    ))
    middle = F.when(F.col("_n") >= n, F.col("_mid")).otherwise(F.col("_first"))
    dev = F.when(F.col("_n") >= n, F.col("_dev")).otherwise(F.coalesce(F.col("_dev_n"), F.lit(0.0)))
    return joined.select(
        "symbol", "ts", "seq", "price", middle.alias("middle"),
        (middle + F.lit(k) * dev).alias("upper"), (middle - F.lit(k) * dev).alias("lower"),
    )


def pseudo_candles(ticks: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per tick: open = previous price, close = price, high/low = price x (1 +/- |chg|/100)."""
    ch = chunked(ticks, 1, chunk_rows)
    mag = F.abs(F.col("change_pct_24h")) / 100.0
    step = ch.withColumn("open", F.lag("price").over(chunk_window()))
    return unchunk(step).select(
        "symbol", "ts", "seq", "open",
        (F.col("price") * (1 + mag)).alias("high"),
        (F.col("price") * (1 - mag)).alias("low"),
        F.col("price").alias("close"),
    )


def price_changes(ticks: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Previous price, difference and percent change (NULL if the previous price is 0)."""
    ch = chunked(ticks, 1, chunk_rows)
    step = ch.withColumn("prev_price", F.lag("price").over(chunk_window()))
    diff = F.col("price") - F.col("prev_price")
    return unchunk(step).select(
        "symbol", "ts", "seq", "price", "prev_price", diff.alias("price_diff"),
        (F.try_divide(diff, F.nullif(F.col("prev_price"), F.lit(0.0))) * 100.0).alias("pct_change"),
    )


def volume_confirmation(ticks: DataFrame, n: int = 20, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Volume against its n-row mean, crossed with price direction, in four classes."""
    ch = chunked(ticks, n, chunk_rows)
    step = ch.select(
        "*",
        F.avg("volume_24h").over(frame(n)).alias("_vol_mean"),
        F.lag("price").over(chunk_window()).alias("_prev"),
    )
    ratio = F.when(F.col("_n") >= n, F.try_divide(F.col("volume_24h"), F.nullif(F.col("_vol_mean"), F.lit(0.0))))
    direction = (
        F.when(F.col("price") > F.col("_prev"), "up").when(F.col("price") < F.col("_prev"), "down").otherwise("flat")
    )
    out = unchunk(step).select("symbol", "ts", "seq", ratio.alias("vol_ratio"), direction.alias("direction"))
    cls = (
        F.when(F.col("vol_ratio").isNull() | (F.col("direction") == "flat"), F.lit(None).cast("string"))
        .when((F.col("vol_ratio") > 1) & (F.col("direction") == "up"), "strong_up")
        .when(F.col("direction") == "up", "weak_up")
        .when(F.col("vol_ratio") > 1, "strong_down")
        .otherwise("weak_down")
    )
    return out.withColumn("class", cls)


def volume_mean(n: int = 20) -> dict:
    """Extra indicator column: mean volume over the last n rows (fewer at the start)."""
    return {"volume_mean": F.avg("volume_24h").over(frame(n))}


def confluence_score(ind: DataFrame, near: float = 0.02, squeeze: float = 0.04) -> DataFrame:
    """Count four buy conditions per indicator row; 4 is strong, 3 medium, else weak.

    ``ind`` is the indicator table computed with the ``volume_mean`` extra column.
    """
    j = ind

    def bit(cond):
        return F.coalesce(cond, F.lit(False)).cast("int")

    c1 = bit((F.col("price") > F.col("sma_20")) | (F.col("ema_12") > F.col("ema_26")))
    c2 = bit((F.col("macd") > F.col("macd_signal")) | (F.col("rsi") < 40))
    width = F.try_divide(F.col("bollinger_upper") - F.col("bollinger_lower"), F.nullif(F.col("sma_20"), F.lit(0.0)))
    c3 = bit((F.col("price") <= F.col("bollinger_lower") * (1 + near)) | (width < squeeze))
    c4 = bit(F.col("volume_24h") > F.col("volume_mean"))
    score = (c1 + c2 + c3 + c4).cast("int")
    return j.select("symbol", "ts", "seq", score.alias("score")).withColumn(
        "strength", F.when(F.col("score") == 4, "strong").when(F.col("score") == 3, "medium").otherwise("weak")
    )
