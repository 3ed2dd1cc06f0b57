"""Time-bucketed views of each symbol's series: returns, candles, grids, correlation.

Everything here aggregates with hash aggregates that combine on the map side
(``min_by``/``max_by``/``count``), so a hot symbol is reduced before any shuffle.
Windows appear only over bounded outputs: a grid of at most 720 points or the
candles of one timeframe per symbol.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators import market as mk
from tickwise.operators.indicators import price_changes
from tickwise.operators.views import instant, minus
from tickwise.session import checkpointed

# Look-back length of each chart timeframe.
TIMEFRAMES = {
    "1H": timedelta(hours=1), "4H": timedelta(hours=4), "24H": timedelta(hours=24),
    "7D": timedelta(days=7), "30D": timedelta(days=30),
}
# Candle width per timeframe.
CANDLE_WIDTHS = {
    "1H": timedelta(minutes=5), "4H": timedelta(minutes=10), "24H": timedelta(hours=1),
    "7D": timedelta(hours=4), "30D": timedelta(hours=12),
}
# Resampling grid per timeframe: number of points and step.
GRIDS = {
    "1H": (60, timedelta(minutes=1)), "4H": (48, timedelta(minutes=5)), "24H": (24, timedelta(hours=1)),
    "7D": (168, timedelta(hours=1)), "30D": (720, timedelta(hours=1)),
}


def _key() -> Column:
    return F.struct(F.col("ts"), F.col("seq"))


def in_timeframe(as_of: str, span: timedelta) -> Column:
    end = instant(as_of)
    return (F.col("ts") > minus(end, span)) & (F.col("ts") <= end)


def period_return(ticks: DataFrame, as_of: str, timeframe: str = "24H") -> DataFrame:
    """Percent return from the first to the last tick inside the timeframe ending at as_of."""
    rows = ticks.where(in_timeframe(as_of, TIMEFRAMES[timeframe]))
    agg = rows.groupBy("symbol").agg(
        F.min_by("price", _key()).alias("first_price"), F.max_by("price", _key()).alias("last_price")
    )
    ret = F.try_divide(F.col("last_price") - F.col("first_price"), F.nullif(F.col("first_price"), F.lit(0.0))) * 100
    return agg.select("symbol", "first_price", "last_price", ret.alias("return_pct"))


def ohlc_candles(ticks: DataFrame, as_of: str, timeframe: str = "7D") -> DataFrame:
    """Open, high, low, close per symbol and epoch-aligned bucket, with an up flag."""
    width = CANDLE_WIDTHS[timeframe]
    rows = ticks.where(in_timeframe(as_of, TIMEFRAMES[timeframe]))
    w_us = int(width.total_seconds() * 1_000_000)
    start = F.timestamp_micros(F.floor(F.unix_micros(F.col("ts")) / F.lit(w_us)).cast("bigint") * F.lit(w_us))
    agg = rows.groupBy("symbol", start.alias("bucket_start")).agg(
        F.min_by("price", _key()).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", _key()).alias("close"), F.count(F.lit(1)).alias("ticks"),
    )
    return agg.select(
        "symbol", "bucket_start", "open", "high", "low", "close", (F.col("close") >= F.col("open")).alias("is_up"),
        "ticks",
    )


def candle_range(candles: DataFrame) -> DataFrame:
    """Each candle's range over the largest range of its symbol, clamped to [0.1, 1]."""
    rng = F.col("high") - F.col("low")
    best = candles.groupBy("symbol").agg(F.max(rng).alias("_best"))
    j = candles.join(best, "symbol")
    rel = F.when(F.col("_best") == 0, F.lit(0.1)).otherwise(
        F.least(F.greatest(rng / F.col("_best"), F.lit(0.1)), F.lit(1.0))
    )
    return j.select("symbol", "bucket_start", rel.alias("rel"))


def series_resample(ticks: DataFrame, as_of: str, timeframe: str = "24H", symbols: DataFrame | None = None) -> DataFrame:
    """Price and volume on a regular grid ending at as_of, last observation carried forward.

    Each tick is assigned to the first grid point at or after it (all older ticks to
    point 1); a map-side-combined ``max_by`` keeps the latest tick per point; the
    grid of every symbol is then filled forward with ``last(ignorenulls)`` over at
    most a few hundred rows per symbol.
    """
    n, step = GRIDS[timeframe]
    step_us = int(step.total_seconds() * 1_000_000)
    end = instant(as_of)
    first_us = F.unix_micros(end) - F.lit((n - 1) * step_us)
    t = ticks if symbols is None else ticks.join(F.broadcast(symbols), "symbol", "left_semi")
    idx = F.greatest(
        F.lit(1),
        (F.ceil((F.unix_micros(F.col("ts")) - first_us) / F.lit(step_us)) + 1).cast("int"),
    )
    per_point = (
        t.where(F.col("ts") <= end)
        .groupBy("symbol", idx.alias("_i"))
        .agg(F.max_by(F.struct("price", "volume_24h"), _key()).alias("_obs"))
    )
    names = t.select("symbol").distinct() if symbols is None else symbols.select("symbol")
    grid = names.select("symbol", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_i"))
    filled = grid.join(per_point, ["symbol", "_i"], "left").withColumn(
        "_last",
        F.last("_obs", ignorenulls=True).over(
            Window.partitionBy("symbol").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    point = F.timestamp_micros(first_us + (F.col("_i") - 1) * F.lit(step_us))
    return filled.select(
        "symbol", point.alias("point"), F.col("_last.price").alias("price"), F.col("_last.volume_24h").alias("volume_24h")
    )


def top_symbols(snapshot: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The k snapshot symbols first in ``order``, computed once (a bounded, broadcastable table)."""
    return checkpointed(mk.top_k(snapshot, order, k).select("symbol"))


def correlation_matrix(ticks: DataFrame, snapshot: DataFrame, as_of: str, k: int = 6) -> DataFrame:
    """Pearson correlation of 24-point resampled prices for all ordered pairs of the top k by cap.

    Population covariance over both population deviations, over points where both
    prices exist; 0 without points or for a constant series; clamped to [-1, 1].
    """
    chosen = top_symbols(snapshot, mk.by_cap(), k)
    grid = checkpointed(series_resample(ticks, as_of, "24H", symbols=chosen).where(F.col("price").isNotNull()))
    a = grid.select(F.col("symbol").alias("symbol_a"), "point", F.col("price").alias("pa"))
    b = grid.select(F.col("symbol").alias("symbol_b"), "point", F.col("price").alias("pb"))
    pairs = chosen.select(F.col("symbol").alias("symbol_a")).crossJoin(
        chosen.select(F.col("symbol").alias("symbol_b"))
    )
    stats = a.join(b, "point").groupBy("symbol_a", "symbol_b").agg(
        F.covar_pop("pa", "pb").alias("_cov"), F.stddev_pop("pa").alias("_sa"), F.stddev_pop("pb").alias("_sb")
    )
    j = pairs.join(stats, ["symbol_a", "symbol_b"], "left")
    raw = F.try_divide(F.col("_cov"), F.nullif(F.col("_sa") * F.col("_sb"), F.lit(0.0)))
    corr = F.least(F.greatest(F.coalesce(raw, F.lit(0.0)), F.lit(-1.0)), F.lit(1.0))
    return j.select("symbol_a", "symbol_b", corr.alias("corr"))


def momentum_heatmap(ticks: DataFrame, snapshot: DataFrame, as_of: str, k: int = 8) -> DataFrame:
    """Returns over 1H, 4H, 24H, 7D and 30D for the k assets with the largest 24-hour change.

    One aggregate computes all five horizons: each horizon's first and last tick are
    ``min_by``/``max_by`` over an ordering that is NULL outside that horizon.
    """
    chosen = top_symbols(snapshot, [F.col("change_pct_24h").desc(), F.col("symbol")], k)
    longest = max(TIMEFRAMES.values())
    rows = ticks.join(F.broadcast(chosen), "symbol", "left_semi").where(in_timeframe(as_of, longest))
    aggs = []
    for name, span in TIMEFRAMES.items():
        inside = F.when(in_timeframe(as_of, span), _key())
        aggs += [F.min_by("price", inside).alias(f"f_{name}"), F.max_by("price", inside).alias(f"l_{name}")]
    per = rows.groupBy("symbol").agg(*aggs)
    full = chosen.join(per, "symbol", "left")

    def ret(name):
        f, l_ = F.col(f"f_{name}"), F.col(f"l_{name}")
        return F.try_divide(l_ - f, F.nullif(f, F.lit(0.0))) * 100

    cells = F.array(*[F.struct(F.lit(n).alias("horizon"), ret(n).alias("return_pct")) for n in TIMEFRAMES])
    return full.select("symbol", F.inline(cells))


def risk_return(ticks: DataFrame, snapshot: DataFrame, k: int = 12) -> DataFrame:
    """Population deviation of tick percent changes, 24-hour change and cap for the top k by cap."""
    chosen = checkpointed(mk.top_k(snapshot, mk.by_cap(), k).select("symbol", "change_pct_24h", "market_cap"))
    mine = ticks.join(F.broadcast(chosen.select("symbol")), "symbol", "left_semi")
    risk = price_changes(mine).groupBy("symbol").agg(F.stddev_pop("pct_change").alias("risk"))
    return chosen.join(risk, "symbol", "left").select("symbol", "risk", "change_pct_24h", "market_cap")


def minmax_normalize(ticks: DataFrame, snapshot: DataFrame, k: int = 5, eps: float = 1e-9) -> DataFrame:
    """Each of the k largest assets' prices scaled to 0..1 over its own series."""
    chosen = top_symbols(snapshot, mk.by_cap(), k)
    mine = ticks.join(F.broadcast(chosen), "symbol", "left_semi")
    bounds = mine.groupBy("symbol").agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    j = mine.join(F.broadcast(bounds), "symbol")
    span = F.col("_hi") - F.col("_lo")
    div = F.when(span < eps, F.lit(1.0)).otherwise(span)
    return j.select("symbol", "ts", ((F.col("price") - F.col("_lo")) / div).alias("norm"))
