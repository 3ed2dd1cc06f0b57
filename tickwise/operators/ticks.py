"""Canonical tick table and the row-level views built directly on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import canonical_symbol, first_nonzero

TICK_COLUMNS = [
    "symbol", "ts", "seq", "source", "price", "volume_24h", "market_cap", "change_pct_24h", "price_eur",
]
#: Types that an aggregate can hold in a hash table; with any other it sorts all rows first.
FIXED_WIDTH = (T.BooleanType, T.IntegerType, T.LongType, T.DoubleType, T.DateType, T.TimestampType)


def decoded_prices(quotes: DataFrame, *keep: str) -> DataFrame:
    """Map both price-message dialects onto the canonical tick fields, one row per message.

    Producer rows fill ``price_usd`` and friends, listing rows fill ``current_price``
    and friends. A NULL or zero producer field falls through to the listing field,
    then to 0. Rows without a usable symbol are dropped. ``keep`` names further columns.
    """
    return (
        quotes.select(
            canonical_symbol(F.col("symbol")).alias("symbol"),
            F.col("ts").cast("timestamp").alias("ts"),
            F.col("seq").cast("bigint").alias("seq"),
            F.col("source"),
            first_nonzero("price_usd", "current_price", F.lit(0.0)).alias("price"),
            first_nonzero("volume_24h_usd", "total_volume", F.lit(0.0)).alias("volume_24h"),
            first_nonzero("market_cap_usd", "market_cap", F.lit(0.0)).alias("market_cap"),
            first_nonzero("change_24h", "price_change_percentage_24h", F.lit(0.0)).alias("change_pct_24h"),
            F.col("price_eur").cast("double").alias("price_eur"),
            *keep,
        )
        .where(F.col("symbol").isNotNull())
    )


def latest_version(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that is largest in ``order`` (last write wins).

    An aggregate with ``max_by`` combines partially on the map side, so repeated copies and re-sent versions shrink before the shuffle and no
    key group is ever collected into one task. Columns of numbers and times are taken one by one, from the same row,
    which spares sorting the rows.
    """
    rest = [c for c in df.columns if c not in keys]
    if len(order) == 1 and all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in {*rest, *order}):
        return df.groupBy(*keys).agg(*((F.max(c) if c == order[0] else F.max_by(c, order[0])).alias(c) for c in rest))
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    packed = F.struct(*[F.col(c) for c in rest])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, ordering).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in rest])
    )


def canonicalize_ticks(quotes: DataFrame, columns: list[str] = TICK_COLUMNS) -> DataFrame:
    """Decoded price messages of both dialects -> one tick per (symbol, ts), largest seq wins.

    ``columns`` names what is kept of a tick, with ``symbol``, ``ts`` and ``seq`` among it; fewer are sooner merged.

    Exact repeats (same seq) and later re-sends of the same (symbol, ts) collapse to
    the version with the largest seq, so input order and partitioning do not matter.
    """
    return latest_version(decoded_prices(quotes).select(*columns), ["symbol", "ts"], ["seq"]).select(*columns)


def latest_snapshot(ticks: DataFrame) -> DataFrame:
    """Latest tick per symbol by (ts, seq); one row per symbol, newest first."""
    snap = latest_version(ticks, ["symbol"], ["ts", "seq"])
    return snap.select(
        "symbol", "ts", "seq", "price", "volume_24h", "market_cap", "change_pct_24h", "price_eur"
    ).orderBy(F.col("ts").desc(), F.col("seq").desc(), "symbol")
