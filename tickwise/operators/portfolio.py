"""Personal portfolios from trades: units held, what they cost, and what they are worth."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.asof import nearest_tick
from tickwise.operators.sequence import BROADCAST_ROWS, DEFAULT_CHUNK_ROWS, before_chunks, number_rows
from tickwise.session import checkpointed

UNITS = "decimal(28,18)"  # sums of units are exact, in whatever order
SUMS = "decimal(38,17)"  # sums of sums have a digit less; so have all, in chunks or not
#: What the cost of all purchases depends on after a series' last trade.
END = ["emptied", "shrunk", "after"]


def priced_trades(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``price``, that of the symbol's last tick up to the trade's ``time``; trades without one are dropped.

    ``trades``: ``trade_id`` (unique), ``customer``, ``symbol``, ``time``, ``sells`` and ``usd``.
    """
    known = ticks.where("price > 0")
    found = nearest_tick(trades.withColumnRenamed("trade_id", "event"), known, "time", "price", after=False)
    return found.withColumnRenamed("event", "trade_id").where("price is not null")


def portfolios(trades: DataFrame, ticks: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """What every customer holds of each symbol after all their trades.

    ``trades`` as ``priced_trades`` gives them, in order of ``time`` and ``trade_id``. A sale sells units worth its ``usd``,
    at most those held, and lowers the cost of the rest in proportion. Returns ``customer``, ``symbol``, ``trades``,
    ``units``, ``cost``, ``paid``, ``received`` and ``value`` at the symbol's latest price.

    Trades aren't gone through one by one. Units held are the running sum of all trades less its lowest point
    below zero, and a purchase's remaining cost is the product of what later sales left over. A customer with up to
    ``chunk_rows`` trades has them all in one task. Those of the others are combined from chunks, so one customer
    may have any number of trades.
    """
    series = F.struct("customer", F.col("symbol").alias("of"))
    change = (F.col("usd") / F.col("price") * F.when(F.col("sells"), -1).otherwise(1)).cast(UNITS)
    rows = checkpointed(trades.select(series.alias("symbol"), F.col("time").alias("ts"), F.col("trade_id").alias("seq"), "sells", "usd", "price"))
    busy = checkpointed(rows.groupBy(F.col("symbol.customer").alias("busy")).count().where(F.col("count") > chunk_rows).select("busy"))
    small = F.broadcast(busy) if busy.count() <= BROADCAST_ROWS else busy
    is_busy = F.col("symbol.customer").eqNullSafe(F.col("busy"))

    long = number_rows(checkpointed(rows.join(small, is_busy, "left_semi"))).withColumn("_chunk", F.floor((F.col("_n") - 1) / chunk_rows))
    short = rows.join(small, is_busy, "left_anti")
    found = _totals(short.withColumn("change", change), _before_in_series, _end_of_series).unionByName(
        _totals(long.withColumn("change", change), _before_in_chunks, _end_of_chunks)
    )
    latest = ticks.where("price > 0").groupBy("symbol").agg(F.max_by("price", F.struct("ts", "seq")).alias("latest"))
    found = found.select("symbol.customer", F.col("symbol.of").alias("symbol"), "trades", "units", "cost", "paid", "received")
    return found.join(latest, "symbol", "left").select(
        "customer", "symbol", "trades", "units", "cost", "paid", "received", (F.col("units") * F.col("latest")).alias("value")
    )


def _totals(rows: DataFrame, before: Callable[..., DataFrame], with_end: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What is held of each series after its last trade.

    ``before`` adds what a function makes of a value over a series' earlier rows; ``with_end`` adds ``end``,
    the columns ``END`` of its last row.
    """
    none = F.lit(0).cast(UNITS)
    rows = before(rows, F.col("change"), F.sum, "sum").withColumn("sum", F.coalesce("sum", none).cast(SUMS))  # of earlier trades
    rows = before(rows, -(F.col("sum") + F.col("change")), F.max, "low")
    held = F.col("sum") + F.greatest(F.coalesce("low", none), none)
    after = F.greatest(held + F.col("change"), none)
    rows = rows.select("*", held.cast("double").alias("held"), after.cast("double").alias("after"))
    rows = rows.withColumn("left", F.when(F.col("sells") & (F.col("held") > 0), F.col("after") / F.col("held")).otherwise(1.0))
    # A sale of everything ends all cost before it; the logarithms are those of the other sales.
    empties, log = (F.col("left") == 0).cast("long"), F.when(F.col("left") > 0, F.ln("left")).otherwise(0.0)
    rows = before(rows, empties, F.sum, "emptied").withColumn("emptied", F.coalesce("emptied", F.lit(0)) + empties)
    rows = with_end(before(rows, log, F.sum, "shrunk").withColumn("shrunk", F.coalesce("shrunk", F.lit(0.0)) + log))
    cost = F.when(~F.col("sells") & (F.col("emptied") == F.col("end.emptied")), F.col("usd") * F.exp(F.col("end.shrunk") - F.col("shrunk"))).otherwise(0.0)
    return rows.groupBy("symbol").agg(
        F.count("*").alias("trades"), F.first("end.after").alias("units"), F.sum(cost).alias("cost"),
        F.sum(F.when(~F.col("sells"), F.col("usd")).otherwise(0.0)).alias("paid"),
        F.sum(F.when(F.col("sells"), (F.col("held") - F.col("after")) * F.col("price")).otherwise(0.0)).alias("received"),
    )


def _series(first: int, last: int) -> Window:
    """Trades of one series, for customers with few of them."""
    return Window.partitionBy("symbol").orderBy("ts", "seq").rowsBetween(first, last)


def _before_in_series(rows: DataFrame, value: Column, combine: Callable[[Column], Column], name: str) -> DataFrame:
    return rows.withColumn(name, combine(value).over(_series(Window.unboundedPreceding, -1)))


def _end_of_series(rows: DataFrame) -> DataFrame:
    return rows.withColumn("end", F.last(F.struct(*END)).over(_series(Window.unboundedPreceding, Window.unboundedFollowing)))


def _before_in_chunks(rows: DataFrame, value: Column, combine: Callable[[Column], Column], name: str) -> DataFrame:
    return checkpointed(before_chunks(rows, value, combine, name))


def _end_of_chunks(rows: DataFrame) -> DataFrame:
    return rows.join(rows.groupBy("symbol").agg(F.max_by(F.struct(*END), "_n").alias("end")), "symbol")
