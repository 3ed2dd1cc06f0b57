"""Numbering and chunking each symbol's series so bounded windows scale past hot symbols.

Every indicator looks back a bounded number of rows (at most 201 for a MACD
crossover). A plain ``Window.partitionBy("symbol")`` would send a symbol's whole
history to one task, and one asset can hold a third of all ticks. Instead:

1. ``number_rows`` gives each tick its position ``_n`` in its symbol's series
   (ordered by ts, seq). Ticks are sorted into ranges of about equal numbers of rows,
   however they are spread over symbols and time; the rows of each symbol in each range
   are counted, and a running sum over these counts says where a range goes on.
2. ``chunk_rows`` cuts each series into chunks of ``chunk_rows`` rows and copies the
   last ``history`` rows of each chunk into the next one as halo rows. Windows then
   run over (symbol, chunk); every non-halo row sees its full look-back, and halo
   rows are dropped after the windows.

The result equals a window over the whole series, whatever the chunk size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpointed

DEFAULT_CHUNK_ROWS = 5_000
#: Rows of a task: as few as the first while cores are idle, never many more than the second.
TASK_ROWS = 5_000, 1_000_000
#: Most rows of a table that goes to all tasks.
BROADCAST_ROWS = 1_000_000
#: What tells chunks apart.
CHUNK = ["symbol", "_chunk"]
#: Groups that chunks are dealt to where a function takes many at once: 100 million rows make groups of 50,000.
CHUNK_GROUPS = 2048


def task_count(df: DataFrame, rows: int) -> int:
    """Tasks that windows over so many rows are dealt to.

    Windows do much work on few bytes, by which Spark would merge them into too few tasks.
    """
    fewest, most = TASK_ROWS
    return max(min(rows // fewest, 3 * df.sparkSession.sparkContext.defaultParallelism), rows // most) + 1


def number_rows(ticks: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add ``_n``: 1-based position of each tick in its symbol's (ts, seq) order.

    Assumes (symbol, ts, seq) is unique, as it is for canonical ticks. ``ticks`` is read several
    times, so it should be stored or checkpointed.
    """
    order = ["symbol", "ts", "seq"]
    ranges = ticks.repartitionByRange(tasks or task_count(ticks, ticks.count()), *order).sortWithinPartitions(*order)
    ranges = checkpointed(ranges.withColumn("_id", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_id", 33))
    runs = ranges.groupBy("symbol", "_range").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("symbol").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = checkpointed(runs.select("symbol", "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    # A row per symbol and one more per border between ranges.
    small = F.broadcast(runs) if runs.count() <= BROADCAST_ROWS else runs
    return ranges.join(small, ["symbol", "_range"]).withColumn("_n", F.col("_id") + F.col("_shift")).drop("_id", "_range", "_shift")


def chunk_rows(numbered: DataFrame, history: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign ``_chunk`` and copy each row into the following chunks it is history for.

    A row at position n belongs to chunk (n-1) div C and is also a halo row
    (``_halo`` true) of every later chunk whose first row lies within n+1..n+history.
    """
    c = int(chunk_rows)
    own = F.floor((F.col("_n") - 1) / F.lit(c))
    last = F.floor((F.col("_n") - 1 + F.lit(int(history))) / F.lit(c))
    return (
        numbered.withColumn("_own", own)
        .withColumn("_chunk", F.explode(F.sequence(F.col("_own"), F.greatest(F.col("_own"), last))))
        .withColumn("_halo", F.col("_chunk") != F.col("_own"))
        .drop("_own")
    )


def chunk_group() -> Column:
    """Number of the group that a chunk is in. Most series are short, and a call for each would cost more than its work."""
    return F.pmod(F.hash(*CHUNK), F.lit(CHUNK_GROUPS))


def chunk_window() -> Window:
    """Window over one chunk of one symbol, oldest first."""
    return Window.partitionBy("symbol", "_chunk").orderBy("_n")


def frame(rows: int) -> Window:
    """The current row and the ``rows - 1`` rows before it."""
    return chunk_window().rowsBetween(-(int(rows) - 1), 0)


def chunked(ticks: DataFrame, history: int, chunk_rows_: int = DEFAULT_CHUNK_ROWS, by: Sequence[Column | str] = CHUNK) -> DataFrame:
    """``number_rows`` then ``chunk_rows``, over ticks that are computed once; ``by`` says what is dealt to tasks."""
    ticks = checkpointed(ticks)
    tasks = task_count(ticks, ticks.count())
    return chunk_rows(number_rows(ticks, tasks), history, chunk_rows_).repartition(tasks, *by)


def unchunk(df: DataFrame) -> DataFrame:
    """Drop halo copies and the helper columns."""
    return df.where(~F.col("_halo")).drop("_halo", "_chunk")


def before_chunks(df: DataFrame, value: Column, combine: Callable[[Column], Column], name: str) -> DataFrame:
    """Add ``name``: ``combine`` (``F.sum`` or ``F.max``) of ``value`` over all earlier rows of the symbol; NULL on its first row.

    ``df`` has ``symbol``, ``_chunk`` and ``_n``. Rows are only put in order within a chunk; what the chunks
    before give is combined from one number each.
    """
    rows = df.withColumn("_value", value)
    first, earlier = Window.unboundedPreceding, -1
    within = combine(F.col("_value")).over(chunk_window().rowsBetween(first, earlier))
    chunks = rows.groupBy("symbol", "_chunk").agg(combine(F.col("_value")).alias("_all")).select(
        "symbol", "_chunk", combine(F.col("_all")).over(Window.partitionBy("symbol").orderBy("_chunk").rowsBetween(first, earlier)).alias("_before")
    )
    total = F.col("_before") + F.col("_within") if combine is F.sum else F.greatest("_before", "_within")
    rows = rows.withColumn("_within", within).join(chunks, ["symbol", "_chunk"])
    return rows.withColumn(name, F.coalesce(total, "_before", "_within")).drop("_value", "_within", "_before")
