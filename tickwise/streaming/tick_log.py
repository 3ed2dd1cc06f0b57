"""Streaming import of the collector's CSV tick logs from a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.streaming.jobs import read_batches, start_batches, write_batch

TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
TICK_LOG_COLUMNS = ["ts", "symbol", "price", "source", "volume_24h", "market_cap"]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Fields of each log line (column ``value``); ``ts`` is NULL where a line is rejected.

    A good line has four fields, none empty: UTC time, symbol, finite price and source. Blank
    lines are no lines.
    """
    fields = lines.where(~F.col("value").rlike(r"^\s*$")).select(F.split("value", ",", -1).alias("f"))
    ts, price = F.try_to_timestamp(F.get("f", F.lit(0))), F.get("f", F.lit(2)).try_cast("double")
    good = (F.size("f") == 4) & F.forall("f", lambda x: x != "") & F.get("f", F.lit(0)).rlike(TIME)
    good &= F.get("f", F.lit(2)).rlike(NUMBER) & (F.abs(price) < float("inf"))
    none = F.lit(None).cast("double")
    return fields.select(F.when(good, ts).alias("ts"), F.get("f", F.lit(1)).alias("symbol"), price.alias("price"), F.get("f", F.lit(3)).alias("source"), none.alias("volume_24h"), none.alias("market_cap"))


def start_tick_log_import(spark: SparkSession, folder: str, root: str, files_per_batch: int = 4, **trigger) -> StreamingQuery:
    """Append the ticks of new log files to ``root``/ticks and each batch's rejected lines to ``root``/rejected."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parsed_lines(batch)
        write_batch(rows.where("ts is not null"), f"{root}/ticks", batch_id)
        write_batch(rows.agg(F.count_if(F.col("ts").isNull()).alias("rejected")), f"{root}/rejected", batch_id)

    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    return start_batches(lines.select("value"), handle, f"{root}/checkpoint", **trigger)


def read_tick_log_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/ticks").select(*TICK_LOG_COLUMNS)
