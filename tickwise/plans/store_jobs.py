"""Storage round trips of the tick table: CSV tick log, date-partitioned Parquet,
partition-scoped upsert and the keyed message sink.

Every job writes below a folder it is given (the runnable versions take a fresh
folder under the session's ``spark.checkpoint.dir``), reads the result back and
returns it, so the stored form is what gets checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from tickwise.functions.columns import trimmed
from tickwise.operators import indicators as ind
from tickwise.operators import market as mk
from tickwise.operators.ticks import TICK_COLUMNS, canonicalize_ticks
from tickwise.operators.views import instant
from tickwise.plans.indicator_jobs import load_ticks
from tickwise.plans.sqlparts import TICKS_SQL
from tickwise.session import scratch_path
from tickwise.sources.messages import encode_messages
from tickwise.sources.store import upsert
from tickwise.sources.tables import read_table

# Microsecond ISO 8601 text with zone, so CSV and JSON round trips keep every digit.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TICK_LOG_SCHEMA = StructType([
    StructField("ts", TimestampType()), StructField("symbol", StringType()),
    StructField("price", DoubleType()), StructField("source", StringType()),
    StructField("_bad_line", StringType()),
])
UPSERT_SPLIT = "2025-02-17 00:00:00"
TICK_TOPIC = "ticks"


# ---- CSV tick log ---------------------------------------------------------------------

def write_tick_log(rows: DataFrame, log_path: str, mode: str = "append") -> None:
    """Write (ts, symbol, price, source) as headerless CSV lines."""
    (rows.select("ts", "symbol", "price", "source").write.mode(mode)
     .option("header", False).option("timestampFormat", TIME_FORMAT).csv(log_path))


def read_tick_log(spark: SparkSession, log_path: str) -> tuple[DataFrame, DataFrame]:
    """Read the tick log with its fixed schema -> (good rows, rejected raw lines).

    No header line is consumed. Lines that do not fit the schema land in
    ``_bad_line`` and are returned apart, so the caller can count them.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad_line", "timestampFormat": TIME_FORMAT}
    lines = spark.read.text(log_path).where(trimmed(F.col("value")) != "")
    raw = lines.select(F.from_csv("value", TICK_LOG_SCHEMA.simpleString()[7:-1].replace(":", " "), options).alias("r")).select("r.*")
    good = raw.where(F.col("_bad_line").isNull()).drop("_bad_line")
    bad = raw.where(F.col("_bad_line").isNotNull()).select(F.col("_bad_line").alias("line"))
    return good, bad


def empty_tick_table(spark: SparkSession) -> DataFrame:
    """The (empty) tick log table: the log's four fields plus volume and cap."""
    schema = StructType([
        StructField("ts", TimestampType()), StructField("symbol", StringType()),
        StructField("price", DoubleType()), StructField("source", StringType()),
        StructField("volume_24h", DoubleType()), StructField("market_cap", DoubleType()),
    ])
    return spark.createDataFrame([], schema)


def import_tick_log(spark: SparkSession, log_path: str, table: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Append the log's lines to ``table`` by column name -> (table rows, rejected-line count)."""
    good, bad = read_tick_log(spark, log_path)
    base = table if table is not None else empty_tick_table(spark)
    rows = base.unionByName(good, allowMissingColumns=True)
    return rows, bad.agg(F.count("line").alias("rejected"))


def store_tick_log(spark: SparkSession, log_path: str, root: str) -> DataFrame:
    """Import a log into ``root``/ticks and write its number of rejected lines to ``root``/rejected."""
    rows, rejected = import_tick_log(spark, log_path)
    rows.write.parquet(f"{root}/ticks")
    rejected.write.parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/ticks")


def tick_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks written to a fresh CSV log and appended back into an empty tick table.

    The number of rejected lines is stored beside the table.
    """
    log, root = scratch_path(spark, "tick-log"), scratch_path(spark, "imported-ticks")
    write_tick_log(load_ticks(spark, tables_dir), log)
    return store_tick_log(spark, log, root)


TICK_CSV_IMPORT_SQL = f"""
SELECT ts, symbol, price, source, CAST(NULL AS DOUBLE) AS volume_24h, CAST(NULL AS DOUBLE) AS market_cap
FROM ({TICKS_SQL})
"""


# ---- movers report from the log -------------------------------------------------------

def movers_report(log_rows: DataFrame, k: int = 5) -> DataFrame:
    """Top k symbols by mean tick percent change, with the last logged price.

    Log lines carry no broker sequence; each (symbol, ts) is one line, so time
    alone orders a symbol's series.
    """
    series = log_rows.select("symbol", "ts", F.lit(0).cast("bigint").alias("seq"), "price")
    changes = ind.price_changes(series)
    per_symbol = changes.groupBy("symbol").agg(
        F.avg("pct_change").alias("avg_change"),
        F.max_by("price", F.struct("ts", "seq")).alias("last_price"),
        F.count("pct_change").alias("_n"),
    ).where(F.col("_n") > 0)
    return mk.top_k(per_symbol, [F.col("avg_change").desc(), F.col("symbol")], k).select(
        "rank", "symbol", "avg_change", "last_price"
    )


def price_change_report(spark: SparkSession, log_path: str, report_path: str, k: int = 5) -> DataFrame:
    """Read the CSV log, rank the movers and overwrite a one-file CSV report with header."""
    rows, _ = read_tick_log(spark, log_path)
    report = movers_report(rows, k)
    mk.write_report_csv(report, report_path)
    return spark.read.schema(report.schema).option("header", True).csv(report_path)


def price_change_report_rows(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The movers report built from a fresh CSV log of the ticks."""
    log = scratch_path(spark, "tick-log")
    write_tick_log(load_ticks(spark, tables_dir), log)
    return price_change_report(spark, log, scratch_path(spark, "movers-report"), k)


PRICE_CHANGE_REPORT_SQL = f"""
WITH c AS (
  SELECT symbol, ts, price,
         (price - lag(price) OVER w) / nullif(lag(price) OVER w, 0) * 100 AS pct
  FROM ({TICKS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), s AS (
  SELECT symbol, avg(pct) AS avg_change, arg_max(price, ts) AS last_price, count(pct) AS n
  FROM c GROUP BY symbol
)
SELECT CAST(row_number() OVER (ORDER BY avg_change DESC, symbol) AS INT) AS rank, symbol, avg_change, last_price
FROM s WHERE n > 0 ORDER BY avg_change DESC, symbol LIMIT 5
"""


# ---- date-partitioned Parquet export --------------------------------------------------

def with_event_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("date", F.to_date("ts"))


def export_ticks(ticks: DataFrame, path: str) -> None:
    """Write ticks as Parquet partitioned by the UTC date of ``ts``.

    Rows are sorted by date within each task so a task keeps one open file at a
    time; no shuffle is added, so a hot day is still written by many tasks.
    """
    (with_event_date(ticks).sortWithinPartitions("date").write.mode("errorifexists")
     .partitionBy("date").parquet(path))


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with ``date`` typed as a date."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*columns, F.col("date").cast("date").alias("date"))


def tick_parquet_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ticks exported to a fresh date-partitioned folder and read back."""
    path = scratch_path(spark, "tick-export")
    cols = ["symbol", "ts", "seq", "source", "price", "volume_24h", "market_cap", "change_pct_24h"]
    export_ticks(load_ticks(spark, tables_dir).select(*cols), path)
    return read_export(spark, path, cols)


TICK_PARQUET_EXPORT_SQL = f"""
SELECT symbol, ts, seq, source, price, volume_24h, market_cap, change_pct_24h, CAST(ts AS DATE) AS date
FROM ({TICKS_SQL})
"""


# ---- upsert of later price messages ---------------------------------------------------

def upsert_ticks(spark: SparkSession, root: str, messages: DataFrame) -> DataFrame:
    """Merge price messages into the tick table at ``root`` by (symbol, ts); the larger seq wins.

    Only the dates that the messages touch are read and written, and readers switch to the
    merged table in one step. The same messages again, in any order, change nothing.
    """
    return upsert(spark, root, canonicalize_ticks(messages), ["symbol", "ts"], ["seq"], by=F.to_date("ts"))


def tick_table_upsert_rows(spark: SparkSession, tables_dir: str, split: str = UPSERT_SPLIT) -> DataFrame:
    """Ticks of early arrivals stored by date, merged with the later arrivals."""
    quotes, root = read_table(spark, tables_dir, "quotes"), scratch_path(spark, "tick-table")
    upsert_ticks(spark, root, quotes.where(F.col("received_at") < instant(split)))
    return upsert_ticks(spark, root, quotes.where(F.col("received_at") >= instant(split)))


TICK_TABLE_UPSERT_SQL = f"SELECT {', '.join(TICK_COLUMNS)} FROM ({TICKS_SQL})"


# ---- keyed message sink -----------------------------------------------------------------

MESSAGE_FIELDS = ["symbol", "ts", "seq", "source", "price", "volume_24h", "market_cap", "change_pct_24h", "price_eur"]
MESSAGE_SCHEMA = ("symbol string, ts string, seq bigint, source string, price double, volume_24h double, "
                  "market_cap double, change_pct_24h double, price_eur double")


def publish_ticks(ticks: DataFrame, topic_path: str, batch_id: int) -> None:
    """Write ticks as keyed JSON messages into the batch's folder of a topic sink.

    The batch's folder is overwritten as a whole, so publishing the same batch id
    again leaves one copy.
    """
    msgs = encode_messages(ticks, TICK_TOPIC, F.col("symbol"), MESSAGE_FIELDS)
    msgs.write.mode("overwrite").parquet(f"{topic_path.rstrip('/')}/batch_id={int(batch_id)}")


def read_tick_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    """Decode every message of the topic sink back into tick rows."""
    msgs = spark.read.parquet(topic_path)
    v = F.from_json(F.col("value").cast("string"), MESSAGE_SCHEMA)
    return msgs.select(F.col("key").cast("string").alias("msg_key"), v.alias("m")).select(
        "msg_key", "m.symbol", F.to_timestamp("m.ts").alias("ts"), "m.seq", "m.source", "m.price",
        "m.volume_24h", "m.market_cap", "m.change_pct_24h",
    )


def quote_message_sink_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks published twice under one batch id, then read back from the sink."""
    topic = scratch_path(spark, "tick-topic")
    ticks = load_ticks(spark, tables_dir)
    publish_ticks(ticks, topic, 0)
    publish_ticks(ticks, topic, 0)
    return read_tick_messages(spark, topic)


QUOTE_MESSAGE_SINK_SQL = f"""
SELECT symbol AS msg_key, symbol, ts, seq, source, price, volume_24h, market_cap, change_pct_24h FROM ({TICKS_SQL})
"""
