"""How far a stream over landed broker records is behind, by its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def files_read(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Names of the files whose batches a stream has committed, as ``file``."""
    logged = spark.read.text(f"{checkpoint}/sources/0").select(F.from_json("value", "path string, batchId bigint").alias("f")).select("f.*")
    done = spark.read.text(f"{checkpoint}/commits").select(F.col("_metadata.file_name").cast("bigint").alias("batchId")).distinct()
    return logged.where("path is not null").join(done, "batchId", "left_semi").select(F.element_at(F.split("path", "/"), -1).alias("file")).distinct()


def stream_lag(spark: SparkSession, records_path: str, checkpoints: dict[str, str]) -> DataFrame:
    """Records of each topic partition that a stream has yet to read.

    ``records_path``: the folder of landed records that the streams watch. ``checkpoints``: for each topic, the
    checkpoint of the stream that reads it, which has committed a batch at least. Returns ``topic``, ``partition``,
    ``read_offset`` (the last one read, or NULL), ``last_offset``, ``unread`` and ``oldest_unread`` (time of the
    oldest such record, or NULL). A record that was delivered again counts once, and as read if its offset was.
    """
    records = spark.read.parquet(records_path).select("topic", "partition", "offset", "timestamp", F.col("_metadata.file_name").alias("file"))
    found = None
    for topic, checkpoint in checkpoints.items():
        own = records.where(F.col("topic") == topic)
        read = own.join(F.broadcast(files_read(spark, checkpoint)), "file", "left_semi").groupBy("partition").agg(F.max("offset").alias("read_offset"))
        # Copies of a record fall together before they are counted.
        each = own.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp")).join(F.broadcast(read), "partition", "left")
        unread = F.col("read_offset").isNull() | (F.col("offset") > F.col("read_offset"))
        lag = each.groupBy("topic", "partition").agg(
            F.first("read_offset").alias("read_offset"), F.max("offset").alias("last_offset"), F.count_if(unread).alias("unread"),
            F.min(F.when(unread, F.col("timestamp"))).alias("oldest_unread"),
        )
        found = lag if found is None else found.unionByName(lag)
    return found
