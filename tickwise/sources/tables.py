"""Reading the landed Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import prepare


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Column pruning and filters applied later reach the Parquet scan, so callers
    select only what they use.
    """
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
