"""Stored tables that readers see in whole versions.

A table is a folder with ``data`` and ``versions``. Rows are only ever written to new
folders below ``data``; a version is one small file that names the folder of every
partition, and the newest version is the table. Changing some partitions writes those
alone, and readers switch from the old table to the new one when the version file appears.
A job that stops half-way leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickwise.operators.ticks import latest_version
from tickwise.session import checkpointed

VERSION = "part string, folder string"


def _version(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number of the newest version and its folder of each partition; -1 without any."""
    try:
        versions = spark.read.schema(f"{VERSION}, version int").option("basePath", f"{root}/versions").parquet(f"{root}/versions")
        newest = versions.agg(F.max("version")).first()[0]
    except AnalysisException:
        return -1, {}
    rows = versions.where(F.col("version") == newest).collect()  # a row per partition
    return newest, {r["part"]: r["folder"] for r in rows if r["folder"]}


def stored_parts(spark: SparkSession, root: str) -> list[str]:
    """Partitions of the table's newest version."""
    return [*_version(spark, root)[1]]


def read_stored(spark: SparkSession, root: str, like: DataFrame, parts: list[str] | None = None) -> DataFrame:
    """The table's newest version, or some of its partitions, with the columns of ``like``."""
    folders = [folder for part, folder in _version(spark, root)[1].items() if parts is None or part in parts]
    if not folders:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).option("basePath", f"{root}/data").parquet(*folders).select(*like.columns)


def replace_parts(spark: SparkSession, root: str, rows: DataFrame, by: Column | None = None, drop: list[str] | None = None, kept: DataFrame | None = None) -> None:
    """Store ``rows`` as the new content of the partitions they belong to, and drop others.

    ``by``: what partitions the table, a date or a plain word; without one the rows
    replace the whole table. Partitions that neither ``rows`` nor ``drop`` name stay untouched.
    ``kept``: further rows of these partitions, read from the table; they lie together already and aren't shuffled.
    """
    data = f"{root}/data/load={uuid.uuid4().hex[:12]}"
    if by is None:
        rows.write.parquet(data)
        number, folders = _version(spark, root)[0], {"all": data}
    else:
        # Small partitions go to one file, large ones are split.
        rows.withColumn("_part", _part(by)).hint("rebalance", F.col("_part")).write.partitionBy("_part").parquet(data)
        if kept is not None:
            kept.withColumn("_part", _part(by)).write.mode("append").partitionBy("_part").parquet(data)
        written = _parts(spark, data)
        # Only now, so that partitions that others stored meanwhile stay.
        number, folders = _version(spark, root)
        folders = {part: folder for part, folder in folders.items() if part not in (drop or [])}
        folders |= {part: f"{data}/_part={part}" for part in written}
    # A table without partitions still has a version, so that it counts as empty.
    entries = [*folders.items()] or [("", "")]
    spark.createDataFrame(entries, VERSION).coalesce(1).write.parquet(f"{root}/versions/version={number + 1}")


def compact(spark: SparkSession, root: str, like: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge all partitions into one with a row per key, the one largest in ``order``.

    Partitions that arrive meanwhile stay beside it, and readers switch in one step. A reader who
    takes the newest row per key sees the same before and after. Returns the table as it now is.
    """
    parts = stored_parts(spark, root)
    merged = latest_version(read_stored(spark, root, like, parts), keys, order)
    replace_parts(spark, root, merged.select(*like.columns), F.lit("compacted"), drop=parts)
    return read_stored(spark, root, like)


def _part(by: Column) -> Column:
    return F.coalesce(by.cast("string"), F.lit("none"))


def _parts(spark: SparkSession, data: str) -> list[str]:
    """Partitions in a written folder; none if no row was written."""
    try:
        found = spark.read.schema("_part string").option("basePath", data).parquet(data)
        return [r["_part"] for r in found.distinct().collect()]
    except AnalysisException:
        return []


def upsert(spark: SparkSession, root: str, rows: DataFrame, keys: list[str], order: list[str], by: Column | None = None) -> DataFrame:
    """Merge ``rows`` into the table by ``keys``, the row largest in ``order`` winning.

    Of rows that are equal in ``order`` the new one wins. ``by`` must follow from the keys, so that
    a row never changes its partition; only partitions that ``rows`` touch are read and written. Merging the same rows again
    changes nothing. Returns the table as it now is.
    """
    if not stored_parts(spark, root):
        # Nothing to merge with: the rows are read once and need not be stored in between.
        replace_parts(spark, root, latest_version(rows.withColumn("_new", F.lit(1)), keys, [*order, "_new"]).select(*rows.columns), by)
        return read_stored(spark, root, rows)
    rows = checkpointed(rows)
    parts = None if by is None else [r[0] for r in rows.select(_part(by)).distinct().collect()]
    both = read_stored(spark, root, rows, parts).withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
    merged = latest_version(both, keys, [*order, "_new"])
    replace_parts(spark, root, merged.select(*rows.columns), by)
    return read_stored(spark, root, rows)
