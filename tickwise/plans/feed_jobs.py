"""Feed jobs: RSS item extraction and the producer's news collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import news as nw
from tickwise.session import scratch_path
from tickwise.sources.feeds import rss_items
from tickwise.sources.messages import NEWS_TOPIC, encode_messages
from tickwise.sources.tables import read_table

NEWS_MESSAGE_COLUMNS = [
    "fetch_id", "position", "msg_key", "ingested_at", "title", "description", "url", "published_at", "source", "tags",
]


def rss_item_rows(spark: SparkSession, tables_dir: str, per_feed: int = 5) -> DataFrame:
    """The first five items of every well-formed fetched feed document."""
    return rss_items(read_table(spark, tables_dir, "feed_pages"), per_feed)


def collect_news(items: DataFrame) -> DataFrame:
    """Relevant feed items, tagged and keyed as news messages (key: source + '_' + SHA-256 of title)."""
    text = nw.article_text("title", "description")
    return items.where(nw.is_relevant(text)).select(
        "fetch_id", "position",
        F.concat(F.col("source"), F.lit("_"), F.sha2(F.col("title"), 256)).alias("msg_key"),
        F.col("fetched_at").alias("ingested_at"), "title", "description", F.col("link").alias("url"),
        F.col("pub_date").alias("published_at"), "source", nw.tags(text).alias("tags"),
    )


def publish_news(rows: DataFrame, topic_path: str, batch_id: int = 0) -> None:
    """Write each article as keyed UTF-8 JSON to its batch's folder of the news topic."""
    fields = ["title", "description", "url", "published_at", "source", "tags", "ingested_at"]
    encode_messages(rows, NEWS_TOPIC, F.col("msg_key"), fields, ("ingested_at",)).write.mode("overwrite").parquet(
        f"{topic_path}/batch_id={batch_id}")


def news_collect_rows(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """News messages collected from the fetched feeds and published; without ``topic_path`` to a new topic."""
    rows = collect_news(rss_item_rows(spark, tables_dir)).select(*NEWS_MESSAGE_COLUMNS)
    publish_news(rows, topic_path or scratch_path(spark, "news-topic"))
    return rows
