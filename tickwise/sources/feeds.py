"""RSS documents -> item rows with Spark's built-in XML parser (``from_xml``).

Each fetched document is one XML record parsed against a fixed schema; a document
that is not well-formed parses to NULL and gives no rows. CDATA is unwrapped and
XML entities are decoded by the parser; element prefixes such as ``content:`` and
``media:`` are part of the element names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_IMAGE = "struct<_url: string>"
RSS_SCHEMA = (
    "channel struct<item: array<struct<title: string, link: string, pubDate: string, description: string, "
    f"`content:encoded`: string, summary: string, `media:thumbnail`: {_IMAGE}, enclosure: {_IMAGE}, "
    f"`media:content`: {_IMAGE}>>>"
)
# Text kept exactly as written (no trimming by the parser); title and link are trimmed afterwards.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

from tickwise.functions.columns import trimmed


def _nonempty(c):
    return F.when(F.length(c) > 0, c)


def rss_items(feeds: DataFrame, per_feed: int = 5) -> DataFrame:
    """The first ``per_feed`` items of each fetched (status 200) document, 1-based position."""
    docs = feeds.where(F.col("http_status") == 200).select(
        "fetch_id", "source", "fetched_at", F.from_xml("body", RSS_SCHEMA, XML_OPTIONS).alias("d")
    )
    items = docs.where(F.col("d").isNotNull()).select(
        "fetch_id", "source", "fetched_at",
        F.posexplode(F.slice(F.col("d.channel.item"), 1, int(per_feed))).alias("_pos", "i"),
    )
    i = F.col("i")
    description = F.coalesce(
        _nonempty(i["description"]), _nonempty(i.getField("content:encoded")), _nonempty(i["summary"]), F.lit("")
    )
    image = F.lit(None).cast("string")
    for tag in ("media:content", "enclosure", "media:thumbnail"):
        image = F.when(i.getField(tag).isNotNull(), i.getField(tag).getField("_url")).otherwise(image)
    return items.select(
        "fetch_id", (F.col("_pos") + 1).cast("int").alias("position"), "source", "fetched_at",
        F.coalesce(trimmed(i["title"]), F.lit("")).alias("title"),
        F.coalesce(trimmed(i["link"]), F.lit("")).alias("link"),
        F.coalesce(i["pubDate"], F.lit("")).alias("pub_date"),
        description.alias("description"),
        image.alias("image_url"),
    )
