"""Feed extraction and news collection against a plain-Python parse of the same documents."""

from __future__ import annotations

import hashlib
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from tickwise.functions import vocab
from tickwise.plans import feed_jobs as fj
from tickwise.sources.feeds import rss_items
from tickwise.sources.tables import read_table

from frames import difference

NS = {"content": "http://purl.org/rss/1.0/modules/content/", "media": "http://search.yahoo.com/mrss/"}
ITEM_COLUMNS = ["fetch_id", "position", "source", "fetched_at", "title", "link", "pub_date", "description", "image_url"]


def parse_items(pages: pd.DataFrame, per_feed: int = 5) -> pd.DataFrame:
    rows = []
    for r in pages.itertuples():
        if r.http_status != 200:
            continue
        try:
            root = ET.fromstring((r.body or "").encode())
        except ET.ParseError:
            continue
        channel = root.find("channel")
        items = [] if channel is None else channel.findall("item")
        for pos, item in enumerate(items[:per_feed], 1):
            def text(tag):
                e = item.find(tag, NS)
                return None if e is None else (e.text or "")
            desc = next((t for t in (text(g) for g in ("description", "content:encoded", "summary")) if t), "")
            image = next((e.get("url") for e in (item.find(g, NS) for g in
                                                  ("media:thumbnail", "enclosure", "media:content")) if e is not None),
                         None)
            rows.append((r.fetch_id, pos, r.source, r.fetched_at, (text("title") or "").strip(),
                         (text("link") or "").strip(), text("pubDate") or "", desc, image))
    return pd.DataFrame(rows, columns=ITEM_COLUMNS)


def collect(items: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in items.itertuples():
        text = (r.title + " " + r.description).lower()
        if not any(k in text for k in vocab.RELEVANCE_KEYWORDS):
            continue
        tags = [t for t, words in vocab.TAG_KEYWORDS if any(w in text for w in words)] or [vocab.DEFAULT_TAG]
        key = f"{r.source}_{hashlib.sha256(r.title.encode()).hexdigest()}"
        rows.append((r.fetch_id, r.position, key, r.fetched_at, r.title, r.description, r.link, r.pub_date,
                     r.source, tags))
    return pd.DataFrame(rows, columns=fj.NEWS_MESSAGE_COLUMNS)


@pytest.fixture(scope="module")
def pages(spark, tables):
    folder, _ = tables
    return folder, read_table(spark, folder, "feed_pages")


def test_rss_items_match_plain_parse(pages):
    _, feeds = pages
    got = rss_items(feeds).toPandas()
    want = parse_items(feeds.toPandas())
    assert len(want) > 0
    assert difference(got, want) is None


def test_news_collect_matches_plain_filter(spark, pages):
    folder, feeds = pages
    got = fj.news_collect_rows(spark, folder).toPandas()
    want = collect(parse_items(feeds.toPandas()))
    assert difference(got, want) is None


def test_malformed_document_gives_no_rows(spark):
    # Made-up feed documents for the test: one complete, one cut off mid-element.
    good = '<rss><channel><item><title> A </title><link>L</link></item></channel></rss>'
    cut = '<rss><channel><item><title>B</title><li'
    df = spark.createDataFrame(
        [(1, "s", None, 200, good), (2, "s", None, 200, cut), (3, "s", None, 503, good)],
        "fetch_id bigint, source string, fetched_at timestamp, http_status int, body string",
    )
    got = rss_items(df).toPandas()
    assert list(got["fetch_id"]) == [1]
    assert got.loc[0, "title"] == "A" and got.loc[0, "description"] == "" and got.loc[0, "pub_date"] == ""
