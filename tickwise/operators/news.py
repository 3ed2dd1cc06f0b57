"""News cleaning, tagging, sentiment and feed views, all as built-in Spark expressions.

Keyword work uses higher-order array functions over the article text, so it stays
in one projection. Sentiment explodes tokens, joins the fixed-size lexicon by
broadcast, and aggregates the matched tokens per article; the lexicon does not
grow with the data, so its broadcast is size-bounded.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import vocab
from tickwise.functions.columns import trimmed
from tickwise.operators.ticks import latest_version

# Polarity bounds of the three-way label; a mean within rounding noise of a bound
# counts as on it (NEUTRAL).
LABEL_BOUND = 0.1
_NOISE = 1e-12

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
RFC2822_PATTERN = (
    r"^(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+([+-]\d{4}|GMT|UT|Z)$"
)
ISO8601_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
TOKEN_PATTERN = r"\p{L}+"
TAG_PATTERN = r"<[^>]*>"
SPACE_PATTERN = r"[ \t\n\r\f\x0B]+"
# Entities decoded by the cleaner, in this order.
HTML_ENTITIES = [("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " ")]


def distinct_articles(news: DataFrame) -> DataFrame:
    """One row per seq: rows equal in seq are exact copies of one broker message."""
    return news.dropDuplicates(["seq"])


def article_text(title: str = "title", description: str = "description") -> Column:
    """Lower-cased title + ' ' + description, NULL as ''."""
    return F.lower(F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "),
                            F.coalesce(F.col(description), F.lit(""))))


def with_article_text(articles: DataFrame) -> DataFrame:
    """Add ``_text``, the article text, so that the keyword tests share it."""
    return articles.withColumn("_text", article_text())


def _contains_any(text: Column, words: list[str]) -> Column:
    return reduce(or_, [text.contains(w) for w in words])


def is_relevant(text: Column, keywords: list[str] | None = None) -> Column:
    """True when the text holds any relevance keyword as a substring."""
    return _contains_any(text, keywords or vocab.RELEVANCE_KEYWORDS)


def mentions(text: Column, keywords: list[str] | None = None) -> Column:
    """Keywords found in the text as substrings, in list order, each once."""
    words = keywords or vocab.MENTION_KEYWORDS
    return F.array_compact(F.array(*[F.when(text.contains(w), F.lit(w)) for w in words]))


def tags(text: Column, tag_keywords: list[tuple[str, list[str]]] | None = None,
         default: str = vocab.DEFAULT_TAG) -> Column:
    """Tags whose keyword list matches the text, in map order; [default] if none."""
    pairs = tag_keywords or vocab.TAG_KEYWORDS
    found = F.array_compact(F.array(*[F.when(_contains_any(text, words), F.lit(tag)) for tag, words in pairs]))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(default)))


def news_relevant(news: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Articles whose title or description mentions a relevance keyword."""
    return with_article_text(distinct_articles(news)).where(is_relevant(F.col("_text"), keywords)).select("seq", "source", "title")


def news_mentions(news: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Asset keywords per article in fixed list order."""
    return with_article_text(distinct_articles(news)).select("seq", mentions(F.col("_text"), keywords).alias("mentions"))


def news_tags(news: DataFrame) -> DataFrame:
    """Topic tags per article from the keyword map; the upstream tags are ignored."""
    return with_article_text(distinct_articles(news)).select("seq", tags(F.col("_text")).alias("tags"))


def sentiment_scores(articles: DataFrame, lexicon: DataFrame, key: str = "seq",
                     negators: list[str] | None = None) -> DataFrame:
    """Mean lexicon polarity and subjectivity of each article's matched tokens.

    Tokens are maximal runs of letters in the lower-cased text, markup included. A
    matched token right after a negator has its polarity multiplied by -0.5. Returns
    (key, polarity, subjectivity) for articles with at least one match.
    """
    neg = F.array(*[F.lit(w) for w in (negators or vocab.NEGATORS)])
    # The tokens are a column of their own: inside the lambda the text would be split for every token.
    tokens = articles.select(key, F.regexp_extract_all(article_text(), F.lit(TOKEN_PATTERN), F.lit(0)).alias("_tokens"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("_tokens"))
    paired = F.arrays_zip(F.col("_tokens").alias("tok"), before.alias("prev"))
    exploded = tokens.select(key, F.explode(paired).alias("p")).select(key, "p.tok", "p.prev").where("tok is not null")
    lex = lexicon.select(F.col("term").alias("tok"), "polarity", "subjectivity")
    matched = exploded.join(F.broadcast(lex), "tok")
    flip = F.when(F.coalesce(F.array_contains(neg, F.col("prev")), F.lit(False)), F.lit(-0.5)).otherwise(F.lit(1.0))
    return matched.groupBy(key).agg(
        F.avg(F.col("polarity") * flip).alias("polarity"), F.avg("subjectivity").alias("subjectivity")
    )


def sentiment_label(polarity: Column) -> Column:
    """POSITIVE above 0.1, NEGATIVE below -0.1, else NEUTRAL."""
    return (
        F.when(polarity > LABEL_BOUND + _NOISE, "POSITIVE")
        .when(polarity < -LABEL_BOUND - _NOISE, "NEGATIVE")
        .otherwise("NEUTRAL")
    )


def with_sentiment(articles: DataFrame, lexicon: DataFrame, key: str = "seq") -> DataFrame:
    """Add polarity, subjectivity (both 0 without matches) and label."""
    scores = sentiment_scores(articles, lexicon, key)
    j = articles.join(scores, key, "left")
    return (
        j.withColumn("polarity", F.coalesce(F.col("polarity"), F.lit(0.0)))
        .withColumn("subjectivity", F.coalesce(F.col("subjectivity"), F.lit(0.0)))
        .withColumn("label", sentiment_label(F.col("polarity")))
    )


def news_sentiment(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Polarity, subjectivity, three-way label and confidence per article."""
    scored = with_sentiment(distinct_articles(news).select("seq", "title", "description"), lexicon)
    return scored.select("seq", "polarity", "subjectivity", "label", (1.0 - F.col("subjectivity")).alias("confidence"))


def clean_html(col: Column) -> Column:
    """Drop '<...>' runs, decode a few entities in order, collapse white space, trim."""
    out = F.regexp_replace(col, TAG_PATTERN, "")
    for entity, text in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(text))
    return F.trim(F.regexp_replace(out, SPACE_PATTERN, " "))


def news_clean_html(news: DataFrame) -> DataFrame:
    """Cleaned description per article; NULL stays NULL."""
    return distinct_articles(news).select("seq", clean_html(F.col("description")).alias("clean_description"))


def truncate_text(col: Column, limit: int = 200, min_cut: int = 100) -> Column:
    """Cut text longer than ``limit`` at the last space with index <= limit (if > min_cut), add '...'.

    Lengths count Unicode code points. Without a late enough space the cut is at
    ``limit`` characters.
    """
    head = F.substring(col, 1, limit + 1)
    r = F.instr(F.reverse(head), " ")
    idx = F.when(r > 0, F.lit(limit + 1) - r)
    cut_at = F.when(idx > min_cut, idx).otherwise(F.lit(limit))
    return F.when(F.length(col) <= limit, col).otherwise(
        F.concat(F.substring(col, F.lit(1), cut_at), F.lit("..."))
    )


def news_truncate(news: DataFrame, limit: int = 200) -> DataFrame:
    """Cleaned descriptions shortened near ``limit`` characters at a word boundary."""
    return distinct_articles(news).select(
        "seq", truncate_text(clean_html(F.col("description")), limit).alias("short_description")
    )


def _tz_minutes_rfc(zone: Column) -> Column:
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hhmm = F.when(zone.rlike(r"^[+-]\d{4}$"),
                  F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int"))
    return F.coalesce(sign * hhmm, F.lit(0))


def _tz_minutes_iso(zone: Column) -> Column:
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hhmm = F.when(zone.rlike(r"^[+-]\d{2}:\d{2}$"),
                  F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    return F.coalesce(sign * hhmm, F.lit(0))


def _utc(y, mo, d, h, mi, s, offset_minutes: Column) -> Column:
    local = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))
    return local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))


def parse_feed_date(text: Column) -> tuple[Column, Column]:
    """(timestamp, rule) for RFC 2822 text, else ISO 8601 text, else (NULL, NULL).

    Parsed with regular expressions and ``try_make_timestamp`` so weekday names,
    GMT/UT/Z zones and numeric offsets all convert to UTC, and impossible dates
    give NULL instead of failing the job.
    """
    t = trimmed(text)
    rx = RFC2822_PATTERN

    def g(i, pattern=rx):
        return F.regexp_extract(t, pattern, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(g(2))).cast("int")
    rfc = F.when(
        t.rlike(rx) & (month > 0),
        _utc(g(3).cast("int"), month, g(1).cast("int"), g(4).cast("int"), g(5).cast("int"),
             g(6).cast("decimal(8,6)"), _tz_minutes_rfc(g(7))),
    )
    ix = ISO8601_PATTERN
    secs = F.concat(g(6, ix), F.coalesce(F.nullif(g(7, ix), F.lit("")), F.lit(""))).cast("decimal(8,6)")
    iso = F.when(
        t.rlike(ix),
        _utc(g(1, ix).cast("int"), g(2, ix).cast("int"), g(3, ix).cast("int"), g(4, ix).cast("int"),
             g(5, ix).cast("int"), secs, _tz_minutes_iso(g(8, ix))),
    )
    ts = F.coalesce(rfc, iso)
    rule = F.when(rfc.isNotNull(), "rfc2822").when(iso.isNotNull(), "iso8601")
    return ts, rule


def published_time(text: str = "published_at", fallback: str = "ingested_at") -> tuple[Column, Column]:
    """Parsed publication time falling back to arrival time, and which rule applied."""
    ts, rule = parse_feed_date(F.col(text))
    return F.coalesce(ts, F.col(fallback)), F.coalesce(rule, F.lit("fallback"))


def news_parse_dates(news: DataFrame) -> DataFrame:
    """Publication time per article in UTC, with the rule that produced it."""
    ts, rule = published_time()
    return distinct_articles(news).select("seq", ts.alias("published"), rule.alias("parsed_from"))


def article_id(key: str = "msg_key", title: str = "title") -> Column:
    """Message key when present, else the SHA-256 hex of the title (equal titles collapse)."""
    k = F.col(key)
    return F.when(k.isNotNull() & (k != ""), k).otherwise(F.sha2(F.col(title), 256))


def news_ids(news: DataFrame) -> DataFrame:
    """Stable article id and source ('unknown' when missing) per article."""
    return distinct_articles(news).select(
        "seq", article_id().alias("news_id"), F.coalesce(F.col("source"), F.lit("unknown")).alias("source")
    )


def age_text(published: Column, as_of: Column) -> Column:
    """Age in the largest whole unit: '<n>j', '<n>h', '<n>min' or 'maintenant'."""
    s = F.floor((F.unix_micros(as_of) - F.unix_micros(published)) / F.lit(1_000_000))
    return (
        F.when(s >= 86400, F.concat(F.floor(s / 86400).cast("string"), F.lit("j")))
        .when(s >= 3600, F.concat(F.floor(s / 3600).cast("string"), F.lit("h")))
        .when(s >= 60, F.concat(F.floor(s / 60).cast("string"), F.lit("min")))
        .otherwise(F.lit("maintenant"))
    )


def news_age(news: DataFrame, as_of: Column) -> DataFrame:
    """Age of each article relative to ``as_of``."""
    ts, _ = published_time()
    return distinct_articles(news).select("seq", age_text(ts, as_of).alias("age"))


def news_merge_dedup(news: DataFrame) -> DataFrame:
    """Keep the first article per normalised title in (feed name, seq) order, newest first.

    The first row per key is a ``min_by`` aggregate, which combines on the map side,
    so a title repeated by many feeds never gathers in one task. Rows with an empty
    title key are all kept.
    """
    ts, _ = published_time()
    base = distinct_articles(news).select(
        "seq", "source", "title", ts.alias("published"), F.lower(trimmed(F.col("title"))).alias("_key")
    )
    keyed = base.where(F.col("_key") != "")
    order = F.struct(F.col("source").isNull(), F.col("source"), F.col("seq"))
    firsts = keyed.groupBy("_key").agg(F.min_by(F.struct("seq", "source", "title", "published"), order).alias("r"))
    kept = firsts.select("r.*").unionByName(base.where(F.col("_key") == "").drop("_key"))
    return kept.orderBy(F.col("published").desc(), F.col("seq").desc())


ENRICHED_COLUMNS = [
    "news_id", "seq", "source", "title", "description", "url", "published_at", "ingested_at",
    "tags", "mentions", "polarity", "subjectivity", "label",
]


def news_enrich(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Whole article job: relevant rows, one per article id (largest seq), tagged and scored.

    The id dedup runs before tagging and scoring: every derived field is a function
    of the row alone, so scoring only the surviving rows gives the same table and
    skips the re-sent copies.
    """
    base = with_article_text(distinct_articles(news)).where(is_relevant(F.col("_text"))).select(
        article_id().alias("news_id"), "seq", F.coalesce(F.col("source"), F.lit("unknown")).alias("source"),
        "title", "description", "url", "published_at", "ingested_at",
    )
    latest = latest_version(base, ["news_id"], ["seq"])
    ts, _ = published_time()
    text = F.col("_text")
    shaped = with_article_text(latest).select(
        "news_id", "seq", "source", "title", "description", "url", ts.alias("_published"), "ingested_at",
        tags(text).alias("tags"), mentions(text).alias("mentions"),
    ).withColumnRenamed("_published", "published_at")
    return with_sentiment(shaped, lexicon, key="news_id").select(*ENRICHED_COLUMNS)


def latest_by(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` (a distributed top-k)."""
    return df.orderBy(*order).limit(k)


def news_by_tag(enriched: DataFrame, tag: str | None = "Bitcoin", limit: int = 20, window: int = 50) -> DataFrame:
    """Among the ``window`` latest arrivals, those with a tag equal to ``tag`` ignoring case."""
    recent = latest_by(enriched, [F.col("seq").desc()], window)
    if tag is not None:
        t = tag.lower()
        recent = recent.where(F.exists(F.col("tags"), lambda x: F.lower(x) == F.lit(t)))
    return latest_by(recent, [F.col("seq").desc()], limit).select("news_id", "seq", "title", "tags")


def news_by_category(enriched: DataFrame, text: str = "eth", limit: int = 10, window: int = 50) -> DataFrame:
    """Among the ``window`` latest published, those with a tag containing ``text``; all if none match."""
    order = [F.col("published_at").desc(), F.col("seq").desc()]
    recent = latest_by(enriched, order, window)
    q = text.lower()
    flagged = recent.withColumn("_hit", F.exists(F.col("tags"), lambda x: F.lower(x).contains(q)))
    any_hit = flagged.agg(F.max(F.col("_hit").cast("int")).alias("_any"))
    kept = flagged.crossJoin(F.broadcast(any_hit)).where(F.col("_hit") | (F.coalesce(F.col("_any"), F.lit(0)) == 0))
    return latest_by(kept, order, limit).select("news_id", "published_at", "title", "tags")


def news_feed(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k most recently published scored articles."""
    return latest_by(enriched, [F.col("published_at").desc(), F.col("seq").desc()], k).select(
        "news_id", "published_at", "source", "title", "polarity", "label", "mentions"
    )


def sentiment_distribution(enriched: DataFrame, latest: int = 10) -> DataFrame:
    """Count and share of each label among the ``latest`` most recently published articles."""
    chosen = latest_by(enriched, [F.col("published_at").desc(), F.col("seq").desc()], latest)
    counts = chosen.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("label", "count", (F.col("count") / total).alias("share"))


def serving_sentiment(enriched: DataFrame) -> DataFrame:
    """Narrow serving rows timed by publication; key (time, source, title), largest seq wins."""
    rows = enriched.select(
        F.col("published_at").alias("time"), "source", F.col("label").alias("sentiment"),
        F.col("polarity").alias("score"), F.coalesce(F.col("title"), F.lit("")).alias("title"), "seq",
    )
    return latest_version(rows, ["time", "source", "title"], ["seq"]).select(
        "time", "source", "sentiment", "score", "title"
    )
