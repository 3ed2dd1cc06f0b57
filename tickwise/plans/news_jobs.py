"""News jobs: relevance, tags, mentions, sentiment, cleaning, dates, ids, dedup, feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions import vocab
from tickwise.operators import news as nw
from tickwise.operators.views import instant
from tickwise.plans.sqlparts import trim_sql
from tickwise.session import checkpointed, scratch_path
from tickwise.sources.store import read_stored, replace_parts, stored_parts, upsert
from tickwise.sources.tables import read_table

AS_OF = "2025-03-03 00:00:00"
UPSERT_SPLIT = "2025-02-17 00:00:00"
#: Articles in a partition of the scored table, about.
PART_ARTICLES = 200_000


def load_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_items")


def load_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon_terms")


def load_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored article table built from the landed news and lexicon."""
    return nw.news_enrich(load_news(spark, tables_dir), load_lexicon(spark, tables_dir))


# ---- SQL building blocks (DuckDB) -------------------------------------------------

def _lit_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


TEXT_SQL = "lower(coalesce(title, '') || ' ' || coalesce(description, ''))"
DISTINCT_NEWS_SQL = "(SELECT * FROM news_items QUALIFY row_number() OVER (PARTITION BY seq) = 1)"


def relevant_sql(text: str = TEXT_SQL) -> str:
    return f"len(list_filter({_lit_list(vocab.RELEVANCE_KEYWORDS)}, lambda k: contains({text}, k))) > 0"


def mentions_sql(text: str = TEXT_SQL) -> str:
    return f"list_filter({_lit_list(vocab.MENTION_KEYWORDS)}, lambda k: contains({text}, k))"


def tags_sql(text: str = TEXT_SQL) -> str:
    parts = ", ".join(
        f"CASE WHEN len(list_filter({_lit_list(words)}, lambda k: contains({text}, k))) > 0 THEN '{tag}' END"
        for tag, words in vocab.TAG_KEYWORDS
    )
    found = f"list_filter([{parts}], lambda x: x IS NOT NULL)"
    return f"CASE WHEN len({found}) > 0 THEN {found} ELSE ['{vocab.DEFAULT_TAG}'] END"


def _rfc_sql(t: str) -> str:
    rx = nw.RFC2822_PATTERN
    months = _lit_list(nw.MONTHS)

    def g(i):
        return f"regexp_extract({t}, '{rx}', {i})"

    zone = g(7)
    off = (f"(CASE WHEN regexp_matches({zone}, '^[+-][0-9]{{4}}$') THEN "
           f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
           f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 4, 2) AS INTEGER)) ELSE 0 END)")
    mon = f"list_position({months}, lower({g(2)}))"
    text = (f"printf('%04d-%02d-%02d %s:%s:%s', CAST({g(3)} AS INTEGER), {mon}, CAST({g(1)} AS INTEGER), "
            f"{g(4)}, {g(5)}, {g(6)})")
    return (f"(CASE WHEN regexp_matches({t}, '{rx}') AND {mon} IS NOT NULL THEN "
            f"try_strptime({text}, '%Y-%m-%d %H:%M:%S') - {off} * INTERVAL 1 MINUTE END)")


def _iso_sql(t: str) -> str:
    rx = nw.ISO8601_PATTERN

    def g(i):
        return f"regexp_extract({t}, '{rx}', {i})"

    zone = g(8)
    off = (f"(CASE WHEN regexp_matches({zone}, '^[+-][0-9]{{2}}:[0-9]{{2}}$') THEN "
           f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
           f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) ELSE 0 END)")
    frac = f"(CASE WHEN {g(7)} = '' THEN 0 ELSE CAST(round(CAST('0' || {g(7)} AS DOUBLE) * 1000000) AS BIGINT) END)"
    base = f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || {g(4)} || ':' || {g(5)} || ':' || {g(6)}, " \
           f"'%Y-%m-%d %H:%M:%S')"
    return (f"(CASE WHEN regexp_matches({t}, '{rx}') THEN {base} + to_microseconds({frac}) "
            f"- {off} * INTERVAL 1 MINUTE END)")


def published_sql(col: str = "published_at", fallback: str = "ingested_at") -> tuple[str, str]:
    t = trim_sql(col)
    rfc, iso = _rfc_sql(t), _iso_sql(t)
    ts = f"coalesce({rfc}, {iso}, timezone('UTC', {fallback}))"
    rule = f"CASE WHEN {rfc} IS NOT NULL THEN 'rfc2822' WHEN {iso} IS NOT NULL THEN 'iso8601' ELSE 'fallback' END"
    return ts, rule


def clean_sql(col: str) -> str:
    out = f"regexp_replace({col}, '{nw.TAG_PATTERN}', '', 'g')"
    for entity, text in nw.HTML_ENTITIES:
        out = f"replace({out}, '{entity}', '{text}')"
    return f"trim(regexp_replace({out}, '{nw.SPACE_PATTERN}', ' ', 'g'))"


def sentiment_sql(key: str, source_sql: str) -> str:
    """(key, polarity, subjectivity, label) for every row of source_sql (which has title, description)."""
    neg = _lit_list(vocab.NEGATORS)
    return f"""
WITH a_ AS (SELECT {key}, regexp_extract_all({TEXT_SQL}, '{nw.TOKEN_PATTERN}') AS toks FROM ({source_sql})),
e_ AS (SELECT {key}, toks, generate_subscripts(toks, 1) AS i FROM a_),
m_ AS (
  SELECT e_.{key}, l.polarity * CASE WHEN i > 1 AND list_contains({neg}, toks[i - 1]) THEN -0.5 ELSE 1 END AS p,
         l.subjectivity AS s
  FROM e_ JOIN lexicon_terms l ON l.term = toks[i]
),
g_ AS (SELECT {key}, avg(p) AS polarity, avg(s) AS subjectivity FROM m_ GROUP BY {key})
SELECT a_.{key}, coalesce(g_.polarity, 0) AS polarity, coalesce(g_.subjectivity, 0) AS subjectivity,
       CASE WHEN coalesce(g_.polarity, 0) > 0.1 + 1e-12 THEN 'POSITIVE'
            WHEN coalesce(g_.polarity, 0) < -0.1 - 1e-12 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS label
FROM a_ LEFT JOIN g_ ON a_.{key} = g_.{key}
"""


_PUB, _RULE = published_sql()
ARTICLE_ID_SQL = "CASE WHEN msg_key IS NOT NULL AND msg_key <> '' THEN msg_key ELSE sha256(title) END"

ENRICHED_SQL = f"""
WITH r AS (
  SELECT {ARTICLE_ID_SQL} AS news_id, seq, coalesce(source, 'unknown') AS source, title, description, url,
         {_PUB} AS published_at, timezone('UTC', ingested_at) AS ingested_at,
         {tags_sql()} AS tags, {mentions_sql()} AS mentions
  FROM {DISTINCT_NEWS_SQL} WHERE {relevant_sql()}
  QUALIFY row_number() OVER (PARTITION BY {ARTICLE_ID_SQL} ORDER BY seq DESC) = 1
), s AS ({sentiment_sql('news_id', 'SELECT news_id, title, description FROM r')})
SELECT r.news_id, seq, source, title, description, url, published_at, ingested_at, tags, mentions,
       s.polarity, s.subjectivity, s.label
FROM r JOIN s ON r.news_id = s.news_id
"""


# ---- jobs ---------------------------------------------------------------------------

def enriched_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole article job: relevant articles, one row per id, tagged, dated and scored.

    The rows are merged into the scored table, and the result is read from there.
    """
    return store_articles(spark, load_enriched(spark, tables_dir), scratch_path(spark, "scored-news"))


def store_articles(spark: SparkSession, enriched: DataFrame, root: str) -> DataFrame:
    """Merge scored articles into the table at ``root`` by id, the larger seq winning.

    The table is split by a hash of the id, since a re-sent article may change every date. The number
    of parts, which their names begin with, follows the table's size: a table that has outgrown its
    parts is split anew, so an update reads and writes no more than the parts its articles fall to.
    """
    def part(parts: int) -> Column:
        return F.concat(F.lit(f"{parts}-"), F.pmod(F.xxhash64("news_id"), F.lit(parts)).cast("string"))

    enriched, names = checkpointed(enriched), stored_parts(spark, root)
    parts = int(names[0].split("-")[0]) if names else 0
    stored = read_stored(spark, root, enriched)
    wanted = 1 << ((stored.count() + enriched.count()) // PART_ARTICLES).bit_length()
    if wanted > parts:
        if names:
            replace_parts(spark, root, stored, part(wanted), drop=names)
        parts = wanted
    return upsert(spark, root, enriched, ["news_id"], ["seq"], by=part(parts))


NEWS_ENRICH_SQL = ENRICHED_SQL


def article_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon polarity, subjectivity, label and confidence per article."""
    return nw.news_sentiment(load_news(spark, tables_dir), load_lexicon(spark, tables_dir))


NEWS_SENTIMENT_SQL = f"""
SELECT seq, polarity, subjectivity, label, 1 - subjectivity AS confidence
FROM ({sentiment_sql('seq', 'SELECT seq, title, description FROM ' + DISTINCT_NEWS_SQL)})
"""


def article_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset keywords found in each article, in list order."""
    return nw.news_mentions(load_news(spark, tables_dir))


NEWS_MENTIONS_SQL = f"SELECT seq, {mentions_sql()} AS mentions FROM {DISTINCT_NEWS_SQL}"


def article_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic tags of each article from the keyword map."""
    return nw.news_tags(load_news(spark, tables_dir))


NEWS_TAGS_SQL = f"SELECT seq, {tags_sql()} AS tags FROM {DISTINCT_NEWS_SQL}"


def relevant_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles mentioning any crypto relevance keyword."""
    return nw.news_relevant(load_news(spark, tables_dir))


NEWS_RELEVANT_SQL = f"SELECT seq, source, title FROM {DISTINCT_NEWS_SQL} WHERE {relevant_sql()}"


def cleaned_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions without markup, with a few entities decoded and white space collapsed."""
    return nw.news_clean_html(load_news(spark, tables_dir))


NEWS_CLEAN_HTML_SQL = f"SELECT seq, {clean_sql('description')} AS clean_description FROM {DISTINCT_NEWS_SQL}"


def truncated_descriptions(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    """Cleaned descriptions cut near 200 characters at a word boundary."""
    return nw.news_truncate(load_news(spark, tables_dir), limit)


def _truncate_sql(c: str) -> str:
    r = f"instr(reverse(substr({c}, 1, 201)), ' ')"
    idx = f"(CASE WHEN {r} > 0 THEN 201 - {r} END)"
    return (f"CASE WHEN length({c}) <= 200 THEN {c} ELSE "
            f"substr({c}, 1, CASE WHEN {idx} > 100 THEN {idx} ELSE 200 END) || '...' END")


NEWS_TRUNCATE_SQL = f"""
SELECT seq, {_truncate_sql('c_')} AS short_description
FROM (SELECT seq, {clean_sql('description')} AS c_ FROM {DISTINCT_NEWS_SQL})
"""


def parsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication time per article: RFC 2822, else ISO 8601, else arrival time."""
    return nw.news_parse_dates(load_news(spark, tables_dir))


NEWS_PARSE_DATES_SQL = f"SELECT seq, {_PUB} AS published, {_RULE} AS parsed_from FROM {DISTINCT_NEWS_SQL}"


def article_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable article ids and sources."""
    return nw.news_ids(load_news(spark, tables_dir))


NEWS_IDS_SQL = f"SELECT seq, {ARTICLE_ID_SQL} AS news_id, coalesce(source, 'unknown') AS source FROM {DISTINCT_NEWS_SQL}"


def article_ages(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Age of each article in its largest whole unit before as_of."""
    return nw.news_age(load_news(spark, tables_dir), instant(as_of))


NEWS_AGE_SQL = f"""
SELECT seq, CASE WHEN s >= 86400 THEN CAST(floor(s / 86400) AS BIGINT) || 'j'
                 WHEN s >= 3600 THEN CAST(floor(s / 3600) AS BIGINT) || 'h'
                 WHEN s >= 60 THEN CAST(floor(s / 60) AS BIGINT) || 'min' ELSE 'maintenant' END AS age
FROM (SELECT seq, floor((epoch_us(TIMESTAMP '{AS_OF}') - epoch_us({_PUB})) / 1000000) AS s FROM {DISTINCT_NEWS_SQL})
"""


def merged_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds merged with the first article per normalised title kept, newest first."""
    return nw.news_merge_dedup(load_news(spark, tables_dir))


NEWS_MERGE_DEDUP_SQL = f"""
WITH b AS (SELECT seq, source, title, {_PUB} AS published, lower({trim_sql('title')}) AS k_ FROM {DISTINCT_NEWS_SQL})
SELECT seq, source, title, published FROM (
  SELECT * FROM b WHERE k_ <> ''
  QUALIFY row_number() OVER (PARTITION BY k_ ORDER BY source ASC NULLS LAST, seq) = 1
  UNION ALL
  SELECT * FROM b WHERE k_ = ''
) ORDER BY published DESC, seq DESC
"""


def news_by_tag_rows(spark: SparkSession, tables_dir: str, tag: str | None = "Bitcoin", limit: int = 20) -> DataFrame:
    """Among the fifty latest arrivals, those tagged 'bitcoin' (ignoring case)."""
    return nw.news_by_tag(load_enriched(spark, tables_dir), tag, limit)


NEWS_BY_TAG_SQL = f"""
SELECT news_id, seq, title, tags FROM (SELECT * FROM ({ENRICHED_SQL}) ORDER BY seq DESC LIMIT 50)
WHERE len(list_filter(tags, lambda x: lower(x) = 'bitcoin')) > 0 ORDER BY seq DESC LIMIT 20
"""


def news_by_category_rows(spark: SparkSession, tables_dir: str, text: str = "eth", limit: int = 10) -> DataFrame:
    """Among the fifty latest published, those with a tag containing 'eth'; all if none."""
    return nw.news_by_category(load_enriched(spark, tables_dir), text, limit)


NEWS_BY_CATEGORY_SQL = f"""
WITH r AS (SELECT *, len(list_filter(tags, lambda x: contains(lower(x), 'eth'))) > 0 AS hit_
           FROM ({ENRICHED_SQL}) ORDER BY published_at DESC, seq DESC LIMIT 50)
SELECT news_id, published_at, title, tags FROM r
WHERE hit_ OR NOT (SELECT coalesce(bool_or(hit_), false) FROM r)
ORDER BY published_at DESC, seq DESC LIMIT 10
"""


def news_feed_rows(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most recently published scored articles."""
    return nw.news_feed(load_enriched(spark, tables_dir), k)


NEWS_FEED_SQL = f"""
SELECT news_id, published_at, source, title, polarity, label, mentions FROM ({ENRICHED_SQL})
ORDER BY published_at DESC, seq DESC LIMIT 20
"""


def sentiment_distribution_rows(spark: SparkSession, tables_dir: str, latest: int = 10) -> DataFrame:
    """Label counts and shares among the ten most recently published articles."""
    return nw.sentiment_distribution(load_enriched(spark, tables_dir), latest)


SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT label, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT * FROM ({ENRICHED_SQL}) ORDER BY published_at DESC, seq DESC LIMIT 10) GROUP BY label
"""


def news_upsert_rows(spark: SparkSession, tables_dir: str, split: str = UPSERT_SPLIT) -> DataFrame:
    """The scored table built from early arrivals, merged with the enriched later arrivals."""
    news = load_news(spark, tables_dir)
    lexicon = load_lexicon(spark, tables_dir)
    cut = instant(split)
    target = nw.news_enrich(news.where(F.col("ingested_at") < cut), lexicon)
    updates = nw.news_enrich(news.where(F.col("ingested_at") >= cut), lexicon)
    root = scratch_path(spark, "scored-news")
    store_articles(spark, target, root)
    return store_articles(spark, updates, root).select("news_id", "seq", "title", "label", "polarity")


NEWS_UPSERT_SQL = f"SELECT news_id, seq, title, label, polarity FROM ({ENRICHED_SQL})"


def serving_sentiment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrow serving sentiment table timed by publication, as the serving store has it after an upsert."""
    rows = nw.serving_sentiment(load_enriched(spark, tables_dir))
    return upsert(spark, scratch_path(spark, "serving-sentiment"), rows, ["time", "source", "title"], [], by=F.to_date("time"))


SERVING_SENTIMENT_SQL = f"""
SELECT published_at AS time, source, label AS sentiment, polarity AS score, coalesce(title, '') AS title
FROM ({ENRICHED_SQL})
QUALIFY row_number() OVER (PARTITION BY published_at, source, coalesce(title, '') ORDER BY seq DESC) = 1
"""
