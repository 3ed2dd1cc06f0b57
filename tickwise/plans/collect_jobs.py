"""Collector and producer jobs over landed REST responses.

Each job flattens one kind of response body into typed rows with built-in JSON
functions; no body is parsed in Python. Sinks (tick log, price topic) are
optional arguments so the same job serves a batch backfill and a scheduled poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions import vocab
from tickwise.operators import market as mk
from tickwise.plans.market_jobs import load_snapshot
from tickwise.plans.sqlparts import SNAPSHOT_SQL
from tickwise.session import scratch_path
from tickwise.sources import payloads as pl
from tickwise.sources.messages import encode_messages
from tickwise.sources.tables import read_table

PRICE_MESSAGE_TOPIC = "quotes-raw"


def load_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_payloads")


def quote_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (quote-map response, coin slug) with USD, EUR and cap."""
    return pl.quote_map_flatten(load_payloads(spark, tables_dir))


QUOTE_MAP_FLATTEN_SQL = """
WITH q AS (
  SELECT payload_id, poll_id, body::JSON AS j, unnest(json_keys(body::JSON)) AS coin_id
  FROM api_payloads WHERE kind = 'quote_map' AND http_status = 200
)
SELECT payload_id, poll_id, coin_id,
       coalesce(TRY_CAST(j -> coin_id ->> 'usd' AS DOUBLE), 0) AS usd,
       coalesce(TRY_CAST(j -> coin_id ->> 'eur' AS DOUBLE), 0) AS eur,
       coalesce(TRY_CAST(j -> coin_id ->> 'usd_market_cap' AS DOUBLE), 0) AS usd_market_cap
FROM q
"""


def listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One asset row per market-listing entry, keeping its array position."""
    return pl.listing_flatten(load_payloads(spark, tables_dir))


def _num(e: str, name: str) -> str:
    return f"coalesce(TRY_CAST({e} ->> '{name}' AS DOUBLE), 0)"


def _listing_sql(where: str = "TRUE") -> str:
    return f"""
WITH l AS (
  SELECT payload_id, fetched_at, body::JSON AS j,
         unnest(range(CAST(json_array_length(body::JSON) AS BIGINT))) AS i
  FROM api_payloads WHERE kind = 'listing' AND http_status = 200 AND {where}
), e AS (SELECT payload_id, fetched_at, i, j -> CAST(i AS INT) AS e FROM l)
SELECT payload_id, CAST(i + 1 AS INT) AS position, fetched_at AS ts,
       coalesce(e ->> 'id', '') AS id, upper(coalesce(e ->> 'symbol', '')) AS symbol,
       coalesce(e ->> 'name', '') AS name, coalesce(e ->> 'image', '') AS image,
       {_num('e', 'current_price')} AS current_price, {_num('e', 'market_cap')} AS market_cap,
       coalesce(TRY_CAST(trunc(TRY_CAST(e ->> 'market_cap_rank' AS DOUBLE)) AS INT), 0) AS market_cap_rank,
       {_num('e', 'total_volume')} AS total_volume, {_num('e', 'price_change_24h')} AS price_change_24h,
       {_num('e', 'price_change_percentage_24h')} AS price_change_percentage_24h
FROM e
"""


LISTING_FLATTEN_SQL = _listing_sql()


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows from price-history responses, one per complete [ms, price] pair."""
    return pl.history_flatten(load_payloads(spark, tables_dir))


HISTORY_FLATTEN_SQL = """
WITH h AS (
  SELECT payload_id, request, body::JSON -> 'prices' AS p,
         unnest(range(CAST(coalesce(json_array_length(body::JSON -> 'prices'), 0) AS BIGINT))) AS i
  FROM api_payloads WHERE kind = 'history' AND http_status = 200
), pairs AS (
  SELECT payload_id, request, i, p -> CAST(i AS INT) AS pair FROM h
), v AS (
  SELECT payload_id, request, i, json_array_length(pair) AS n,
         TRY_CAST(pair ->> 0 AS DOUBLE) AS ms, TRY_CAST(pair ->> 1 AS DOUBLE) AS price
  FROM pairs
)
SELECT payload_id, CAST(i + 1 AS INT) AS position, request AS coin_id,
       epoch_ms(CAST(trunc(ms) AS BIGINT)) AS ts, price
FROM v WHERE n >= 2 AND ms IS NOT NULL AND price IS NOT NULL
"""


def coin_id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered coin ids of trending lists and of the first ten search hits."""
    return pl.coin_ids_flatten(load_payloads(spark, tables_dir))


COIN_IDS_FLATTEN_SQL = """
WITH c AS (
  SELECT payload_id, kind, body::JSON -> 'coins' AS coins,
         unnest(range(CAST(coalesce(json_array_length(body::JSON -> 'coins'), 0) AS BIGINT))) AS i
  FROM api_payloads WHERE http_status = 200 AND kind IN ('trending', 'search')
), ids AS (
  SELECT payload_id, kind, i,
         CASE WHEN kind = 'trending' THEN coins -> CAST(i AS INT) -> 'item' ->> 'id'
              ELSE coins -> CAST(i AS INT) ->> 'id' END AS coin_id
  FROM c WHERE kind = 'trending' OR i < 10
)
SELECT payload_id, kind, CAST(i + 1 AS INT) AS position, coin_id FROM ids WHERE coin_id IS NOT NULL
"""


def append_tick_log(rows: DataFrame, log_path: str) -> None:
    """Append (ts, symbol, price, source) as headerless CSV lines to the tick log folder."""
    rows.select("ts", "symbol", "price", "source").write.mode("append").option("header", False).csv(log_path)


def spot_collect_rows(spark: SparkSession, tables_dir: str, tick_log: str | None = None) -> DataFrame:
    """Spot quotes as rows of the CSV tick log, to which they are appended.

    Failed or unreadable quotes are dropped. Without ``tick_log`` a new log is begun.
    """
    rows = pl.spot_collect(load_payloads(spark, tables_dir))
    append_tick_log(rows, tick_log or scratch_path(spark, "tick-log"))
    return rows


SPOT_COLLECT_SQL = """
SELECT payload_id, fetched_at AS ts,
       CASE WHEN request LIKE '%USDT' THEN left(request, length(request) - 4) ELSE request END AS symbol,
       price, 'spot' AS source
FROM (
  SELECT *, CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.price') AS DOUBLE) END AS price
  FROM api_payloads WHERE kind = 'spot' AND http_status = 200
) WHERE price IS NOT NULL
"""


def publish_price_messages(rows: DataFrame, topic_path: str, batch_id: int = 0) -> None:
    """Write each row as a keyed UTF-8 JSON message (key = coin slug) to a topic folder.

    A batch has its own folder, so publishing it again leaves one copy.
    """
    fields = ["coin_id", "symbol", "ts", "price_usd", "price_eur", "market_cap_usd", "volume_24h_usd", "change_24h"]
    msgs = encode_messages(rows, PRICE_MESSAGE_TOPIC, F.col("coin_id"), fields)
    msgs.write.mode("overwrite").parquet(f"{topic_path}/batch_id={batch_id}")


def price_collect_rows(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Each poll's 24-hour tickers enriched with the poll's quote map, published as price messages.

    Without ``topic_path`` a new topic folder is begun.
    """
    rows = pl.price_collect(load_payloads(spark, tables_dir), read_table(spark, tables_dir, "assets"))
    publish_price_messages(rows, topic_path or scratch_path(spark, "price-topic"))
    return rows


PRICE_COLLECT_SQL = f"""
WITH t AS (
  SELECT p.payload_id, p.poll_id, a.coin_id, a.symbol, p.fetched_at AS ts,
         coalesce(TRY_CAST(json_extract_string(p.body, '$.lastPrice') AS DOUBLE), 0) AS price_usd,
         coalesce(TRY_CAST(json_extract_string(p.body, '$.volume') AS DOUBLE), 0) AS vol,
         coalesce(TRY_CAST(json_extract_string(p.body, '$.priceChangePercent') AS DOUBLE), 0) AS change_24h
  FROM api_payloads p JOIN assets a ON a.pair = p.request
  WHERE p.kind = 'ticker_24h' AND p.http_status = 200
), q AS (
  SELECT poll_id, coin_id, arg_max(eur, payload_id) AS eur, arg_max(usd_market_cap, payload_id) AS cap
  FROM ({QUOTE_MAP_FLATTEN_SQL}) GROUP BY poll_id, coin_id
)
SELECT t.payload_id, t.poll_id, t.coin_id, t.symbol, t.ts, t.price_usd,
       CASE WHEN q.coin_id IS NOT NULL THEN q.eur ELSE t.price_usd * {vocab.EUR_PER_USD} END AS price_eur,
       CASE WHEN q.coin_id IS NOT NULL THEN q.cap ELSE 0 END AS market_cap_usd,
       t.vol * t.price_usd AS volume_24h_usd, t.change_24h
FROM t LEFT JOIN q ON q.poll_id = t.poll_id AND q.coin_id = t.coin_id
"""


def source_fallback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset list from the first non-empty source: the gateway snapshot, else the latest listing."""
    snapshot = load_snapshot(spark, tables_dir).select("symbol", "price", "market_cap", "change_pct_24h")
    listing = pl.latest_listing(load_payloads(spark, tables_dir)).select(
        "symbol", F.col("current_price").alias("price"), "market_cap",
        F.col("price_change_percentage_24h").alias("change_pct_24h"),
    )
    return mk.first_nonempty([snapshot, listing])


SOURCE_FALLBACK_SQL = f"""
WITH s AS (
  SELECT 1 AS priority, symbol, price, market_cap, change_pct_24h FROM ({SNAPSHOT_SQL})
  UNION ALL
  SELECT 2, symbol, current_price, market_cap, price_change_percentage_24h
  FROM ({_listing_sql("payload_id = (SELECT arg_max(payload_id, (fetched_at, payload_id)) FROM api_payloads "
                      "WHERE kind = 'listing' AND http_status = 200)")})
)
SELECT CAST(priority AS INT) AS priority, symbol, price, market_cap, change_pct_24h
FROM s WHERE priority = (SELECT min(priority) FROM s)
"""
