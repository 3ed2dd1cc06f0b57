"""Flattening landed REST responses (tickers, quote maps, listings, history, id lists).

Every body is JSON text parsed with ``from_json`` against a fixed schema whose
numbers are declared as strings and converted with ``try_cast``: providers send
numbers both bare and quoted, and a bad number must become a default, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import vocab


def ok(payloads: DataFrame, kind: str) -> DataFrame:
    """Successful responses of one kind."""
    return payloads.where((F.col("kind") == kind) & (F.col("http_status") == 200))


def number(c: Column, default: float | None = 0.0) -> Column:
    """Text or JSON number -> double; unreadable or missing -> ``default``."""
    v = c.try_cast("double")
    return v if default is None else F.coalesce(v, F.lit(default))


QUOTE_SCHEMA = "map<string, struct<usd: string, eur: string, usd_market_cap: string>>"


def quote_map_flatten(payloads: DataFrame) -> DataFrame:
    """One row per (quote-map payload, coin slug) with usd, eur and cap; missing numbers are 0."""
    rows = ok(payloads, "quote_map").select(
        "payload_id", "poll_id", F.explode(F.from_json("body", QUOTE_SCHEMA)).alias("coin_id", "q")
    )
    return rows.select(
        "payload_id", "poll_id", "coin_id",
        number(F.col("q.usd")).alias("usd"), number(F.col("q.eur")).alias("eur"),
        number(F.col("q.usd_market_cap")).alias("usd_market_cap"),
    )


LISTING_SCHEMA = (
    "array<struct<id: string, symbol: string, name: string, image: string, current_price: string, "
    "market_cap: string, market_cap_rank: string, total_volume: string, price_change_24h: string, "
    "price_change_percentage_24h: string>>"
)


def listing_flatten(payloads: DataFrame) -> DataFrame:
    """One asset row per listing entry with its 1-based array position; '' and 0 for gaps."""
    rows = ok(payloads, "listing").select(
        "payload_id", F.col("fetched_at").alias("ts"),
        F.posexplode(F.from_json("body", LISTING_SCHEMA)).alias("_pos", "e"),
    )
    return rows.select(
        "payload_id", (F.col("_pos") + 1).cast("int").alias("position"), "ts",
        F.coalesce(F.col("e.id"), F.lit("")).alias("id"),
        F.upper(F.coalesce(F.col("e.symbol"), F.lit(""))).alias("symbol"),
        F.coalesce(F.col("e.name"), F.lit("")).alias("name"),
        F.coalesce(F.col("e.image"), F.lit("")).alias("image"),
        number(F.col("e.current_price")).alias("current_price"),
        number(F.col("e.market_cap")).alias("market_cap"),
        F.coalesce(number(F.col("e.market_cap_rank"), None).try_cast("int"), F.lit(0)).alias("market_cap_rank"),
        number(F.col("e.total_volume")).alias("total_volume"),
        number(F.col("e.price_change_24h")).alias("price_change_24h"),
        number(F.col("e.price_change_percentage_24h")).alias("price_change_percentage_24h"),
    )


def history_flatten(payloads: DataFrame) -> DataFrame:
    """One tick per complete [epoch_ms, price] pair of a price-history response."""
    rows = ok(payloads, "history").select(
        "payload_id", F.col("request").alias("coin_id"),
        F.posexplode(F.from_json("body", "prices array<array<string>>")["prices"]).alias("_pos", "pair"),
    )
    ms = F.element_at(F.col("pair"), 1).try_cast("double")
    price = F.element_at(F.col("pair"), 2).try_cast("double")
    complete = (F.size(F.col("pair")) >= 2) & ms.isNotNull() & price.isNotNull()
    return rows.where(complete).select(
        "payload_id", (F.col("_pos") + 1).cast("int").alias("position"), "coin_id",
        F.timestamp_millis(ms.cast("bigint")).alias("ts"), price.alias("price"),
    )


def coin_ids_flatten(payloads: DataFrame, search_limit: int = 10) -> DataFrame:
    """Ordered coin ids: all of a trending list, the first ``search_limit`` of a search result."""
    good = payloads.where((F.col("http_status") == 200) & F.col("kind").isin("trending", "search"))
    trending_ids = F.transform(
        F.from_json("body", "coins array<struct<item: struct<id: string>>>")["coins"], lambda c: c["item"]["id"]
    )
    search_ids = F.slice(
        F.transform(F.from_json("body", "coins array<struct<id: string>>")["coins"], lambda c: c["id"]),
        1, search_limit,
    )
    ids = F.when(F.col("kind") == "trending", trending_ids).otherwise(search_ids)
    rows = good.select("payload_id", "kind", F.posexplode(ids).alias("_pos", "coin_id"))
    return rows.where(F.col("coin_id").isNotNull()).select(
        "payload_id", "kind", (F.col("_pos") + 1).cast("int").alias("position"), "coin_id"
    )


def spot_collect(payloads: DataFrame, quote: str = "USDT") -> DataFrame:
    """Spot quotes -> tick log rows (payload_id, ts, symbol, price, 'spot'); failed quotes dropped."""
    price = F.get_json_object("body", "$.price").try_cast("double")
    rows = ok(payloads, "spot").withColumn("_price", price).where(F.col("_price").isNotNull())
    symbol = F.when(F.col("request").endswith(quote),
                    F.expr(f"substring(request, 1, length(request) - {len(quote)})")).otherwise(F.col("request"))
    return rows.select(
        "payload_id", F.col("fetched_at").alias("ts"), symbol.alias("symbol"), F.col("_price").alias("price"),
        F.lit("spot").alias("source"),
    )


TICKER_SCHEMA = "symbol string, lastPrice string, volume string, priceChangePercent string"


def price_collect(payloads: DataFrame, assets: DataFrame, eur_per_usd: float = vocab.EUR_PER_USD) -> DataFrame:
    """A poll's 24-hour tickers enriched with its quote map into producer price messages.

    Tickers map to coins through the asset pair. A coin missing from the poll's
    quote map gets an estimated EUR price and cap 0. Both joins are equi-joins on
    keys; the asset reference and a poll's quote rows are small per key.
    """
    t = ok(payloads, "ticker_24h").select(
        "payload_id", "poll_id", "request", F.col("fetched_at").alias("ts"),
        F.from_json("body", TICKER_SCHEMA).alias("b"),
    )
    ref = assets.select(F.col("pair").alias("request"), "coin_id", "symbol")
    tick = t.join(ref, "request").select(
        "payload_id", "poll_id", "coin_id", "symbol", "ts",
        number(F.col("b.lastPrice")).alias("price_usd"),
        number(F.col("b.volume")).alias("_volume"),
        number(F.col("b.priceChangePercent")).alias("change_24h"),
    )
    quotes = quote_map_flatten(payloads).groupBy("poll_id", "coin_id").agg(
        F.max_by(F.struct("eur", "usd_market_cap"), F.col("payload_id")).alias("_q")
    )
    j = tick.join(quotes, ["poll_id", "coin_id"], "left")
    matched = F.col("_q").isNotNull()
    return j.select(
        "payload_id", "poll_id", "coin_id", "symbol", "ts", "price_usd",
        F.when(matched, F.col("_q.eur")).otherwise(F.col("price_usd") * eur_per_usd).alias("price_eur"),
        F.when(matched, F.col("_q.usd_market_cap")).otherwise(F.lit(0.0)).alias("market_cap_usd"),
        (F.col("_volume") * F.col("price_usd")).alias("volume_24h_usd"),
        "change_24h",
    )


def latest_listing(payloads: DataFrame) -> DataFrame:
    """Rows of the newest listing payload (largest fetched_at, then payload_id)."""
    listing = ok(payloads, "listing")
    newest = listing.agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    return listing_flatten(listing.join(F.broadcast(newest), "payload_id", "left_semi"))
