"""Market-wide views over the snapshot (one latest tick per symbol).

The snapshot has one row per asset, so it is small next to the tick table, but it
still grows with the number of assets. Top-k views therefore take the k rows with
a distributed ordered limit first and rank only those; whole-snapshot aggregates
are one-row aggregates joined back by broadcast (a one-row side is size-bounded).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import clamp


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank``; order must end in a unique key."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def by_cap() -> list[Column]:
    return [F.col("market_cap").desc(), F.col("symbol")]


def turnover() -> Column:
    """24-hour volume over market cap; 0 when the cap is 0."""
    return F.when(F.col("market_cap") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("volume_24h"), F.col("market_cap"))
    )


def activity_label(t: Column) -> Column:
    return F.when(t > 0.2, "High liquidity").when(t > 0.05, "Active").otherwise("Thinly traded")


def asset_lookup(snapshot: DataFrame, symbol: str) -> DataFrame:
    """Zero or one row: the asset whose symbol equals the argument trimmed and upper-cased."""
    key = symbol.strip().upper()
    return snapshot.where(F.col("symbol") == key).select(
        "symbol", "ts", "price", "volume_24h", "market_cap", "change_pct_24h"
    )


def with_names(snapshot: DataFrame, assets: DataFrame) -> DataFrame:
    """Left join the asset reference on lower-cased symbol, keeping every snapshot row."""
    ref = assets.select(F.lower(F.col("symbol")).alias("_key"), F.col("name").alias("_name"),
                        F.col("image_url").alias("_image"))
    return snapshot.join(ref, F.lower(snapshot["symbol"]) == ref["_key"], "left").drop("_key")


def asset_search(snapshot: DataFrame, assets: DataFrame, query: str) -> DataFrame:
    """Case-insensitive substring search over name and symbol; '' keeps everything."""
    named = with_names(snapshot, assets)
    q = query.lower()
    hit = F.lower(F.col("_name")).contains(q) | F.lower(F.col("symbol")).contains(q)
    rows = named if q == "" else named.where(F.coalesce(hit, F.lit(False)))
    return rows.select("symbol", F.col("_name").alias("name"), "price", "change_pct_24h")


def asset_screen(snapshot: DataFrame, min_price: float | None = None, max_price: float | None = None,
                 only_gainers: bool = False, only_losers: bool = False) -> DataFrame:
    """AND of optional predicates: inclusive price bounds, strict gainer or loser flags."""
    cond = F.lit(True)
    if min_price is not None:
        cond = cond & (F.col("price") >= min_price)
    if max_price is not None:
        cond = cond & (F.col("price") <= max_price)
    if only_gainers:
        cond = cond & (F.col("change_pct_24h") > 0)
    if only_losers:
        cond = cond & (F.col("change_pct_24h") < 0)
    return snapshot.where(cond).select("symbol", "price", "change_pct_24h")


def asset_names(snapshot: DataFrame, assets: DataFrame) -> DataFrame:
    """Display name and image per snapshot symbol with fallbacks (upper symbol, '')."""
    named = with_names(snapshot, assets)
    return named.select(
        "symbol",
        F.coalesce(F.col("_name"), F.upper(F.col("symbol"))).alias("name"),
        F.coalesce(F.col("_image"), F.lit("")).alias("image_url"),
        "price",
    )


def market_stats(snapshot: DataFrame, news: DataFrame, cache_size: int = 50) -> DataFrame:
    """One row of market totals plus the cached article count (at most ``cache_size``)."""
    totals = snapshot.agg(
        F.count(F.lit(1)).alias("total_assets"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("volume_24h").alias("total_volume"),
        F.count_if(F.col("change_pct_24h") > 0).alias("gainers"),
        F.count_if(F.col("change_pct_24h") < 0).alias("losers"),
    )
    cached = news.select("seq").distinct().agg(
        F.least(F.count(F.lit(1)), F.lit(cache_size)).cast("bigint").alias("news_count")
    )
    return totals.crossJoin(cached)


def market_temperature(snapshot: DataFrame) -> DataFrame:
    """Mean 24-hour change (0 if empty), a five-step label and a 0..1 gauge."""
    m = snapshot.agg(F.coalesce(F.avg("change_pct_24h"), F.lit(0.0)).alias("mean_change"))
    c = F.col("mean_change")
    label = (
        F.when(c > 5, "hot").when(c > 1, "warm").when(c > -1, "neutral").when(c > -5, "cool").otherwise("cold")
    )
    return m.select("mean_change", label.alias("temperature"), ((clamp(c, -15.0, 15.0) + 15.0) / 30.0).alias("gauge"))


def trending(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Top k assets with volume by |24-hour change| x volume."""
    scored = snapshot.where(F.col("volume_24h") > 0).withColumn(
        "score", F.abs(F.col("change_pct_24h")) * F.col("volume_24h")
    )
    return top_k(scored, [F.col("score").desc(), F.col("symbol")], k).select(
        "rank", "symbol", "score", "change_pct_24h", "volume_24h"
    )


def gainers_losers(snapshot: DataFrame) -> DataFrame:
    """Gainers by change descending and losers ascending; zero change is neither."""
    c = F.col("change_pct_24h")
    sided = snapshot.where(c != 0).withColumn("side", F.when(c > 0, "gainer").otherwise("loser"))
    w = Window.partitionBy("side").orderBy(F.when(c > 0, -c).otherwise(c), F.col("symbol"))
    return sided.select("symbol", "side", F.row_number().over(w).cast("int").alias("rank"), "change_pct_24h")


def market_leaders(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Top k by market cap with volume and 24-hour change."""
    return top_k(snapshot, by_cap(), k).select("rank", "symbol", "market_cap", "volume_24h", "change_pct_24h")


def _total_cap(snapshot: DataFrame) -> DataFrame:
    return snapshot.agg(F.sum("market_cap").alias("_total"))


def market_dominance(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """Cap share of the top k against the total cap of all assets."""
    top = top_k(snapshot, by_cap(), k)
    j = top.crossJoin(F.broadcast(_total_cap(snapshot)))
    share = F.try_divide(F.col("market_cap"), F.nullif(F.col("_total"), F.lit(0.0))) * 100.0
    return j.select("rank", "symbol", "market_cap", share.alias("share_pct"))


def dominance_buckets(snapshot: DataFrame) -> DataFrame:
    """Large (ranks 1-3), Mid (4-10) and Other caps with share and first three symbols.

    Only the top 13 are ranked; everything below rank 10 is summed as Others by an
    anti join against the top 10, so no global sort of the snapshot is needed.
    """
    top = top_k(snapshot, by_cap(), 13)
    top10 = top.where(F.col("rank") <= 10)
    rest_cap = snapshot.join(F.broadcast(top10.select("symbol")), "symbol", "left_anti").agg(
        F.sum("market_cap").alias("_rest")
    )
    bucket = F.when(F.col("rank") <= 3, "Large Caps").when(F.col("rank") <= 10, "Mid Caps").otherwise("Others")
    ranked = top.withColumn("bucket", bucket)
    per = ranked.groupBy("bucket").agg(
        F.sum(F.when(F.col("rank") <= 10, F.col("market_cap"))).alias("_cap"),
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("symbol")))), lambda s: s["symbol"]
        ).alias("_syms"),
    )
    names = F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(i).alias("_ord")) for i, b in
                      enumerate(["Large Caps", "Mid Caps", "Others"])])
    frame = snapshot.sparkSession.range(1).select(F.inline(names))
    j = (
        frame.join(F.broadcast(per), "bucket", "left")
        .crossJoin(F.broadcast(_total_cap(snapshot)))
        .crossJoin(F.broadcast(rest_cap))
    )
    cap = F.when(F.col("bucket") == "Others", F.coalesce(F.col("_rest"), F.lit(0.0))).otherwise(
        F.coalesce(F.col("_cap"), F.lit(0.0))
    )
    out = j.select(
        "bucket", "_ord", cap.alias("cap"), "_total",
        F.coalesce(F.slice(F.col("_syms"), 1, 3), F.array().cast("array<string>")).alias("top_symbols"),
    ).where(F.col("_total") > 0)
    return out.orderBy("_ord").select(
        "bucket", "cap", (F.col("cap") / F.col("_total") * 100.0).alias("share_pct"), "top_symbols"
    )


def basket_value(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """Sum of the unit prices of the k largest assets by cap; NULL if the snapshot is empty."""
    return top_k(snapshot, by_cap(), k).agg(F.sum("price").alias("basket"))


def cap_share_sample(snapshot: DataFrame, seed: int = 42, small: int = 10, head: int = 4,
                     pool_from: int = 6, pool_to: int = 25, draws: int = 6, flag_pct: float = 4.0) -> DataFrame:
    """Cap shares within a chart selection: the top 4 plus 6 drawn from ranks 6..25.

    With at most ``small`` assets the selection is all of them. The draw is
    reproducible: pool members are ordered by an MD5 of the seed and symbol. Rank 5
    is never drawn. Shares of ``flag_pct`` or more are flagged as major.
    """
    ranked = top_k(snapshot, by_cap(), pool_to)
    n_assets = snapshot.agg(F.count(F.lit(1)).alias("_n"))
    draw_key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("symbol")))
    pool = ranked.where((F.col("rank") >= pool_from) & (F.col("rank") <= pool_to))
    drawn = pool.withColumn("_d", F.row_number().over(Window.orderBy(draw_key, F.col("symbol")))).where(
        F.col("_d") <= draws
    ).drop("_d")
    picked = ranked.where(F.col("rank") <= head).unionByName(drawn)
    chosen = (
        ranked.crossJoin(F.broadcast(n_assets)).where(F.col("_n") <= small).drop("_n")
        .unionByName(picked.crossJoin(F.broadcast(n_assets)).where(F.col("_n") > small).drop("_n"))
    )
    total = chosen.agg(F.sum("market_cap").alias("_sel_total"))
    j = chosen.crossJoin(F.broadcast(total))
    share = F.try_divide(F.col("market_cap"), F.nullif(F.col("_sel_total"), F.lit(0.0))) * 100.0
    return j.select("rank", "symbol", "market_cap", share.alias("share_pct")).withColumn(
        "is_major", F.coalesce(F.col("share_pct") >= flag_pct, F.lit(False))
    ).orderBy("rank")


def liquidity_profile(snapshot: DataFrame) -> DataFrame:
    """Turnover, liquidity tier and activity label per asset."""
    t = turnover()
    return snapshot.select(
        "symbol", t.alias("turnover"),
        F.when(t > 0.1, "High").when(t > 0.05, "Medium").otherwise("Low").alias("tier"),
        activity_label(t).alias("activity"),
    )


def liquidity_top(snapshot: DataFrame, k: int = 15) -> DataFrame:
    """Top k by clamped turnover score (0..20), rescaled to 0..10 by the best kept score."""
    raw = F.try_divide(F.col("volume_24h"), F.col("market_cap")) * 100.0
    score = F.when(F.col("market_cap") <= 0, F.lit(0.0)).otherwise(clamp(raw, 0.0, 20.0))
    top = top_k(snapshot.withColumn("score", score), [F.col("score").desc(), F.col("symbol")], k)
    best = top.agg(F.max("score").alias("_best"))
    j = top.crossJoin(F.broadcast(best))
    scaled = F.when(F.col("_best") == 0, F.lit(0.0)).otherwise(F.col("score") / F.col("_best") * 10.0)
    return j.select("rank", "symbol", "score", scaled.alias("scaled"))


def net_flow(snapshot: DataFrame, k: int = 12) -> DataFrame:
    """Signed flow proxy chg x turnover x 100 for the k largest assets, by magnitude."""
    top = top_k(snapshot, by_cap(), k, rank="_cap_rank")
    flow = F.when(F.col("market_cap") == 0, F.lit(0.0)).otherwise(
        F.col("change_pct_24h") * F.col("volume_24h") / F.col("market_cap") * 100.0
    )
    f = top.withColumn("flow", flow)
    w = Window.orderBy(F.abs(F.col("flow")).desc(), F.col("symbol"))
    return f.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "flow")


def emerging_movers(snapshot: DataFrame, exclude: int = 5, k: int = 6) -> DataFrame:
    """Highest signed 24-hour changes outside the ``exclude`` largest assets, with activity."""
    big = top_k(snapshot, by_cap(), exclude).select("symbol")
    rest = snapshot.join(F.broadcast(big), "symbol", "left_anti")
    top = top_k(rest, [F.col("change_pct_24h").desc(), F.col("symbol")], k)
    return top.select("rank", "symbol", "change_pct_24h", activity_label(turnover()).alias("activity"))


def market_comparison(snapshot: DataFrame) -> DataFrame:
    """Each asset against unweighted market means of price, change and volume."""
    means = snapshot.agg(
        F.avg("price").alias("_p"), F.avg("change_pct_24h").alias("_c"), F.avg("volume_24h").alias("_v")
    )
    j = snapshot.crossJoin(F.broadcast(means))

    def rel(x, m):
        return (F.try_divide(F.col(x), F.nullif(F.col(m), F.lit(0.0))) - 1.0) * 100.0

    return j.select(
        "symbol", rel("price", "_p").alias("price_vs_avg"),
        (F.col("change_pct_24h") - F.col("_c")).alias("change_vs_avg"),
        rel("volume_24h", "_v").alias("volume_vs_avg"),
    )


def rank_percentile(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Rank and (n - rank) / n x 100 among the top n = min(k, rows) by cap; NULL outside."""
    top = top_k(snapshot, by_cap(), k)
    n = top.agg(F.count(F.lit(1)).alias("_n"))
    ranked = top.crossJoin(F.broadcast(n)).select(
        "symbol", "rank", ((F.col("_n") - F.col("rank")) / F.col("_n") * 100.0).alias("percentile")
    )
    return snapshot.select("symbol").join(F.broadcast(ranked), "symbol", "left")


def snapshot_proxies(snapshot: DataFrame) -> DataFrame:
    """History-free rule-of-thumb proxies; they are not real indicators."""
    p = F.col("price")
    c = F.col("change_pct_24h")
    t = F.when(F.col("volume_24h").isNotNull() & F.col("market_cap").isNotNull(), turnover())
    return snapshot.select(
        "symbol",
        clamp(50 + c / 2, 0.0, 100.0).alias("rsi_proxy"),
        (c / 1000.0).alias("macd_proxy"),
        (p * 0.98).alias("sma_proxy"),
        (p * 1.01).alias("ema_proxy"),
        (p * 0.95).alias("support_proxy"),
        (p * 0.9).alias("range_low_proxy"),
        (p * 1.1).alias("range_high_proxy"),
        (clamp(t, 0.0, 0.1) * 100.0).alias("volatility_proxy"),
    )


def fixed_text(x: Column, digits: int) -> Column:
    """``x`` with ``digits`` decimals, rounded half away from zero on the double's exact value.

    Spark's ``round`` and ``format_string`` go by the shortest decimal form: 4.975 gives 4.98, although
    Spark's ``round`` and ``format_string`` go by the shortest decimal form: 4.975 gives 4.98, although
    that double is 4.97499999... A report must print the latter. The part after the point is split into
    two whose products with the scale are exact, so the comparison with the half is exact too.
    NULL for what is no number below 9e18.
    """
    scale, size = 10**digits, F.when(F.abs(x.cast("double")) < 9e18, F.abs(x.cast("double")))
    whole = F.floor(size)
    part = size - whole
    below, spread = F.floor(part * float(scale)), part * float(2**27 + 1)
    high = spread - (spread - part)
    beyond = (high * float(2 * scale) - (2 * below + 1)) + (part - high) * float(2 * scale)
    n = below + F.when(beyond >= 0, 1).otherwise(0)
    whole = whole + F.when(n >= scale, 1).otherwise(0)
    return F.concat(F.when(x < 0, "-").otherwise(""), whole.cast("string"), F.lit("."), F.lpad((n % scale).cast("string"), digits, "0"))


def money_text(x: Column) -> Column:
    """'$' + compact money: B, M, K with 2 decimals from 1e9, 1e6, 1e3; 2 decimals from 1; else 6."""
    body = (
        F.when(x >= 1e9, F.concat(fixed_text(x / 1e9, 2), F.lit("B")))
        .when(x >= 1e6, F.concat(fixed_text(x / 1e6, 2), F.lit("M")))
        .when(x >= 1e3, F.concat(fixed_text(x / 1e3, 2), F.lit("K")))
        .when(x >= 1, fixed_text(x, 2))
        .otherwise(fixed_text(x, 6))
    )
    return F.when(x.isNotNull(), F.concat(F.lit("$"), body))


def percent_text(x: Column) -> Column:
    """Signed percent with 2 decimals, '+' for zero and above."""
    return F.when(
        x.isNotNull(),
        F.concat(F.when(x >= 0, "+").otherwise(""), fixed_text(x, 2), F.lit("%")),
    )


def market_report(snapshot: DataFrame) -> DataFrame:
    """Export-ready snapshot: compact money, signed percent, dd/MM/yyyy HH:mm UTC dates."""
    return snapshot.select(
        "symbol",
        money_text(F.col("price")).alias("price"),
        money_text(F.col("market_cap")).alias("market_cap"),
        money_text(F.col("volume_24h")).alias("volume_24h"),
        percent_text(F.col("change_pct_24h")).alias("change"),
        F.date_format("ts", "dd/MM/yyyy HH:mm").alias("updated"),
    )


def write_report_csv(report: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file with a header.

    A report is bounded by the number of assets, so gathering it into one output
    file is safe; never use this for tick-sized tables.
    """
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def first_nonempty(sources: list[DataFrame]) -> DataFrame:
    """All rows of the first source that has any row, with ``priority`` = its 1-based position.

    Sources are tagged and unioned; the smallest priority present is a one-row
    aggregate broadcast back as a semi-join, so a source is taken whole or not at
    all and nothing passes through the driver.
    """
    tagged = [df.select(F.lit(i + 1).cast("int").alias("priority"), *df.columns) for i, df in enumerate(sources)]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df)
    best = union.agg(F.min("priority").alias("priority"))
    return union.join(F.broadcast(best), "priority", "left_semi")
