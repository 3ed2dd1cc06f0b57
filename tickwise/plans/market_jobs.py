"""Market snapshot jobs: the gateway snapshot and every market-wide view over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import market as mk
from tickwise.operators.ticks import decoded_prices, latest_snapshot
from tickwise.plans.sqlparts import SNAPSHOT_SQL
from tickwise.session import scratch_path
from tickwise.sources.tables import read_table


def load_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest tick per symbol from the landed quotes."""
    return latest_snapshot(decoded_prices(read_table(spark, tables_dir, "quotes")))


S = f"({SNAPSHOT_SQL})"


def snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway snapshot: the latest tick per symbol, newest first."""
    return load_snapshot(spark, tables_dir)


LATEST_SNAPSHOT_SQL = SNAPSHOT_SQL


def asset_lookup_row(spark: SparkSession, tables_dir: str, symbol: str = " eth ") -> DataFrame:
    """Case- and space-insensitive point lookup of one asset."""
    return mk.asset_lookup(load_snapshot(spark, tables_dir), symbol)


ASSET_LOOKUP_SQL = f"SELECT symbol, ts, price, volume_24h, market_cap, change_pct_24h FROM {S} WHERE symbol = 'ETH'"


def asset_search_rows(spark: SparkSession, tables_dir: str, query: str = "So") -> DataFrame:
    """Substring search over asset names and symbols."""
    return mk.asset_search(load_snapshot(spark, tables_dir), read_table(spark, tables_dir, "assets"), query)


ASSET_SEARCH_SQL = f"""
SELECT s.symbol, a.name, s.price, s.change_pct_24h FROM {S} s LEFT JOIN assets a ON lower(a.symbol) = lower(s.symbol)
WHERE coalesce(contains(lower(a.name), 'so'), false) OR contains(lower(s.symbol), 'so')
"""


def asset_screen_rows(spark: SparkSession, tables_dir: str, min_price: float | None = 1.0,
                      max_price: float | None = 1000.0, only_gainers: bool = True,
                      only_losers: bool = False) -> DataFrame:
    """Assets priced 1..1000 that gained over 24 hours."""
    return mk.asset_screen(load_snapshot(spark, tables_dir), min_price, max_price, only_gainers, only_losers)


ASSET_SCREEN_SQL = f"""
SELECT symbol, price, change_pct_24h FROM {S} WHERE price >= 1 AND price <= 1000 AND change_pct_24h > 0
"""


def asset_name_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name and image per snapshot symbol."""
    return mk.asset_names(load_snapshot(spark, tables_dir), read_table(spark, tables_dir, "assets"))


ASSET_NAMES_SQL = f"""
SELECT s.symbol, coalesce(a.name, upper(s.symbol)) AS name, coalesce(a.image_url, '') AS image_url, s.price
FROM {S} s LEFT JOIN assets a ON lower(a.symbol) = lower(s.symbol)
"""


def market_stats_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset count, total cap and volume, gainers, losers and cached news count."""
    return mk.market_stats(load_snapshot(spark, tables_dir), read_table(spark, tables_dir, "news_items"))


MARKET_STATS_SQL = f"""
SELECT count(*) AS total_assets, sum(market_cap) AS total_market_cap, sum(volume_24h) AS total_volume,
       count(*) FILTER (WHERE change_pct_24h > 0) AS gainers, count(*) FILTER (WHERE change_pct_24h < 0) AS losers,
       (SELECT least(count(DISTINCT seq), 50) FROM news_items) AS news_count
FROM {S}
"""


def market_temperature_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market mood from the mean 24-hour change, with a 0..1 gauge."""
    return mk.market_temperature(load_snapshot(spark, tables_dir))


MARKET_TEMPERATURE_SQL = f"""
SELECT m AS mean_change,
       CASE WHEN m > 5 THEN 'hot' WHEN m > 1 THEN 'warm' WHEN m > -1 THEN 'neutral' WHEN m > -5 THEN 'cool'
            ELSE 'cold' END AS temperature,
       (least(greatest(m, -15), 15) + 15) / 30.0 AS gauge
FROM (SELECT coalesce(avg(change_pct_24h), 0) AS m FROM {S})
"""


def trending_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ten assets by |24-hour change| weighted by volume."""
    return mk.trending(load_snapshot(spark, tables_dir), k)


TRENDING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, symbol) AS INTEGER) AS rank, symbol, score, change_pct_24h,
       volume_24h
FROM (SELECT *, abs(change_pct_24h) * volume_24h AS score FROM {S} WHERE volume_24h > 0)
ORDER BY score DESC, symbol LIMIT 10
"""


def gainer_loser_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gainers descending and losers ascending, each ranked within its side."""
    return mk.gainers_losers(load_snapshot(spark, tables_dir))


GAINERS_LOSERS_SQL = f"""
SELECT symbol, side, CAST(row_number() OVER (PARTITION BY side ORDER BY
         CASE WHEN side = 'gainer' THEN -change_pct_24h ELSE change_pct_24h END, symbol) AS INTEGER) AS rank,
       change_pct_24h
FROM (SELECT *, CASE WHEN change_pct_24h > 0 THEN 'gainer' ELSE 'loser' END AS side FROM {S}
      WHERE change_pct_24h <> 0)
"""


def _cap_rank(k: int) -> str:
    return (f"(SELECT *, CAST(row_number() OVER (ORDER BY market_cap DESC, symbol) AS INTEGER) AS rank "
            f"FROM {S} QUALIFY rank <= {k})")


def market_leader_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ten assets by market cap."""
    return mk.market_leaders(load_snapshot(spark, tables_dir), k)


MARKET_LEADERS_SQL = f"SELECT rank, symbol, market_cap, volume_24h, change_pct_24h FROM {_cap_rank(10)}"


def market_dominance_rows(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Cap share of the top five against the total cap."""
    return mk.market_dominance(load_snapshot(spark, tables_dir), k)


MARKET_DOMINANCE_SQL = f"""
SELECT rank, symbol, market_cap, market_cap / nullif((SELECT sum(market_cap) FROM {S}), 0) * 100 AS share_pct
FROM {_cap_rank(5)}
"""


def dominance_bucket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large, mid and other caps with shares and leading symbols."""
    return mk.dominance_buckets(load_snapshot(spark, tables_dir))


DOMINANCE_BUCKETS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY market_cap DESC, symbol) AS rank,
         CASE WHEN row_number() OVER (ORDER BY market_cap DESC, symbol) <= 3 THEN 'Large Caps'
              WHEN row_number() OVER (ORDER BY market_cap DESC, symbol) <= 10 THEN 'Mid Caps'
              ELSE 'Others' END AS bucket
  FROM {S}
), b AS (SELECT * FROM (VALUES ('Large Caps', 0), ('Mid Caps', 1), ('Others', 2)) v(bucket, ord_)),
t AS (SELECT sum(market_cap) AS total FROM {S}),
g AS (SELECT bucket, sum(market_cap) AS cap, list(symbol ORDER BY rank) AS syms FROM r GROUP BY bucket)
SELECT b.bucket, coalesce(g.cap, 0) AS cap, coalesce(g.cap, 0) / t.total * 100 AS share_pct,
       coalesce(g.syms[1:3], []::VARCHAR[]) AS top_symbols
FROM b LEFT JOIN g ON b.bucket = g.bucket CROSS JOIN t WHERE t.total > 0
"""


def basket_value_row(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Sum of the unit prices of the five largest assets."""
    return mk.basket_value(load_snapshot(spark, tables_dir), k)


BASKET_VALUE_SQL = f"SELECT sum(price) AS basket FROM {_cap_rank(5)}"


def cap_share_sample_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Cap shares within the chart selection of the top four plus six drawn assets."""
    return mk.cap_share_sample(load_snapshot(spark, tables_dir), seed)


def liquidity_profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover, tier and activity label per asset."""
    return mk.liquidity_profile(load_snapshot(spark, tables_dir))


_TURNOVER = "CASE WHEN market_cap = 0 THEN 0 ELSE volume_24h / market_cap END"

LIQUIDITY_PROFILE_SQL = f"""
SELECT symbol, t AS turnover, CASE WHEN t > 0.1 THEN 'High' WHEN t > 0.05 THEN 'Medium' ELSE 'Low' END AS tier,
       CASE WHEN t > 0.2 THEN 'High liquidity' WHEN t > 0.05 THEN 'Active' ELSE 'Thinly traded' END AS activity
FROM (SELECT *, {_TURNOVER} AS t FROM {S})
"""


def liquidity_top_rows(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Fifteen most liquid assets by clamped turnover score, rescaled to 0..10."""
    return mk.liquidity_top(load_snapshot(spark, tables_dir), k)


LIQUIDITY_TOP_SQL = f"""
WITH s AS (
  SELECT symbol, CASE WHEN market_cap <= 0 THEN 0 ELSE least(greatest(volume_24h / market_cap * 100, 0), 20) END
         AS score FROM {S}
), k AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, symbol) AS INTEGER) AS rank FROM s QUALIFY rank <= 15
)
SELECT rank, symbol, score,
       CASE WHEN (SELECT max(score) FROM k) = 0 THEN 0 ELSE score / (SELECT max(score) FROM k) * 10 END AS scaled
FROM k
"""


def net_flow_rows(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """Signed flow proxy for the twelve largest assets, by magnitude."""
    return mk.net_flow(load_snapshot(spark, tables_dir), k)


NET_FLOW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(flow) DESC, symbol) AS INTEGER) AS rank, symbol, flow
FROM (SELECT symbol, CASE WHEN market_cap = 0 THEN 0 ELSE change_pct_24h * volume_24h / market_cap * 100 END AS flow
      FROM {_cap_rank(12)})
"""


def emerging_mover_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest 24-hour changes outside the five largest assets."""
    return mk.emerging_movers(load_snapshot(spark, tables_dir))


EMERGING_MOVERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY change_pct_24h DESC, symbol) AS INTEGER) AS rank, symbol, change_pct_24h,
       CASE WHEN t > 0.2 THEN 'High liquidity' WHEN t > 0.05 THEN 'Active' ELSE 'Thinly traded' END AS activity
FROM (SELECT *, {_TURNOVER} AS t FROM {S} WHERE symbol NOT IN (SELECT symbol FROM {_cap_rank(5)}))
QUALIFY rank <= 6
"""


def market_comparison_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset against unweighted market means."""
    return mk.market_comparison(load_snapshot(spark, tables_dir))


MARKET_COMPARISON_SQL = f"""
SELECT symbol, (price / nullif(ap, 0) - 1) * 100 AS price_vs_avg, change_pct_24h - ac AS change_vs_avg,
       (volume_24h / nullif(av, 0) - 1) * 100 AS volume_vs_avg
FROM {S} CROSS JOIN (SELECT avg(price) AS ap, avg(change_pct_24h) AS ac, avg(volume_24h) AS av FROM {S})
"""


def rank_percentile_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Rank and percentile among the top ten by cap; NULL outside."""
    return mk.rank_percentile(load_snapshot(spark, tables_dir), k)


RANK_PERCENTILE_SQL = f"""
WITH k AS (SELECT symbol, rank FROM {_cap_rank(10)}), n AS (SELECT count(*) AS n FROM k)
SELECT s.symbol, k.rank, (n.n - k.rank) / n.n * 100.0 AS percentile
FROM {S} s LEFT JOIN k ON s.symbol = k.symbol CROSS JOIN n
"""


def snapshot_proxy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History-free rule-of-thumb indicator proxies per asset."""
    return mk.snapshot_proxies(load_snapshot(spark, tables_dir))


SNAPSHOT_PROXIES_SQL = f"""
SELECT symbol, least(greatest(50 + change_pct_24h / 2, 0), 100) AS rsi_proxy, change_pct_24h / 1000 AS macd_proxy,
       price * 0.98 AS sma_proxy, price * 1.01 AS ema_proxy, price * 0.95 AS support_proxy,
       price * 0.9 AS range_low_proxy, price * 1.1 AS range_high_proxy,
       least(greatest({_TURNOVER}, 0), 0.1) * 100 AS volatility_proxy
FROM {S}
"""


def market_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formatted snapshot table, exported as one CSV file with a header."""
    report = mk.market_report(load_snapshot(spark, tables_dir))
    mk.write_report_csv(report, scratch_path(spark, "market-report"))
    return report


def _exact_sql(x: str, digits: int) -> str:
    """Fixed decimals, rounded half away from zero on the double's exact value."""
    return f"printf('%.{digits}f', round(CAST({x} AS DECIMAL(38, 20)), {digits}))"


def _money_sql(x: str) -> str:
    return (f"'$' || CASE WHEN {x} >= 1e9 THEN {_exact_sql(f'{x} / 1e9', 2)} || 'B' "
            f"WHEN {x} >= 1e6 THEN {_exact_sql(f'{x} / 1e6', 2)} || 'M' "
            f"WHEN {x} >= 1e3 THEN {_exact_sql(f'{x} / 1e3', 2)} || 'K' "
            f"WHEN {x} >= 1 THEN {_exact_sql(x, 2)} ELSE {_exact_sql(x, 6)} END")


MARKET_REPORT_SQL = f"""
SELECT symbol, {_money_sql('price')} AS price, {_money_sql('market_cap')} AS market_cap,
       {_money_sql('volume_24h')} AS volume_24h,
       CASE WHEN change_pct_24h >= 0 THEN '+' ELSE '' END || {_exact_sql('change_pct_24h', 2)} || '%' AS change,
       strftime(ts, '%d/%m/%Y %H:%M') AS updated
FROM {S}
"""
