"""Values worked out by hand, and what readers of stored tables see."""

from __future__ import annotations

import math
import random
import re
import statistics
import tempfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tickwise.functions.columns import canonical_symbol
from tickwise.operators import indicators as ind
from tickwise.operators import market as mk
from tickwise.operators import news as nw
from tickwise.operators import sequence
from tickwise.operators.strategy import strategy_results, strategy_rows, strategy_trades
from tickwise.operators.ticks import canonicalize_ticks, latest_version
from tickwise.plans import news_jobs as nj
from tickwise.plans import store_jobs as st
from tickwise.plans.market_jobs import load_snapshot
from tickwise.sources import store
from tickwise.sources.store import compact, read_stored, replace_parts, stored_parts, upsert

START = datetime(2025, 2, 3)


def ticks_of(spark, prices):
    rows = [("ABC", START + timedelta(minutes=i), i, "test", float(p), 1.0, 1.0, 0.0, None) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, seq long, source string, price double, volume_24h double, market_cap double, change_pct_24h double, price_eur double")


def last(df):
    return df.orderBy(F.desc("seq")).first()


def test_indicators_of_a_rising_series(spark):
    r = last(ind.indicator_table(ticks_of(spark, range(1, 61))))
    assert [r[c] for c in ("sma_5", "sma_10", "sma_20", "sma_50")] == [58, 55.5, 50.5, 35.5]
    assert [r[c] for c in ("volatility", "bollinger_upper", "bollinger_lower", "rsi")] == pytest.approx([5.916080, 62.332160, 38.667840, 100], abs=1e-6)
    assert (r["trend_signal"], r["momentum_signal"], r["volatility_signal"]) == ("BULLISH", "STRONG_SELL", "NORMAL")


def test_rows_begin_with_the_fiftieth_tick(spark):
    assert [ind.indicator_table(ticks_of(spark, range(1, n + 1))).count() for n in (49, 50)] == [0, 1]


def test_relative_strength_and_price_changes(spark):
    steps = [100]
    for _ in range(7):
        steps += [steps[-1] + 2, steps[-1] + 1]
    assert ind.simple_indicators(ticks_of(spark, steps), gate=15).first()["rsi"] == pytest.approx(66.666667, abs=1e-6)
    changes = ind.price_changes(ticks_of(spark, [100, 110, 0, 5])).orderBy("seq").collect()
    assert [r["pct_change"] for r in changes] == [None, pytest.approx(10), -100, None]


def test_a_zero_price_gives_way_to_the_listing_price(spark):
    columns = ["price_usd", "current_price", "volume_24h_usd", "total_volume", "market_cap_usd", "market_cap", "change_24h", "price_change_percentage_24h", "price_eur"]
    row = spark.createDataFrame([(" btc ", START, 1, "x", 0.0, 5.0)], "symbol string, ts timestamp, seq long, source string, price_usd double, current_price double")
    row = row.withColumns({c: F.lit(None).cast("double") for c in columns[2:]})
    assert [(r["symbol"], r["price"]) for r in canonicalize_ticks(row).collect()] == [("BTC", 5.0)]


def test_keywords_and_labels(spark):
    news = spark.createDataFrame([(1, "Ethereum in", "Canada"), (2, "Weather", None)], "seq long, title string, description string")
    assert {r["seq"]: r["mentions"] for r in nw.news_mentions(news).collect()} == {1: ["ethereum", "eth", "ada"], 2: []}
    assert nw.news_tags(news).where("seq = 2").first()["tags"] == ["crypto"]
    labels = spark.createDataFrame([(0.1,), (-0.1,), (0.2,), (-0.2,)], "p double").select(nw.sentiment_label(F.col("p"))).collect()
    assert [r[0] for r in labels] == ["NEUTRAL", "NEUTRAL", "POSITIVE", "NEGATIVE"]


def test_negated_words_count_half_the_other_way(spark):
    news = spark.createDataFrame([(1, "good not good", ""), (2, "", None)], "seq long, title string, description string")
    lexicon = spark.createDataFrame([("good", 0.8, 0.5)], "term string, polarity double, subjectivity double")
    assert [tuple(r) for r in nw.sentiment_scores(news, lexicon).collect()] == [(1, pytest.approx(0.2), 0.5)]


def test_cap_share_selection(spark, tables):
    snapshot = load_snapshot(spark, tables[0])
    rows = mk.cap_share_sample(snapshot).collect()
    ranks = [r["rank"] for r in rows]
    assert len(rows) == 10 and ranks[:4] == [1, 2, 3, 4] and all(6 <= r <= 25 for r in ranks[4:])
    assert sum(r["share_pct"] for r in rows) == pytest.approx(100) and all(r["is_major"] == (r["share_pct"] >= 4) for r in rows)
    assert rows == mk.cap_share_sample(snapshot).collect()
    assert mk.cap_share_sample(snapshot.limit(7)).count() == 7


def test_rejected_log_lines_are_counted(spark):
    log = tempfile.mkdtemp(prefix="tickwise-test-", dir="/tmp")
    # Made-up log lines: one good, one cut off, one without a price.
    lines = ["2025-02-03T00:00:07.123456Z,BTC,1.5,spot", "2025-02-03T00:0", "2025-02-03T00:00:08.000000Z,BTC,none,spot"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.mode("append").text(log)
    rows, rejected = st.import_tick_log(spark, log)
    assert [r["price"] for r in rows.collect()] == [1.5] and rejected.first()["rejected"] == 2


def test_readers_switch_between_whole_versions(spark):
    root = tempfile.mkdtemp(prefix="tickwise-test-", dir="/tmp")
    day = F.to_date("ts")
    first = spark.createDataFrame([("a", START, 1), ("b", START + timedelta(days=1), 1)], "k string, ts timestamp, seq long")
    assert read_stored(spark, root, first).count() == 0
    replace_parts(spark, root, first, day)
    before = read_stored(spark, root, first)
    update = spark.createDataFrame([("a", START, 2), ("a", START, 0)], "k string, ts timestamp, seq long")
    for _ in range(2):
        after = upsert(spark, root, update, ["k", "ts"], ["seq"], day)
        assert {(r["k"], r["seq"]) for r in after.collect()} == {("a", 2), ("b", 1)} and after.count() == 2
    # A reader that opened the table earlier still sees it as it was, and the other day's file is the same.
    assert {(r["k"], r["seq"]) for r in before.collect()} == {("a", 1), ("b", 1)}
    assert set(before.where("k = 'b'").inputFiles()) & set(after.inputFiles())
    replace_parts(spark, root, first.limit(0), day, drop=["2025-02-03"])
    assert [r["k"] for r in read_stored(spark, root, first).collect()] == ["b"]


def test_compacting_changes_nothing_for_readers(spark):
    root = tempfile.mkdtemp(prefix="tickwise-test-", dir="/tmp")
    rows = spark.createDataFrame([("a", "x", 1), ("a", "y", 3), ("b", "y", 2), ("a", "z", 2)], "k string, batch string, seq long")
    replace_parts(spark, root, rows, F.col("batch"))
    for _ in range(2):  # with a batch delivered again in between
        assert {tuple(r) for r in compact(spark, root, rows, ["k"], ["seq"]).collect()} == {("a", "y", 3), ("b", "y", 2)}
        replace_parts(spark, root, rows.where("batch = 'y'"), F.col("batch"))
    assert read_stored(spark, root, rows).count() == 4


def test_report_numbers_are_rounded_on_their_exact_value(spark):
    random.seed(8)
    values = [0.0, -0.001, 4.975, 1.005, 0.125, 2.5, 1e15 / 7, 0.0000005, 0.9999995, 999.995, 1.115, -1.115]
    values += [random.choice([1, -1]) * round(random.uniform(0, 1000), random.choice([3, 7, 12])) for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in [*values, None, float("nan"), float("inf")]], "x double")
    got = rows.select("x", mk.fixed_text(F.col("x"), 2), mk.fixed_text(F.col("x"), 6)).collect()
    for x, two, six in got[:len(values)]:
        assert (two, six) == tuple(str(Decimal(x).quantize(Decimal(1).scaleb(-d), ROUND_HALF_UP)) for d in (2, 6))
    assert [tuple(r)[1:] for r in got[len(values):]] == [(None, None)] * 3


def test_white_space_around_symbols_and_titles_is_no_part_of_them(spark):
    # Made-up articles and symbols.
    assert [r[0] for r in spark.createDataFrame([("\tbtc\r\n",), (" \n",), ("a b ",)], "s string").select(canonical_symbol(F.col("s"))).collect()] == ["BTC", None, "A B"]
    rows = [(1, "a", "\nBitcoin rises\t", START, ""), (2, "b", "bitcoin RISES", START, "")]
    news = spark.createDataFrame([(*r, None, None, None) for r in rows], "seq long, source string, title string, ingested_at timestamp, published_at string, description string, url string, tags array<string>")
    assert nw.news_merge_dedup(news).count() == 1


def test_rejected_log_lines_are_counted_beside_the_table(spark):
    log, root = (tempfile.mkdtemp(prefix="tickwise-test-", dir="/tmp") for _ in range(2))
    with open(f"{log}/ticks.csv", "w") as f:  # made-up log lines
        f.write("2025-02-03T00:00:00.000000Z,BTC,1.5,test\nbroken\n2025-02-03T00:00:00.000000Z,BTC,much,test\n \n")
    table = st.store_tick_log(spark, log, f"{root}/imported")
    assert table.count() == 1 and table.first()["price"] == 1.5
    assert spark.read.parquet(f"{root}/imported/rejected").first()["rejected"] == 2


def test_article_table_is_split_by_its_size(spark, monkeypatch):
    monkeypatch.setattr(nj, "PART_ARTICLES", 10)
    root = tempfile.mkdtemp(prefix="tickwise-test-", dir="/tmp")
    for first, last_, parts in ((0, 5, 1), (3, 40, 8), (30, 100, 16), (99, 101, 16)):
        batch = spark.range(first, last_).select(F.col("id").cast("string").alias("news_id"), F.lit(last_).alias("seq"))
        table = nj.store_articles(spark, batch, f"{root}/table")
        assert {int(p.split("-")[0]) for p in stored_parts(spark, f"{root}/table")} == {parts}
    assert {(r["news_id"], r["seq"]) for r in table.collect()} == {(str(i), 5 if i < 3 else 40 if i < 30 else 100 if i < 99 else 101) for i in range(101)}


def test_backtest_equals_going_through_the_rows(spark):
    """Also with chunks so small that rounds, peaks and growth run over many of them."""
    random.seed(10)
    prices = [100.0]
    for i in range(900):
        prices.append(prices[-1] * random.uniform(0.97, 1.03) if i % 200 else 100.0)
    table = ticks_of(spark, prices).withColumn("volume_24h", F.pmod(F.xxhash64("seq"), F.lit(9)) + 1.0)
    rows = strategy_rows(table, chunk_rows=30)
    got = strategy_results(rows, strategy_trades(rows)).first()
    leaves = {r["seq"] for r in ind.macd_crossovers(table).where("direction = 'BEARISH'").collect()}
    account, held, trades, wins, peak, worst = 1.0, None, 0, 0, 1.0, 1.0
    seen = rows.orderBy("_n").collect()
    for r in seen:
        value = account * r["price"] / held if held else account
        if held is None and r["buys"]:
            held, trades = r["price"], trades + 1
        elif held and (r["_n"] - 1 in leaves or r is seen[-1]):
            account, wins, held = value, wins + (r["price"] > held), None
        peak = max(peak, value)
        worst = min(worst, value / peak)
    assert trades > 5 and tuple(got)[:3] == ("ABC", trades, wins)
    assert tuple(got)[3:] == pytest.approx((account, seen[-1]["price"] / seen[0]["price"], worst), rel=1e-9)


def test_exponential_means_over_long_series(spark):
    """Each mean is that of the last 101 prices; where these are all 1, MACD is exactly 0."""
    prices = [100.0 + 7 * math.sin(i) + i % 13 for i in range(300)] + [1.0] * 110
    rows = ind.indicator_table(ticks_of(spark, prices))
    assert not re.search(r"\bden\b", rows._jdf.queryExecution().analyzed().toString())  # no sum of weights goes along with each row's prices
    for r in rows.collect():
        for name, span in (("ema_12", 12), ("ema_26", 26)):
            last = prices[max(0, r["seq"] - 100):r["seq"] + 1][::-1]
            weights = [(1 - 2 / (span + 1)) ** i for i in range(len(last))]
            assert math.isclose(r[name], sum(w * p for w, p in zip(weights, last)) / sum(weights), rel_tol=1e-13)
        assert r["seq"] < 400 or r["macd"] == 0


def test_kept_rows_stay_beside_replaced_ones(spark):
    """Rows kept from a partition are written as they lie; other partitions stay untouched."""
    root = tempfile.mkdtemp(prefix="tickwise-test-", dir="/tmp")
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "day string, v int")
    replace_parts(spark, root, rows, F.col("day"))
    kept = read_stored(spark, root, rows, ["a"]).where("v = 1")
    replace_parts(spark, root, spark.createDataFrame([("a", 20)], rows.schema), F.col("day"), kept=kept)
    assert sorted(map(tuple, read_stored(spark, root, rows).collect())) == [("a", 1), ("a", 20), ("b", 3)]


def test_long_windows_are_put_together_from_short_ones(spark):
    """No row carries the values of its windows, and sums of ten rows give the same means and deviations."""
    prices = [100.0 + 9 * math.sin(i / 5) + (i * i) % 17 for i in range(230)] + [108.0 + 40 * (-1) ** i for i in range(30)]
    rows = ind.indicator_table_with_crossings(ticks_of(spark, prices), gate=1, chunk_rows=60)
    assert "collect_list" not in rows._jdf.queryExecution().analyzed().toString()

    def mean(values, span):
        weights = [(1 - 2 / (span + 1)) ** i for i in range(len(values[-101:]))]
        return sum(w * v for w, v in zip(weights, values[::-1])) / sum(weights)

    macd = [mean(prices[:i + 1], 12) - mean(prices[:i + 1], 26) for i in range(len(prices))]
    signals = set()
    for r in rows.collect():
        seen = prices[:r["seq"] + 1]
        assert (r["sma_5"], r["sma_10"], r["sma_50"]) == pytest.approx([statistics.fmean(seen[-n:]) for n in (5, 10, 50)], rel=1e-12)
        assert (r["macd"], r["macd_signal"]) == pytest.approx((macd[r["seq"]], mean(macd[:r["seq"] + 1], 9)), abs=1e-10)
        high = len(seen) > 1 and statistics.stdev(seen[-20:]) > 1.5 * statistics.pstdev(seen[-101:])
        assert r["volatility_signal"] == ("HIGH" if high else "NORMAL")
        signals.add(r["volatility_signal"])
    assert signals == {"HIGH", "NORMAL"}


def test_indicators_take_one_pass_over_a_chunk(spark):
    """All values that look back on prices come from one step; the rows are dealt and put in order once for them."""
    rows = ind.indicator_table_with_crossings(ticks_of(spark, [100 + i % 7 for i in range(80)]))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.count("FlatMapGroupsInArrow") == 1


def test_ticks_are_merged_without_sorting(spark):
    """Numbers and times of the newest version come from one row, missing ones too."""
    rows = spark.createDataFrame([("a", 1, 1.0, None), ("a", 3, None, 3.0), ("a", 2, 2.0, 2.0), ("b", 1, 5.0, None)], "k string, seq long, x double, y double")
    merged = latest_version(rows, ["k"], ["seq"])
    assert "SortAggregate" not in merged._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, merged.collect())) == [("a", 3, None, 3.0), ("b", 1, 5.0, None)]


def test_a_new_table_takes_its_rows_as_they_come(spark, monkeypatch):
    """Without stored rows to merge with, the given ones are not stored twice; the newest of a key is kept."""
    monkeypatch.setattr(store, "checkpointed", lambda df: pytest.fail("stored in between"))
    rows = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), ("b", 1, "only")], "k string, seq long, v string")
    root = tempfile.mkdtemp(prefix="tickwise-test-", dir="/tmp")
    assert sorted(map(tuple, upsert(spark, root, rows, ["k"], ["seq"], F.col("k")).collect())) == [("a", 2, "new"), ("b", 1, "only")]


def test_short_series_are_computed_together():
    """One call computes the windows of many series, and none looks back into another."""
    prices = {"A": [5.0, 7.0, 6.0] * 50, "B": [1e6] * 60, "C": [0.25], "D": [3.0 + i % 11 for i in range(220)]}
    rows = [(s, 0, n + 1, p) for s, series in prices.items() for n, p in enumerate(series)]
    table = pa.table(dict(zip(("symbol", "_chunk", "_n", "price"), zip(*rows[::-1]))))
    add = ind._window_columns(12, 26, 9)
    together = add(table).to_pylist()
    alone = [r for s in prices for r in add(table.filter(pc.equal(table["symbol"], s))).to_pylist()]
    key = itemgetter("symbol", "_n")
    assert sorted(together, key=key) == sorted(alone, key=key) and len(together) == len(rows)
    assert all(r["sma_50"] == r["ema_26"] == 1e6 and r["macd"] == 0 and not r["volatility"] for r in together if r["symbol"] == "B")
