"""Risk spread over assets, and forecasts, on made-up prices whose answers are known."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pytest
from tickwise.operators.diversify import diversified_portfolio, least_risk
from tickwise.operators import portfolio
from tickwise.operators.indicators import indicator_table

START = datetime(2025, 2, 3)


def price_grid(spark, prices):
    rows = [(s, START + timedelta(hours=i), None if p is None else float(p)) for s, series in prices.items() for i, p in enumerate(series)]
    return spark.createDataFrame(rows, "symbol string, point timestamp, price double")


def weights(spark, prices):
    return {r["symbol"]: r["weight"] for r in diversified_portfolio(price_grid(spark, prices)).collect()}


def test_least_risk_beats_every_other_mix():
    rng = np.random.default_rng(3)
    for n, size in ((1, 5), (2, 5), (6, 4), (12, 30), (40, 20)):
        vectors = rng.normal(size=(n, size)) + rng.normal(size=size)
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        found = least_risk(vectors)
        assert abs(found.sum() - 1) < 1e-9 and found.min() >= 0
        mix = found @ vectors
        # No mix is better than the best by more than twice what its best member is short of it.
        assert 2 * (mix @ mix - (vectors @ mix).min()) < 1e-4


def test_portfolio_of_many_symbols_needs_no_matrix(spark):
    rng = np.random.default_rng(4)
    market = rng.normal(size=60)
    prices = {f"S{i:03}": 100 * np.exp(np.cumsum(0.01 * (market * rng.uniform(0, 2) + rng.normal(size=60)))) for i in range(130)}
    found = weights(spark, prices)
    series = np.array([prices[s] for s in sorted(prices)])
    matrix = np.corrcoef(series[:, 1:] / series[:, :-1] - 1)
    w = np.array([found[s] for s in sorted(prices)])
    assert abs(w.sum() - 1) < 1e-6 and w.min() >= 0
    assert 2 * (w @ matrix @ w - (matrix @ w).min()) < 1e-4


def test_portfolios_of_few_or_odd_prices(spark):
    up = [1, 2, 1, 3, 2, 5, 4]
    assert weights(spark, {"A": up, "FLAT": [7] * 7}) == {"A": 1.0}
    assert weights(spark, {"FLAT": [7] * 7}) == {}
    assert weights(spark, {"A": up, "B": [None, 0, 1, 2, 1, 0, None]}).keys() == {"A", "B"}


def test_only_customers_with_many_trades_are_dealt_to_chunks(spark, monkeypatch):
    """Made-up trades: a customer with many, some with few, one without a number, and a trade that is there twice."""
    numbered, number_rows = [], portfolio.number_rows
    monkeypatch.setattr(portfolio, "number_rows", lambda rows: numbered.append(rows.count()) or number_rows(rows))
    owners = [1] * 9 + [2, 2, None, None, None, 3]
    trades = [(i, owner, "AB"[i % 4 == 3], START + timedelta(hours=i), i % 3 == 2, 100.0 + i, 2.0 + i % 5) for i, owner in enumerate(owners)]
    trades = spark.createDataFrame(trades + trades[-2:-1], "trade_id long, customer long, symbol string, time timestamp, sells boolean, usd double, price double")
    ticks = spark.createDataFrame([("A", START, 1, 5.0), ("A", START, 2, 4.0)], "symbol string, ts timestamp, seq long, price double")

    def found(chunk_rows):
        rows = portfolio.portfolios(trades, ticks, chunk_rows).collect()
        return {(r["customer"], r["symbol"]): [r[c] and round(r[c], 6) for c in ("trades", "units", "cost", "paid", "received", "value")] for r in rows}

    chunked, whole = found(4), found(100)
    assert numbered == [9, 0] and chunked == whole
    assert {k: v[0] for k, v in whole.items()} == {(1, "A"): 7, (1, "B"): 2, (2, "A"): 2, (None, "A"): 3, (None, "B"): 1, (3, "A"): 1}
    assert whole[3, "A"][:3] == [1, 0, 0] and whole[None, "A"][3] == 338 and whole[1, "B"][5] is None
