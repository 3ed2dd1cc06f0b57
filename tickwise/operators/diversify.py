"""The mix of assets whose prices move together least."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpointed

#: Symbols that may join the mix in one pass over all symbols.
JOINING = 50


def price_returns(grid: DataFrame) -> DataFrame:
    """Returns of every symbol from point to point of a common grid, as ``returns`` in order of time.

    ``grid``: ``symbol``, ``point`` and ``price``. A return next to a missing or zero price is 0.
    Adds ``deviation``, that of all returns as a population.
    """
    previous = F.lag("price").over(Window.partitionBy("symbol").orderBy("point"))
    first = F.row_number().over(Window.partitionBy("symbol").orderBy("point")) == 1
    change = F.coalesce(F.when((F.col("price") != 0) & (previous != 0), F.col("price") / previous - 1), F.lit(0.0))
    rows = grid.select("symbol", "point", change.alias("change"), first.alias("first")).where("not first")
    return rows.groupBy("symbol").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("point", "change"))), lambda x: x["change"]).alias("returns"),
        F.stddev_pop("change").alias("deviation"),
    )


def least_risk(vectors: np.ndarray) -> np.ndarray:
    """Weights of at least 0 and sum 1 for which the weighted sum of ``vectors`` is shortest.

    Weights are let in one at a time and solved for exactly; those that would fall below 0 leave again.
    """
    products = vectors @ vectors.T + 1e-7 * np.eye(len(vectors))  # solvable even if some vectors cancel out
    weights, inside = np.zeros(len(vectors)), np.zeros(len(vectors), bool)
    while True:
        lacking = np.where(inside, 0, 1 - products @ weights)
        if lacking.max() <= 1e-6:
            return weights / weights.sum()
        inside[lacking.argmax()] = True
        while True:
            solved = np.zeros(len(vectors))
            solved[inside] = np.linalg.solve(products[np.ix_(inside, inside)], np.ones(inside.sum()))
            below = inside & (solved <= 0)
            if not below.any():
                weights = solved
                break
            steps = np.where(below, weights / np.maximum(weights - solved, 1e-300), np.inf)
            weights = weights + steps.min() * (solved - weights)
            inside &= ~(below & (steps <= steps.min()))
            weights[~inside] = 0


def diversified_portfolio(grid: DataFrame, max_error: float = 1e-5) -> DataFrame:
    """Weights for which the sum of w_i * w_j * correlation(i, j) over all pairs is smallest.

    ``grid`` as for ``price_returns``. Returns ``symbol``, ``deviation`` and ``weight`` for every symbol whose
    returns vary. The risk is at most ``max_error`` above the smallest possible one.

    No matrix of all pairs is built. A symbol's standardised returns are a vector, and the risk is the squared
    length of the weighted sum of these. Each pass over all symbols finds those that lower the risk most.
    Only symbols with a weight, at most one more than there are returns, are kept by the driver.
    """
    moving = price_returns(grid).where("deviation >= 1e-9")
    mean = F.aggregate("returns", F.lit(0.0), lambda a, x: a + x) / F.size("returns")
    moving = moving.withColumn("mean", mean)
    scale = F.col("deviation") * F.sqrt(F.size("returns"))
    moving = checkpointed(moving.select("symbol", "deviation", F.transform("returns", lambda x: (x - F.col("mean")) / scale).alias("vector")))
    chosen, weights, risk, mix = {}, np.empty(0), np.inf, None
    while True:
        if mix is None:
            along = F.lit(0.0)
        else:
            terms = F.zip_with("vector", F.lit(mix.tolist()), lambda x, y: x * y)
            along = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
        # The risk is above its minimum by twice what the best newcomer is short of it, at most.
        better = moving.withColumn("along", along).where(F.col("along") < float(risk) - max_error / 2).orderBy("along", "symbol").limit(JOINING).collect()
        better = {r["symbol"]: np.array(r["vector"]) for r in better if r["symbol"] not in chosen}
        if not better:
            break
        chosen |= better
        weights = least_risk(np.array(list(chosen.values())))
        chosen = {s: v for (s, v), w in zip(chosen.items(), weights) if w > 0}
        weights = weights[weights > 0]
        mix = weights @ np.array(list(chosen.values()))
        risk = mix @ mix
    known = moving.sparkSession.createDataFrame(list(zip(chosen, weights.tolist())), "symbol string, weight double")
    return moving.join(F.broadcast(known), "symbol", "left").select("symbol", "deviation", F.coalesce("weight", F.lit(0.0)).alias("weight"))
