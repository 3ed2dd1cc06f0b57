"""Nearest neighbours by cosine, with randomly rotated one-bit codes to choose what is compared."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpointed, scratch_path


#: About so many queries go through the codes in one pass; they are what is broadcast.
QUERY_BLOCK = 4_096
#: Width of the error bound in standard deviations of the estimate.
BOUND = 3.0
#: Vectors that are estimated, and pairs that are compared exactly, at a time.
VECTORS, PAIRS = 2_048, 100_000


@cache
def _rotation(dim: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def _by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and their vectors in double precision, for each length of vector."""
    size, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
    first = np.cumsum(size) - size
    for dim in np.unique(size):
        rows = np.flatnonzero(size == dim)
        yield rows, values[first[rows, None] + np.arange(dim)].astype(np.float64)


def one_bit_codes(vectors: DataFrame) -> DataFrame:
    """Add ``code``, the signs of the rotated unit vector as packed bits, and ``fit``.

    ``fit`` is the inner product of the unit vector and its code's direction; dividing by it
    corrects the estimates.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes, fit = [b""] * b.num_rows, np.ones(b.num_rows)
            for rows, v in _by_dimension(b.column("embedding")) if b.num_rows else ():
                turned = v / np.linalg.norm(v, axis=1, keepdims=True) @ _rotation(v.shape[1])
                fit[rows] = np.abs(turned).sum(1) / np.sqrt(v.shape[1])
                for i, code in zip(rows.tolist(), np.packbits(turned > 0, axis=1)):
                    codes[i] = code.tobytes()
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(codes, pa.binary()), pa.array(fit)], [*b.schema.names, "code", "fit"])

    return vectors.mapInArrow(run, "vec_id long, embedding array<double>, code binary, fit double")


class Search:
    """The ``k`` nearest vectors seen so far for queries of one dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors * vectors).sum(1))
        dim = vectors.shape[1]
        turned = np.zeros((len(ids), -(-dim // 8) * 8), np.float32)
        turned[:, :dim] = vectors / self.norms[:, None] @ _rotation(dim)
        signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1
        # What each byte of a code adds to the inner product with each query.
        self.table = np.einsum("vb,qjb->jvq", signs, turned.reshape(len(ids), -1, 8)) / np.sqrt(dim)
        self.best = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)  # query row, score, vec_id
        self.near = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, fit: np.ndarray) -> None:
        """Estimate all inner products and compare exactly what may still be among the nearest."""
        estimate = np.zeros((len(ids), len(self.ids)), np.float32)
        for j, part in enumerate(self.table):
            estimate += part.take(codes[:, j], axis=0)
        error = BOUND * np.sqrt(np.maximum(1 - fit**2, 0) / max(vectors.shape[1] - 1, 1)) / fit + 1e-5
        v, q = np.nonzero(estimate / fit[:, None] + error[:, None] >= self.near)
        v, q = v[ids[v] != self.ids[q]], q[ids[v] != self.ids[q]]
        norms = np.sqrt((vectors * vectors).sum(1))
        # Row by row, so that equal vectors get equal scores wherever they stand.
        scores = [(vectors[v[i:i + PAIRS]] * self.vectors[q[i:i + PAIRS]]).sum(1) for i in range(0, len(v), PAIRS)]
        score = np.concatenate(scores or [np.empty(0)]) / (norms[v] * self.norms[q])
        self.keep(q, score, ids[v])

    def keep(self, q: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        q, score, ids = (np.concatenate(x) for x in zip(self.best, (q, score, ids)))
        order = np.lexsort((ids, -score, q))
        q, score, ids = q[order], score[order], ids[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        self.best = tuple(x[place < self.k] for x in (q, score, ids))
        self.near[q[place == self.k - 1]] = score[place == self.k - 1]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, its own row left out.

    Both have ``vec_id`` (an integer) and ``embedding``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, the cosine of the original vectors in double precision; ties go
    to the smaller vec_id. Vectors that are null or zero or hold a null, infinite or undefined
    component take no part on either side; vectors of another dimension than the query's aren't
    compared with it. With fewer than ``k`` candidates all are returned. A repeated row counts
    as often as it occurs.

    All vectors are coded once. Blocks of queries, bounded in size, then pass over the codes in
    place, one after another; only each partition's nearest ones are shuffled. Each block's result
    is written before the next one starts.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        return df.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))

    spark = vectors.sparkSession
    index, queries = checkpointed(one_bit_codes(usable(vectors))), checkpointed(usable(queries))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked, found = scratch_path(spark, "queries"), scratch_path(spark, "nearest")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    queries.withColumn("block", block).repartition("block").write.partitionBy("block").parquet(asked)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        rows = spark.read.schema("vec_id long, embedding array<double>, block int").parquet(asked).where(F.col("block") == block)
        sent = spark.sparkContext.broadcast(rows.drop("block").toArrow().combine_chunks())
        ranked = _pass_over(index, sent, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(found)
        sent.unpersist()
    return spark.read.parquet(found)


def _pass_over(index: DataFrame, sent: Broadcast, k: int) -> DataFrame:
    """Each partition's ``k`` nearest vectors to each of the ``sent`` queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {}
        for part in sent.value.to_batches():
            ids = part.column("vec_id").to_numpy()
            searches |= {v.shape[1]: Search(ids[rows], v, k) for rows, v in _by_dimension(part.column("embedding"))}
        for b in batches:
            ids, fit, codes = b.column("vec_id").to_numpy(), b.column("fit").to_numpy(), b.column("code").to_pylist()
            for rows, v in _by_dimension(b.column("embedding")) if b.num_rows else ():
                if search := searches.get(v.shape[1]):
                    bits = np.frombuffer(b"".join(codes[i] for i in rows.tolist()), np.uint8).reshape(len(rows), -1)
                    for i in range(0, len(rows), VECTORS):
                        at = slice(i, i + VECTORS)
                        search.add(ids[rows[at]], v[at], bits[at], fit[rows[at]])
        for s in searches.values():
            q, score, ids = s.best
            yield pa.RecordBatch.from_arrays([pa.array(s.ids[q]), pa.array(ids), pa.array(score)], ["query_id", "vec_id", "score"])

    return index.mapInArrow(run, "query_id long, vec_id long, score double")
