"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.tokens import word_ids
from tickwise.session import checkpointed

#: Groups of equal cardinality that the large lengths are rounded up in.
GROUPS = 48
#: Lengths over this share of a sequence are large: at most two of them fit one.
LARGE = 1 / 3
#: Pieces that are numbered in one go, on average.
NUMBERED = 100_000


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int, end_id: int) -> DataFrame:
    """Cut each text's ids, followed by ``end_id``, into pieces of ``sequence_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece. A
    null or empty text is the end token alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end, step = word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes(), 4 * sequence_tokens
        for b in batches:
            rows = []
            for i, text in enumerate(b.column(1).cast(pa.binary()) if b.num_rows else []):
                data = ids.of_text(text.as_py() or b"") + end
                for k, at in enumerate(range(0, len(data), step)):
                    part = data[at:at + step]
                    rows.append((i, k, at // 4, len(part) // 4, crc32(part)))
            of, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(of)), pa.array(rest[0].astype(np.int32)), *map(pa.array, rest[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")),
    ])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _configurations(sizes: np.ndarray, wanted: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Fillings of a sequence with few sizes, and how often to use each, by column generation.

    Solves the linear relaxation of cutting ``wanted`` items of ``sizes`` from sequences of
    ``room`` tokens and rounds each use down; what is left over is for the caller.
    """
    k = len(sizes)
    fillings = np.diag(room // sizes).astype(float)
    for _ in range(20 * k):
        value = np.linalg.solve(fillings.T, np.ones(k))
        # The most valuable filling with one more item at a time.
        best, taken = np.zeros(room + 1), []
        for _ in range(int(room // sizes.min())):
            more, which = best.copy(), np.full(room + 1, -1)
            for g in np.flatnonzero(value > 1e-12):
                with_g = best[:-sizes[g]] + value[g] if sizes[g] <= room else best[:0]
                better = with_g > more[sizes[g]:] + 1e-12
                more[sizes[g]:][better], which[sizes[g]:][better] = with_g[better], g
            taken.append(which)
            if (which < 0).all():
                break
            best = more
        if best[room] <= 1 + 1e-7:
            break
        new, at = np.zeros(k), room
        for which in reversed(taken):
            if which[at] >= 0:
                new[which[at]] += 1
                at -= sizes[which[at]]
        uses, change = np.linalg.solve(fillings, wanted), np.linalg.solve(fillings, new)
        grows = np.flatnonzero(change > 1e-9)
        fillings[:, grows[np.argmin(uses[grows] / change[grows])]] = new
    uses = np.floor(np.linalg.solve(fillings, wanted) + 1e-6).astype(np.int64)
    return [(fillings[:, j].astype(np.int64), int(n)) for j, n in enumerate(uses) if n > 0]


def plan_packing(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` items of each length into sequences of ``room`` tokens.

    Items of one length are alike, so the whole plan is a list of runs (length, first item,
    items, first sequence, items in each sequence, offset of the first of them); its size
    follows the number of lengths, not of items.

    Large lengths are rounded up to the greatest of their group, groups being equal in
    number; few-size configurations are optimised for the rounded sizes and then filled with
    the real items. What they leave over and all small items go, from long to short, to the
    sequences with the least room that still fits them.
    """
    plan, left, used = [], dict(counts), defaultdict(int)
    spaces: list[tuple[int, int, int]] = []  # (room left, first sequence, sequences), ascending
    sequences = 0

    def place(length: int, n: int, first: int, each: int, offset: int) -> None:
        plan.append((length, used[length], n, first, each, offset))
        used[length] += n
        left[length] -= n

    large = sorted((x for x in counts if x > room * LARGE), reverse=True)
    ends = np.cumsum([counts[x] for x in large])
    if large:
        edges = np.unique(np.ceil(np.linspace(0, ends[-1], min(GROUPS, len(large)) + 1)).astype(np.int64))
        tops = np.array(large)[np.searchsorted(ends, edges[:-1], side="right")]
        sizes, group = np.unique(tops, return_inverse=True)
        wanted = np.bincount(group, np.diff(edges)).astype(np.int64)
        # Runs of equal items of each size, from long to short.
        supply = {s: [] for s in sizes.tolist()}
        for lo, hi, top in zip(edges[:-1], edges[1:], tops.tolist()):
            for i in range(int(np.searchsorted(ends, lo, side="right")), len(large)):
                begins = ends[i] - counts[large[i]]
                if begins >= hi:
                    break
                supply[top].append([large[i], int(min(ends[i], hi) - max(begins, lo))])
        for filling, n in _configurations(sizes, wanted, room):
            slots = [s for s, a in zip(sizes.tolist(), filling.tolist()) for _ in range(a)]
            while n:
                took = Counter()  # of (size, run of equal items) by one sequence
                for s in slots:
                    runs = range(len(supply[s]))
                    took.update((s, i) for i in [next((i for i in runs if supply[s][i][1] > took[s, i]), None)] if i is not None)
                if not took:
                    break
                alike, offset = min(n, *(supply[s][i][1] // each for (s, i), each in took.items())), 0
                for (s, i), each in took.items():
                    place(supply[s][i][0], alike * each, sequences, each, offset)
                    offset += each * supply[s][i][0]
                    supply[s][i][1] -= alike * each
                for s in {s for s, _ in took}:
                    supply[s] = [x for x in supply[s] if x[1]]
                insort(spaces, (room - offset, sequences, alike))
                sequences, n = sequences + alike, n - alike
    for length in sorted(left, reverse=True):
        while n := left[length]:
            at = bisect_left(spaces, (length,))
            if at == len(spaces):
                new = -(-n // (room // length))
                insort(spaces, (room, sequences, new))
                sequences += new
                continue
            free, first, many = spaces.pop(at)
            each = min(free // length, n)
            fits = min(many, n // each)
            place(length, fits * each, first, each, room - free)
            insort(spaces, (free - each * length, first, fits))
            if fits < many:
                insort(spaces, (free, first + fits, many - fits))
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into as few sequences of ``sequence_tokens`` as the method finds.

    ``docs``: ``doc_id`` and ``text``. Only documents longer than a sequence are cut. Returns a
    row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``
    in the sequence. Null and empty texts are packed as one end token; repeated rows are packed
    as often as they occur; no documents give no rows.

    The driver sees one count for each length, at most ``sequence_tokens`` rows. Pieces of one
    length are numbered in buckets, so a length that very many share is spread over tasks.
    """
    spark = docs.sparkSession
    pieces = checkpointed(token_pieces(docs, tokenizer_file, sequence_tokens, end_id))
    buckets = max(1, pieces.count() // NUMBERED)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = checkpointed(pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = sizes.select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    place = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    pieces = pieces.withColumn("row", F.row_number().over(place) - 1).join(before, ["length", "bucket"])
    pieces = pieces.withColumn("item", F.col("before") + F.col("row"))
    plan = spark.createDataFrame(
        plan_packing(counts, sequence_tokens),
        "length long, first_item long, items long, first_sequence long, each long, base long",
    )
    return pieces.join(F.broadcast(plan), "length").where("item >= first_item and item < first_item + items").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.expr("first_sequence + (item - first_item) div each").alias("sequence_id"),
        F.expr("base + (item - first_item) % each * length").alias("offset"),
    )
