"""Lines that many documents share, found by shards of minimal perfect hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import checkpointed, scratch_path

#: Lines whose hashes one shard looks up, on average.
SHARD_LINES = 500_000
#: A line in more documents than this, or than this share of all lines, is looked up where its documents are.
HOT_LINES, HOT_SHARE = 1_000_000, 1 / 5_000

ARRAYS = "sizes array<int>, bits binary, ranks binary, marks binary, counts binary, lasts binary"


class LineTable:
    """A minimal perfect hash over known lines, and their fingerprints, counts and last documents.

    A line is two 64-bit numbers. The first and the level choose a bit; a line that has its bit for
    itself stays there, the others go one level down. A line's row is the number of set bits before
    its own, so the arrays have no gaps. An unknown line leads to no row or to a wrong fingerprint.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, ranks: np.ndarray, marks: np.ndarray, counts: np.ndarray, lasts: np.ndarray):
        self.sizes, self.bits, self.ranks, self.marks, self.counts, self.lasts = sizes, bits, ranks, marks, counts, lasts

    @staticmethod
    def _bit(slot: np.ndarray, mark: np.ndarray, level: int, size: int) -> np.ndarray:
        x = slot + np.uint64(level) * (mark | np.uint64(1))  # tells lines with equal slots apart
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, slot: np.ndarray, mark: np.ndarray, counts: np.ndarray, lasts: np.ndarray) -> LineTable:
        """``slot`` and ``mark`` (unsigned) name each line once."""
        sizes, levels, left = [], [], np.arange(len(slot))
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = cls._bit(slot[left], mark[left], len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at]]
        bits = np.concatenate(levels) if levels else np.empty(0, np.uint64)
        ranks = np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)][:-1].astype(np.int32)
        table = cls(np.array(sizes, np.int32), bits, ranks, np.empty_like(mark), np.empty_like(counts), np.empty_like(lasts))
        row = table._rows(slot, mark)
        table.marks[row], table.counts[row], table.lasts[row] = mark, counts, lasts
        return table

    def _rows(self, slot: np.ndarray, mark: np.ndarray) -> np.ndarray:
        row, left, first = np.full(len(slot), -1), np.arange(len(slot)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = self._bit(slot[left], mark[left], level, size) + first
            word, place = self.bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> place & np.uint64(1)).astype(bool)
            row[left[here]] = (self.ranks[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << place) - np.uint64(1))))[here]
            left, first = left[~here], first + size
        return row

    def find(self, slot: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """Row of each line, -1 if it isn't known."""
        row = self._rows(slot, mark)
        known = row >= 0
        known[known] = self.marks[row[known]] == mark[known]
        return np.where(known, row, -1)

    def parts(self) -> list:
        """The arrays as values of the columns ARRAYS."""
        return [self.sizes.tolist(), *(x.tobytes() for x in (self.bits, self.ranks, self.marks, self.counts, self.lasts))]

    @classmethod
    def of_parts(cls, sizes: list[int], *data: bytes) -> LineTable:
        return cls(np.array(sizes, np.int32), *(np.frombuffer(x, t) for x, t in zip(data, ("<u8", "<i4", "<u8", "<i8", "<i8"))))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for every line whose key has ``min_chars`` characters or more.

    A key is the line without ASCII white space at its ends, A-Z lower-cased. Returns ``doc_id``,
    ``text_hash``, ``line`` (from 0), ``slot`` and ``mark`` (the key's 128-bit hash), and ``opens`` for the first
    line of that key in its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, row, line, digests, opens = b.column("text").cast(pa.binary()) if b.num_rows else (), [], [], [], []
            for i, text in enumerate(texts):
                seen = set()
                for k, key in enumerate((text.as_py() or b"").split(b"\n")):
                    if len(key) >= min_chars:
                        key = key.strip().lower()  # of bytes: touches ASCII alone
                        if len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars:
                            digest = xxhash.xxh3_128_digest(key)
                            row.append(i)
                            line.append(k)
                            digests.append(digest)
                            opens.append(digest not in seen)
                            seen.add(digest)
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            row = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(row), b.column("text_hash").take(row), pa.array(line, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(opens, pa.bool_())],
                ["doc_id", "text_hash", "line", "slot", "mark", "opens"],
            )

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return docs.mapInArrow(run, "doc_id long, text_hash long, line int, slot long, mark long, opens boolean")


def _table(lines: pa.Table) -> LineTable:
    slot, mark, n, last = (lines.column(c).to_numpy() for c in ("slot", "mark", "n", "last"))
    return LineTable.build(slot.view(np.uint64), mark.view(np.uint64), n, last)


def index_lines(hashes: DataFrame, shards: int, min_docs: int) -> DataFrame:
    """Tables of all lines that ``min_docs`` texts or more have, dealt to ``shards`` by their hashes.

    Returns ``shard`` and the arrays of its LineTable; shards without such lines have no row.
    """

    def build(lines: pa.Table) -> pa.Table:
        values = [[lines.column("shard")[0].as_py()], *([x] for x in _table(lines).parts())]
        return pa.table(values, schema=pa.schema([("shard", pa.int64()), ("sizes", pa.list_(pa.int32())), *((c, pa.binary()) for c in ("bits", "ranks", "marks", "counts", "lasts"))]))

    found = _counted(hashes, min_docs).withColumn("shard", F.pmod("slot", F.lit(shards)))
    return found.groupBy("shard").applyInArrow(build, f"shard long, {ARRAYS}")


def _counted(hashes: DataFrame, min_docs: int) -> DataFrame:
    counted = hashes.groupBy("slot", "mark").agg(F.count_if("opens").alias("n"), F.max("doc_id").alias("last"))
    return counted.where(F.col("n") >= min_docs)


def _repeats(table: LineTable, lines: pa.Table | pa.RecordBatch, min_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether ``table`` knows each line, and whether it must go: enough texts have it, and a later one keeps it."""
    row = table.find(*(lines.column(c).to_numpy().view(np.uint64) for c in ("slot", "mark")))
    known = row >= 0
    goes = known.copy()
    goes[known] = (table.counts[row[known]] >= min_docs) & (table.lasts[row[known]] != lines.column("doc_id").to_numpy()[known])
    return known, goes


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Take lines that many documents share out of all of them but the one with the largest id.

    ``docs``: ``doc_id`` (an integer) and ``text``. Lines are equal if their keys are: without ASCII white space
    at the ends, A-Z lower-cased. Keys of ``min_chars`` characters or more that stand in ``min_docs``
    rows or more go, but for all their lines in the largest doc_id. Returns a row per input row:
    ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``, the lines that stay. A null or empty text is one
    empty line. A repeated row counts as one more document. Rows without a doc_id stay as they are
    and don't count.

    The lines' hashes are counted once. The lines found often enough form shards of perfect hash tables,
    and each shard looks up the hashes that fall to it. Lines so common that they would fill a shard
    are in a small table of their own that goes to all tasks; there can be only a few of them.
    """
    spark = docs.sparkSession
    hashes = checkpointed(line_hashes(docs, min_chars))
    total = hashes.count()
    limit = min(HOT_LINES, total * HOT_SHARE)  # so that 5,000 lines, or a millionth of all, can be more frequent
    hot = _table(_counted(hashes, min_docs).where(F.col("n") > limit).toArrow())
    parts = hot.parts()

    def look_up_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = LineTable.of_parts(*parts)
        for b in batches:
            known, goes = _repeats(table, b, min_docs)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(goes, mask=~known)], [*b.schema.names, "goes"])

    def look_up(tables: pa.Table, lines: pa.Table) -> pa.Table:
        found = lines.slice(0, 0)
        if tables.num_rows:
            table = LineTable.of_parts(*(tables.column(c)[0].as_py() for c in ("sizes", "bits", "ranks", "marks", "counts", "lasts")))
            found = lines.filter(pa.array(_repeats(table, lines, min_docs)[1]))
        return found.select(["doc_id", "text_hash", "line"])

    shards = total // SHARD_LINES + 1
    looked_up = hashes.drop("opens").mapInArrow(look_up_hot, "doc_id long, text_hash long, line int, slot long, mark long, goes boolean")
    rest = looked_up.where("goes is null").withColumn("shard", F.pmod("slot", F.lit(shards)))
    cold = index_lines(hashes, shards, min_docs).groupBy("shard").cogroup(rest.groupBy("shard")).applyInArrow(look_up, "doc_id long, text_hash long, line int")
    dropped = looked_up.where("goes").select("doc_id", "text_hash", "line").unionByName(cold)
    path = scratch_path(spark, "shared-lines")  # a written table has a known size, by which Spark chooses the join
    dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("dropped")).write.parquet(path)
    dropped = spark.read.parquet(path).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"), "dropped")
    at = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))
    at = at.join(dropped, (F.col("doc_id") == F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left")
    at = at.withColumn("lines", F.split("text", "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return at.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")).alias("text"),
    )
