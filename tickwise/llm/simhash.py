"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.common import whole_groups
from tickwise.llm.components import connected_components
from tickwise.session import checkpointed

#: Most fingerprints that one BK-tree holds; larger shards are split by further bits.
TREE_SIZE = 20_000
#: Most (query, node) pairs that a search of the trees holds at a time.
SEARCH_PAIRS = 2_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as an unsigned 64-bit number; 0 for a text without words."""
    words = text.lower().split()  # of bytes: touches A-Z and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    codes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for part in np.split(codes, range(65_535, n, 65_535)):
        # A byte for each bit, added eight bytes at a time; sums of 255 rows fit a byte.
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").view("<u8").reshape(-1, 8)
        ones += np.add.reduceat(bits, np.arange(0, len(part), 255)).view(np.uint8).reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``code`` (the fingerprint's 64 bits as a long) of every row.

    Words are runs without ASCII white space, A-Z lower-cased; a shingle counts as often as
    it occurs. A bit is set when more than half of the shingles' XXH64 values have it. Null,
    empty and blank texts get fingerprint 0; shorter texts form one shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).cast(pa.binary()) if b.num_rows else []
            codes = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("code", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


class BkForest:
    """One BK-tree for each group of codes, held in flat arrays.

    A node's children are keyed by their integer Hamming distance to it. All trees grow, and
    all queries descend, one level at a time in numpy.
    """

    def __init__(self, group: np.ndarray, code: np.ndarray):
        """``group``: ascending numbers; rows of equal number form one tree."""
        self.code = code
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        self.root = np.repeat(first, np.diff(np.r_[first, len(code)]))
        left = np.setdiff1d(np.arange(len(code)), first, assume_unique=True)
        at, keys, children = self.root[left], [], []
        while len(left):
            key = at * 65 + np.bitwise_count(code[left] ^ code[at])
            edge, new, which = np.unique(key, return_index=True, return_inverse=True)
            keys.append(edge)
            children.append(left[new])
            at = left[new][which]
            stay = at != left
            left, at = left[stay], at[stay]
        key = np.concatenate(keys) if keys else np.empty(0, np.int64)
        order = np.argsort(key)
        self.edge, self.child = key[order], (np.concatenate(children) if children else key)[order]

    def near(self, query: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query row, row within ``radius`` of it in its tree), level by level."""
        node = self.root[query]
        while len(query):
            apart = np.bitwise_count(self.code[query] ^ self.code[node]).astype(np.int64)
            yield query[apart <= radius], node[apart <= radius]
            # By the triangle inequality only edges of apart +- radius can lead to a match.
            low = np.searchsorted(self.edge, node * 65 + np.maximum(apart - radius, 0))
            n = np.searchsorted(self.edge, node * 65 + np.minimum(apart + radius, 64), side="right") - low
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            query, node = np.repeat(query, n), self.child[np.repeat(low, n) + step]


def link_groups(group: np.ndarray, code: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row of its group that it reaches over links within ``radius``."""
    forest, first = BkForest(group, code), np.arange(len(code))
    size = np.bincount(np.cumsum(np.r_[False, group[1:] != group[:-1]]))
    chunk = np.cumsum(np.repeat(size, size)) // SEARCH_PAIRS
    for rows in np.split(np.arange(len(code)), np.flatnonzero(np.diff(chunk)) + 1):
        for a, b in forest.near(rows, radius):
            while True:
                a, b = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
                a, b = a[a != b], b[a != b]
                if not len(a):
                    break
                np.minimum.at(first, b, a)
                while (first[first] != first).any():
                    first = first[first]
    return first


def _shards(codes: DataFrame, radius: int) -> Iterator[DataFrame]:
    """Deal codes into shards so that any two within ``radius`` bits meet in one at least.

    Of radius + 1 bands of bits, two such codes agree in one. A shard is a band and its
    value; shards over TREE_SIZE are dealt again by bands of the bits that are left.
    """
    bands = radius + 1
    rows = codes.select("code", "doc", F.col("code").alias("rest"), F.lit(64).alias("width"), F.lit(0).cast("long").alias("shard"))
    while True:
        rows = rows.withColumn("band", F.explode(F.array(*map(F.lit, range(bands)))))
        rows = rows.withColumns({
            "low": F.expr(f"cast(width * band div {bands} as int)"),
            "high": F.expr(f"cast(width * (band + 1) div {bands} as int)"),
        })
        rows = checkpointed(rows.select(
            "code", "doc",
            F.expr("xxhash64(shard, band, shiftrightunsigned(rest, low) & (shiftleft(1L, high - low) - 1))").alias("shard"),
            F.expr("if(high = 64, 0L, shiftleft(shiftrightunsigned(rest, high), low)) | (rest & (shiftleft(1L, low) - 1))").alias("rest"),
            F.expr("width - (high - low)").alias("width"),
        ))
        sizes = rows.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
        rows = rows.join(sizes, "shard")
        yield rows.where(F.col("n") <= TREE_SIZE).select("shard", "code", "doc")
        rows = rows.where(F.col("n") > TREE_SIZE).drop("n")
        if rows.isEmpty():
            return


def _links(shards: DataFrame, radius: int) -> DataFrame:
    """Link each code with the first code of its shard that it reaches; ``doc`` stands for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "shard"):
            shard, code, doc = (t.column(c).to_numpy() for c in ("shard", "code", "doc"))
            other = doc[link_groups(shard, code.view(np.uint64), radius)]
            apart = other != doc
            yield pa.RecordBatch.from_arrays([pa.array(doc[apart]), pa.array(other[apart])], ["node", "other"])

    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "node long, other long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` or fewer differing bits.

    ``docs``: ``doc_id`` (an integer) and ``text``. Returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the smallest doc_id that
    can be reached over links. A document without near copies is its own component. Documents
    without words share fingerprint 0 and link like any others. Repeated rows come back
    repeated; rows without a doc_id get the component of the others with their fingerprint.

    Equal fingerprints are one code from the start, however many documents have them. Codes
    are dealt into shards in which all near pairs meet, each shard grows one BK-tree, and a
    search follows only edges within the radius. A tree yields one link per code, not pairs.
    """
    found = checkpointed(fingerprints(docs, shingle_words))
    codes = checkpointed(found.groupBy("code").agg(F.min("doc_id").cast("long").alias("doc")))
    links = None
    for shards in _shards(codes.where("doc is not null"), max_bits):
        more = _links(shards, max_bits)
        links = more if links is None else links.unionByName(more)
    linked = connected_components(links)
    codes = codes.join(linked, codes.doc == linked.node, "left").select("code", F.coalesce("component", "doc").alias("component_id"))
    return found.join(codes, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
