"""Passages that repeat across documents, by content-defined chunks of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.spans import replace_spans
from tickwise.session import checkpointed, scratch_path

#: A random number for each byte, from which the gear hash rolls.
GEAR = np.random.default_rng(1).integers(0, 2**16, 256, np.uint16)
#: So many words in a row always have a cut among their ends, and one in six ends is a cut on average.
CUT_REACH = 11
#: A chunk that is one of so many or more frequent isn't shuffled.
FREQUENT = 5_000


def cut_points(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of words before each cut, given the bytes of a text and the ends of its words.

    The gear hash shifts by one bit and adds a number for every byte, so its 16 bits depend on the
    last 16 bytes alone. A cut is where it is smallest among CUT_REACH word ends in a row. An
    insertion moves no cut beyond that reach.
    """
    rolled = GEAR[data]
    for width in (1, 2, 4, 8):  # sums over 2, 4, 8 and 16 bytes
        rolled[width:] += rolled[:-width] << np.uint16(width)
    near = np.lib.stride_tricks.sliding_window_view(rolled[ends - 1], min(CUT_REACH, len(ends)))
    return np.unique(np.r_[0, near.argmin(1) + np.arange(len(near)) + 1, len(ends)])


def text_chunks(text: bytes, min_words: int) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of a text: digests, words before and up to the end of each, starts and ends in bytes.

    From every cut, a chunk reaches to the first cut that is ``min_words`` on. The text's beginning and
    end are cuts too, and one more chunk reaches to the end, so that equal texts are covered whole.
    A chunk has the white space before it.
    """
    words = text.split()
    if len(words) < min_words:
        none = np.empty(0, np.int64)
        return [], none, none, none, none
    plain = b" ".join(words) + b" "  # white space has no say in where the cuts are
    data = np.frombuffer(plain, np.uint8)
    after = np.flatnonzero(data == 32)
    cuts = cut_points(data, after)
    to = np.searchsorted(cuts, cuts + min_words)
    at, till = cuts[to < len(cuts)], cuts[to[to < len(cuts)]]
    if till[-1] < len(words):
        at, till = np.r_[at, at[-1]], np.r_[till, len(words)]
    first = np.r_[0, after + 1]
    digests = [xxhash.xxh3_64_intdigest(plain[i:j]) - 2**63 for i, j in zip(first[at].tolist(), after[till - 1].tolist())]
    data = np.frombuffer(text, np.uint8)
    space = np.r_[(data == 32) | ((data >= 9) & (data <= 13)), True]
    ends = np.r_[0, np.flatnonzero(space[1:] & ~space[:-1]) + 1]
    ends[-1] = len(data)
    return digests, at, till, ends[at], ends[till]


def chunk_documents(docs: DataFrame, min_words: int) -> DataFrame:
    """Each text's chunks as arrays: ``digests``, ``words`` and ``places``.

    A number of ``words`` or ``places`` holds two: where the chunk begins (upper half) and where it ends,
    in words and in characters. These rows are by far the most that is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = [], [], []
            for text in b.column("text").cast(pa.binary()) if b.num_rows else ():
                text = text.as_py() or b""
                digests, at, till, starts, ends = text_chunks(text, min_words)
                characters = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
                for column, values in zip(columns, (digests, at << 32 | till, characters[starts] << 32 | characters[ends])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_hash"), *(pa.array(x, pa.list_(pa.int64())) for x in columns)],
                ["doc_id", "text_hash", "digests", "words", "places"],
            )

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("text_hash", T.LongType())])
    for name in ("digests", "words", "places"):
        schema.add(name, T.ArrayType(T.LongType()))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Find passages that occur in several documents, whatever stands around them.

    ``docs``: ``doc_id`` and ``text``. Returns a row for every occurrence: ``doc_id``, ``text_hash``,
    ``start`` and ``end`` in characters, ``n_words``, ``first_doc_id`` and ``repeats``. A passage is made of
    chunks of ``min_words`` words or a few more that overlap or touch, each of which another document
    has too. Chunks begin and end at content-defined cuts, so with ``min_words`` of 20 every repeat
    of 50 words is found, less some words at its edges. ``repeats`` says that every chunk stands in a
    document with a smaller id, ``first_doc_id`` at most, so that the passage can go; else it is a
    first occurrence, which may share its edges with a repeat. White space is taken as equal. Null
    and empty texts and rows without a doc_id have no passages; repeated rows count once.

    A chunk's smallest and largest document are found by partial sums. The most frequent chunks are
    then broadcast to their documents, so none of them gathers in one task.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "chunks")
    chunk_documents(docs.where("doc_id is not null"), min_words).write.parquet(path)
    chunks = spark.read.parquet(path)
    counted = chunks.select("doc_id", F.explode("digests").alias("digest")).groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")
    )
    total = chunks.agg(F.sum(F.size("digests"))).first()[0] or 0
    # Fewer than FREQUENT chunks can each be more than a FREQUENTth of all; they are broadcast.
    frequent = checkpointed(counted.where(F.col("n") > total / FREQUENT).select("digest", "first", "last"))
    shared = counted.where("first != last").select("digest", "first")
    each = chunks.select("doc_id", "text_hash", F.explode(F.arrays_zip("digests", "words", "places")).alias("c"))
    each = each.select("doc_id", "text_hash", F.col("c.digests").alias("digest"), "c.words", "c.places")
    found = each.join(F.broadcast(frequent), "digest", "left_anti").join(shared, "digest").unionByName(
        each.join(F.broadcast(frequent.where("first != last").drop("last")), "digest")
    )
    found = found.drop("digest").repartition("doc_id", "text_hash").dropDuplicates(["doc_id", "text_hash", "words"])
    found = found.select(
        "doc_id", "text_hash", "first", (F.col("first") < F.col("doc_id")).alias("repeats"),
        *(part.alias(name) for pair, names in (("words", ("at", "till")), ("places", ("start", "end")))
          for part, name in zip((F.shiftright(pair, 32).cast("int"), F.expr(f"int({pair} & 4294967295)")), names)),
    )
    in_order = Window.partitionBy("doc_id", "text_hash", "repeats").orderBy("at", "till")
    opens = F.coalesce(F.col("at") > F.lag("till").over(in_order), F.lit(True))
    found = found.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(in_order))
    return found.groupBy("doc_id", "text_hash", "repeats", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("till") - F.min("at")).alias("n_words"), F.max("first").alias("first_doc_id")
    ).select("doc_id", "text_hash", "start", "end", "n_words", "first_doc_id", "repeats")


def remove_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Take repeated passages out of all documents but the first; all rows and columns stay."""
    return replace_spans(docs, passages.where("repeats").withColumn("new", F.lit("")))
