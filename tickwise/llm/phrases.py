"""Phrases whose words go together more often than chance, from a dictionary of chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import by_bytes, text_bytes
from tickwise.session import checkpointed, scratch_path

#: A chunk ends at one in so many places, on average, where its piece goes on.
WORDS_IN_CHUNK = 16
#: Bits of the filter that tells which phrases can be frequent. Fuller filters let more through and lose nothing.
FILTER_BITS = 1 << 26

KIND = np.zeros(256, np.uint8)  # of each byte: part of a word, blank, or end of a piece
KIND[list(b" \t")], KIND[list(b".,;:!?\n\v\f\r")] = 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
RANDOM = np.random.default_rng(12).integers(0, 2**63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)


class Words:
    """The words of several texts in a row."""

    def __init__(self, texts: pa.Array, also: np.ndarray | None = None):
        """``also``: a number for each text that its words' codes depend on as well."""
        data, borders = text_bytes(texts)
        data, kind = LOWER[data], KIND[data]
        word = np.r_[False, kind == 0, False]
        filled = borders[:-1][np.diff(borders) > 0]  # where texts begin that aren't empty
        begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        begins[filled] = kind[filled] == 0
        ends[filled[1:] - 1] = kind[filled[1:] - 1] == 0
        start = np.flatnonzero(begins)
        size = np.flatnonzero(ends) + 1 - start
        at = np.r_[0, np.cumsum(size)]
        letters = data[word[1:-1]]
        self.words = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(letters)])
        self.text = np.searchsorted(borders, start, side="right") - 1
        stops = np.cumsum(kind == 2, dtype=np.int32)
        apart = (np.diff(self.text) > 0) | (np.diff(stops[start]) > 0)
        #: First word of each piece, and the end of the last one.
        self.pieces = np.r_[0, np.flatnonzero(apart) + 1, len(start)] if len(start) else np.zeros(1, np.int64)
        place = np.arange(len(letters)) - np.repeat(at[:-1], size)
        code = np.add.reduceat(RANDOM[0][letters] * RANDOM[1][place & 255], at[:-1]) if len(start) else np.empty(0, np.uint64)
        self.codes = [mixed(code if also is None else code + also[self.text])]

    def code(self, n: int) -> np.ndarray:
        """A number for each run of ``n`` words, by its first word; equal runs have equal ones."""
        while len(self.codes) < n:
            last = self.codes[-1]
            self.codes.append(mixed(last[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.codes[0][len(self.codes):]))
        return self.codes[n - 1]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """Distinct chunks of all texts and how often each occurs.

    A piece of text is cut where the ``overlap`` words before say so, and the next chunk begins with these
    words again, so equal passages give equal chunks. Returns ``lang``, ``chunk``, ``own`` (its words that
    the next chunk doesn't repeat) and ``weight``. A run of up to ``overlap`` + 1 words that begins with
    one of the own words lies in the chunk whole, hence every run has exactly one chunk.
    """
    one_in = np.uint64(WORDS_IN_CHUNK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_bytes(batches, "text"):
            found = Words(b.column("text"))
            n = len(found.words)
            if not n:
                continue
            cut = np.flatnonzero(found.code(overlap) % one_in == 0) if n >= overlap else np.empty(0, np.int64)
            after = found.pieces[np.searchsorted(found.pieces, cut, side="right")]
            first = found.pieces[np.searchsorted(found.pieces, cut, side="right") - 1]
            cut = cut[(cut > first) & (cut + overlap < after)]
            starts, ends = np.sort(np.r_[found.pieces[:-1], cut]), np.sort(np.r_[found.pieces[1:], cut + overlap])
            own, size = np.diff(np.r_[starts, n]), ends - starts
            at = np.r_[0, np.cumsum(size)]
            each = np.arange(at[-1]) + np.repeat(starts - at[:-1], size)
            chunks = pc.binary_join(pa.ListArray.from_arrays(pa.array(at, pa.int32()), found.words.take(pa.array(each))), " ")
            yield pa.RecordBatch.from_arrays([b.column("lang").take(pa.array(found.text[starts])), chunks, pa.array(own, pa.int32())], ["lang", "chunk", "own"])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("weight"))


class PhraseFilter:
    """Says of each run of words whether it can be frequent; it never says no of one that is."""

    def __init__(self, codes: DataFrame):
        """``codes``: one column, the codes of frequent runs. A word of 64 bits per row goes to the driver, FILTER_BITS / 64 rows at most."""
        place = F.col("code").bitwiseAND(FILTER_BITS - 1)
        words = codes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toArrow()
        bits = np.zeros(FILTER_BITS // 64, np.int64)
        bits[words.column("at").to_numpy()] = words.column("bits").to_numpy()
        self.bits = codes.sparkSession.sparkContext.broadcast(bits)

    def can_be(self, code: np.ndarray) -> np.ndarray:
        bits = self.bits.value
        place = (code & np.uint64(64 * len(bits) - 1)).astype(np.int64)
        return (bits[place >> 6] >> (place & 63) & 1).astype(bool)


def _words(b: pa.RecordBatch) -> Words:
    """Words of dictionary rows; a language's runs have codes of their own."""
    return Words(b.column("chunk"), b.column("lang_code").to_numpy().view(np.uint64))


def _runs(found: Words, b: pa.RecordBatch, n: int) -> np.ndarray:
    """Whether a run of ``n`` words begins at each word of dictionary rows and counts there."""
    place = np.arange(len(found.words)) - found.pieces[:-1][found.text]  # every chunk is one piece
    counts = (place < b.column("own").to_numpy()[found.text]) & (place + n <= np.diff(found.pieces)[found.text])
    return counts[:max(len(found.words) - n + 1, 0)]


def frequent_runs(chunks: DataFrame, n: int, min_count: int, shorter: PhraseFilter | None) -> PhraseFilter:
    """Filter of the runs of ``n`` words that occur ``min_count`` times; both runs of n - 1 words in them do so too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_bytes(batches, "chunk"):
            found, weight = _words(b), b.column("weight").to_numpy()
            counts = _runs(found, b, n)
            if shorter and len(counts):
                can = shorter.can_be(found.code(n - 1))
                counts &= can[:-1] & can[1:]
            at = np.flatnonzero(counts)
            code, which = np.unique(found.code(n)[at], return_inverse=True) if len(at) else (np.empty(0, np.uint64), at)
            n_each = np.bincount(which, weight[found.text[at]], len(code)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n_each)], ["code", "n"])

    counted = chunks.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return PhraseFilter(counted.where(F.col("n") >= min_count).select("code"))


def frequent_phrases(chunks: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` of every run of up to ``max_words`` words that occurs ``min_count`` times.

    Codes of runs only tell what can be frequent; the phrases themselves are then counted as text.
    """
    filters = []
    for n in range(1, max_words + 1):
        filters.append(frequent_runs(chunks, n, min_count, filters[-1] if filters else None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_bytes(batches, "chunk"):
            found, weight = _words(b), b.column("weight").to_numpy()
            for n, known in enumerate(filters, 1):
                counts = _runs(found, b, n)
                at = np.flatnonzero(counts & known.can_be(found.code(n))) if len(counts) else np.empty(0, np.int64)
                phrase = pc.binary_join_element_wise(*(found.words.take(pa.array(at + i)) for i in range(n)), " ")
                rows = pa.table({"lang": b.column("lang").take(pa.array(found.text[at])), "phrase": phrase, "f": weight[found.text[at]]})
                rows = rows.group_by(["lang", "phrase"]).aggregate([("f", "sum")]).rename_columns(["lang", "phrase", "f"])
                yield from rows.append_column("words", pa.array(np.full(len(rows), n, np.int32))).to_batches()

    counted = chunks.mapInArrow(run, "lang string, phrase string, f long, words int").groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return counted.where(F.col("f") >= min_count)


def score(a: str, l: str, r: str, n: str) -> Column:
    """floor(1000 * a * n / (l * r)) of four long columns; as decimals, since the products may pass 64 bits."""
    return F.expr(f"(1000 * (cast({a} as decimal(19)) * cast({n} as decimal(19)))) div (cast({l} as decimal(19)) * cast({r} as decimal(19)))")


def _part(begin: int | Column, words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), begin, words), " ")


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, covered_percent: int = 100, top: int = 2_000) -> DataFrame:
    """Rank the phrases of each language by how much more often they occur than their parts would by chance.

    ``docs``: ``text`` and ``lang`` (null: ``und``). Texts are lower-cased (A-Z) and cut into pieces at sentence marks
    and line breaks, the pieces into words at spaces and tabs. Phrases of two to ``max_words`` words that
    occur ``min_count`` times are candidates, overlaps included. One that is cut into a first part found l
    times and a rest found r times scores floor(1000 * a * n / (l * r)), where a is its own count and n that of
    all words of the language. The cut with the lowest score counts, the first one of equals. Candidates are left out if
    a longer one that holds them occurs ``covered_percent`` % as often or more. Returns the ``top`` of each language:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. Null and empty texts have no words; repeated rows
    count again. Other columns play no part.

    Every distinct chunk of text is looked at once, however often it occurs.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "chunks")
    chunk_dictionary(docs, max_words - 1).write.parquet(path)
    chunks = spark.read.parquet(path)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("weight") * F.col("own")).alias("n"))
    found = checkpointed(frequent_phrases(chunks.withColumn("lang_code", F.xxhash64("lang")), max_words, min_count))

    cuts = found.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).join(F.broadcast(totals), "lang")
    scored = cuts.withColumn("score", score("a", "l", "r", "n")).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("s")).select("lang", "phrase", "s.*")

    # A longer candidate that covers a phrase has all phrases between the two cover it too.
    longer = found.where("words > 2")
    inside = longer.select("lang", _part(1, F.col("words") - 1).alias("phrase"), "f").unionByName(longer.select("lang", _part(2, F.col("words") - 1).alias("phrase"), "f"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    scored = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("a") * covered_percent)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
