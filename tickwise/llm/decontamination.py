"""Find documents that hold passages of a benchmark, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpointed


#: A word before lower-casing: ASCII letters, digits, and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Most benchmark windows that are broadcast, and most of their anchor words in one filter.
BROADCAST_WINDOWS = 500_000
FILTER_WORDS = 20_000


def _lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Every run of ``window_words`` words of each item, or the whole of a shorter item.

    Returns ``item_id``, ``window`` (its words), ``anchor`` (its longest word, which is seldom
    a common one) and ``anchor_at`` (the anchor's place, from 1).
    """
    items = benchmark.select("item_id", F.transform(_words("text"), _lower).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("at", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))))
    items = items.select("item_id", F.slice("words", F.col("at"), F.lit(window_words)).alias("window")).distinct()
    items = items.withColumn("sizes", F.transform("window", F.length))
    items = items.withColumn("anchor_at", F.array_position("sizes", F.array_max("sizes")).cast("int"))
    return items.select("item_id", "window", F.element_at("window", F.col("anchor_at")).alias("anchor"), "anchor_at")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_share: float = 0.05) -> DataFrame:
    """Measure how much of each document stands in windows of benchmark items.

    ``docs``: ``doc_id``, ``text``; ``benchmark``: ``item_id``, ``text``. Returns a row per
    document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` (items with occurring windows), ``items_sha256`` (of their ids, sorted as text
    and joined by commas) and ``contaminated`` (some hit, and hits are ``min_share`` of the words
    or more). Null and empty texts have no words. Repeated rows give one row. Items without
    words match nothing; those without an id count as hits but not as items. An empty
    benchmark leaves every document clean.

    The windows are a broadcast hash table keyed by their anchor word. A document's words are
    scanned in place: only where an anchor stands are the words around it compared with the
    window. A benchmark over the broadcast bound is joined by a shuffle on the anchors instead.
    """
    windows = checkpointed(benchmark_windows(benchmark, window_words))
    small = windows.count() <= BROADCAST_WINDOWS
    anchors = [r[0] for r in windows.select("anchor").distinct().limit(FILTER_WORDS + 1).collect()] if small else []
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words"))
    if small and len(anchors) <= FILTER_WORDS:
        # Full lower-casing lets through more than A-Z; the comparison below decides.
        known = F.transform("words", lambda w: F.lower(w).isin([a.lower() for a in anchors]))
        found = found.withColumn("known", known)
        places = F.filter(F.transform("known", lambda k, i: F.when(k, i)), lambda i: i.isNotNull())
    else:
        places = F.expr("if(size(words) = 0, array(), sequence(0, size(words) - 1))")
    found = found.withColumn("places", places).select(
        "doc_id", "text_hash", F.size("words").alias("n_words"),
        F.explode_outer(F.transform("places", lambda i: F.struct(
            i.alias("at"), F.least(i, F.lit(window_words - 1)).alias("before"),
            F.slice("words", F.greatest(i - (window_words - 1), F.lit(0)) + 1, F.lit(2 * window_words - 1)).alias("around"),
        ))).alias("place"),
    ).select("doc_id", "text_hash", "n_words", "place.at", "place.before", F.transform("place.around", _lower).alias("around"))
    found = found.withColumn("word", F.expr("get(around, before)"))
    begins = F.col("before") - F.col("anchor_at") + 2
    same = F.when(begins >= 1, F.slice("around", begins, F.size("window")) == F.col("window"))
    hits = found.join(F.broadcast(windows) if small else windows, (F.col("word") == F.col("anchor")) & same, "left")
    hits = hits.select(
        "doc_id", "text_hash", "n_words", "item_id",
        (F.col("at") - F.col("anchor_at") + 1).alias("start"),
        (F.col("at") - F.col("anchor_at") + 1 + F.size("window")).alias("end"),
    )
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("start"), F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = hits.withColumn("new", F.greatest(F.col("end") - reached, F.lit(0)))
    result = hits.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    return result.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") / F.greatest("n_words", F.lit(1)) >= min_share)).alias("contaminated"),
    )
