"""Places of pattern matches in whole texts, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pattern_matches(docs: DataFrame, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Find all leftmost non-overlapping matches of each pattern.

    ``docs``: ``doc_id`` and ``text``. ``patterns``: a regular expression for each kind, and a
    cheap condition on ``text`` that holds wherever the expression can match. Returns ``doc_id``,
    ``text_hash``, ``kind``, ``start`` and ``end`` (in characters, end exclusive), ``found``, and
    up to 24 characters ``before`` and 8 ``after`` it. Documents without a match keep one row
    with null ``kind``, so that every document comes back. Repeated rows count once.

    SQL gives matches without their places. A text's matches and the gaps between them add up
    to the text, so a running sum over a document's matches gives the places.
    """
    at = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    none = F.array().cast("array<string>")
    for kind, (pattern, can_match) in patterns.items():
        at = at.withColumn(f"found_{kind}", F.when(can_match, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
    for kind, (pattern, _) in patterns.items():
        at = at.withColumn(f"gaps_{kind}", F.when(F.size(f"found_{kind}") > 0, F.split("text", pattern, -1)).otherwise(none))

    def rows(kind: str) -> Column:
        gaps = f"gaps_{kind}"
        return F.transform(f"found_{kind}", lambda found, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), F.length(F.get(gaps, i)).alias("gap"), found.alias("found"),
            F.right(F.get(gaps, i), F.lit(24)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(8)).alias("after"),
        ))

    at = at.select("doc_id", "text_hash", F.explode_outer(F.concat(*map(rows, patterns))).alias("m")).select("doc_id", "text_hash", "m.*")
    at = at.repartition("doc_id", "text_hash").dropDuplicates(["doc_id", "text_hash", "kind", "nth"])
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return at.withColumn("end", end).select(
        "doc_id", "text_hash", "kind", (F.col("end") - F.length("found")).alias("start"), "end", "found", "before", "after"
    )


def replace_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Put ``new`` in the place of each span of a document's text.

    ``spans``: ``doc_id``, ``text_hash`` (xxhash64 of the text), ``start``, ``end`` and ``new``. Spans
    that overlap become one, with the ``new`` of the first. All rows and columns of ``docs`` stay.
    """
    key = ["doc_id", "text_hash"]
    order = Window.partitionBy(*key).orderBy("start", F.desc("end"), "new")
    earlier = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    merged = spans.select(*key, "start", "end", "new").withColumn("opens", (earlier <= F.col("start")).cast("int"))
    merged = merged.withColumn("cluster", F.sum("opens").over(order)).groupBy(*key, "cluster").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("new", F.struct("start", -F.col("end"), "new")).alias("new")
    )
    cuts = merged.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("start", "end", "new"))).alias("cuts"))
    cuts = cuts.select(F.struct(*key).alias("of"), "cuts")
    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = joined.withColumn("at", F.struct("row.doc_id", F.xxhash64("row.text").alias("text_hash")))
    joined = joined.join(cuts, F.col("at").eqNullSafe(F.col("of")), "left")

    def begin(i: Column) -> Column:
        return F.coalesce(F.when(i > 0, F.get("cuts", i - 1)["end"]), F.lit(0)).cast("int")

    parts = F.transform("cuts", lambda c, i: F.concat(F.substr("row.text", begin(i) + 1, c["start"].cast("int") - begin(i)), c["new"]))
    rest = F.substr("row.text", F.element_at("cuts", -1)["end"].cast("int") + 1)
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.concat(F.array_join(parts, ""), rest))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
