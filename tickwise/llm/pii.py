"""Personal data in whole texts: strict rules, widened by boosted trees over looser candidates.

The two look at different things. Rules judge a candidate by its own form. The trees see what stands
around it, and learn from candidates whose form leaves no doubt which surroundings personal data has.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.spans import pattern_matches, replace_spans
from tickwise.session import checkpointed

KINDS = ["email", "ip", "card", "phone"]
#: The strict forms. Look-behinds and possessive quantifiers keep them linear on long runs of
#: letters or digits; they match what the plain forms match.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms that may overlap the strict ones: parts of longer runs, spelt-out or spaced
#: addresses, and numbers without an international prefix.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| @ | ?[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| \. | ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9])(?<![0-9][ .-])\+?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]\(?[0-9]{2,4}\)?){2,4}(?![ .-]?\(?[0-9])",
}
DATE = r"^(?:19|20)[0-9]{2}[ .-][0-9]{2}[ .-][0-9]{2}(?![0-9])|^[0-9]{2}[ .-][0-9]{2}[ .-](?:19|20)[0-9]{2}(?![0-9])"
#: Words that announce each kind.
CUES = {
    "email": "mail|contact|write|@", "ip": "ip|host|server|address", "card": "card|visa|carte|karte|tarjeta|credit",
    "phone": "tel|phone|call|mobile|fax",
}
#: Words before numbers that are no personal data.
DOUBTS = "order|invoice|batch|serial|part|item|ref|isbn|version|page|total|number|no[.:]|id|#"
#: What stands around a candidate; nothing of its own form.
FEATURES = ["kind", "cue", "doubt", "joined_before", "joined_after", "mark_before", "mark_after", "word"]
#: Numbers that the words before candidates are hashed to.
WORDS = 64


def _digits(text: str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: str) -> Column:
    """Whether a number's check digit fits: every second digit from the right counts double."""
    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * F.when((F.length(digits) - i) % 2 == 0, 2).otherwise(1)
        return n - F.when(n > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(digits, "(?<=.)(?=.)"), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _parts_fit(text: str) -> Column:
    """Whether all numbers between dots are 255 at most."""
    return F.forall(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _candidates(docs: DataFrame) -> DataFrame:
    """Strict and loose matches of every kind with their checks and features."""
    digit, text = F.col("text").rlike("[0-9]"), F.col("text")
    can = {"email": text.contains("@"), "ip": digit, "card": digit, "phone": text.contains("+")}
    loose_can = can | {"email": text.contains("@") | text.rlike(r"[(\[]at[)\]]"), "phone": digit}
    patterns = {f"strict_{k}": (STRICT[k], can[k]) for k in KINDS} | {f"loose_{k}": (LOOSE[k], loose_can[k]) for k in KINDS}
    found = pattern_matches(docs, patterns).withColumns({
        "strict": F.col("kind").startswith("strict_"), "kind": F.substring_index("kind", "_", -1), "number": _digits("found"),
    })
    n = F.length("number")
    found = found.withColumns({"checksum": n.between(13, 19) & _luhn("number"), "parts_fit": _parts_fit("found")})
    valid = F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", F.col("parts_fit"))
    valid = valid.when(F.col("kind") == "card", F.col("checksum")).when(F.col("kind") == "phone", n.between(9, 15))
    # Dates and cuts of longer rows of numbers are no phone numbers.
    in_row = F.col("before").rlike("[0-9][ .-]?$") | F.col("after").rlike("^[ .-]?[0-9]") | F.col("found").rlike(DATE)
    fits = F.when(F.col("kind") == "email", F.col("found").rlike("[A-Za-z]{2,}$")).when(F.col("kind") == "phone", valid & ~in_row).otherwise(valid)
    cue = F.coalesce(*(F.when(F.col("kind") == k, F.lower("before").rlike(words)) for k, words in CUES.items()))
    return found.withColumns({
        "valid": F.coalesce(valid, F.lit(False)), "fits": F.coalesce(fits, F.lit(False)),
        "joined_before": F.col("before").rlike(r"[\p{L}0-9=_]$"), "joined_after": F.col("after").rlike(r"^[\p{L}0-9_]"), "cue": cue,
        "doubt": F.lower("before").rlike(rf"(?<!\p{{L}})(?:{DOUBTS})\s*$"),
        "mark_before": F.regexp_extract("before", r"([^\s\p{L}0-9])\s*$", 1), "mark_after": F.regexp_extract("after", r"^\s*([^\s\p{L}0-9])", 1),
        "word": F.pmod(F.xxhash64(F.regexp_extract(F.lower("before"), r"(\p{L}+)[^\p{L}]*$", 1)), F.lit(WORDS)),
    }).withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FEATURES if c != "kind"})


def _vectors(rows: DataFrame) -> DataFrame:
    return FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=512).transform(rows)


def train_pii_model(candidates: DataFrame, min_precision: float = 0.98) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees that tell personal data by its surroundings, and a threshold for each kind.

    ``candidates``: strict and loose ones with FEATURES and ``label``: 1 where a strict rule confirms the span, 0 where
    its form fails a check, null where the form says neither. Equal feature rows are one weighted example, so
    all candidates count and the training table stays small. A kind's threshold lies below the lowest
    score from which on ``min_precision`` of its labelled candidates are right, halfway to the next
    one; kinds without confirmed or without failed candidates have none. None if one of the labels is missing.
    """
    examples = candidates.where("label is not null").groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("weight"))
    examples = checkpointed(examples.coalesce(1))
    if examples.select("label").distinct().count() < 2:
        return None
    inputs = _vectors(examples)
    model = GBTClassifier(labelCol="label", weightCol="weight", maxDepth=4, maxIter=10, stepSize=0.3, seed=7).fit(inputs)
    by_score = model.transform(inputs).groupBy("kind", F.round(vector_to_array("probability")[1], 3).alias("score")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right")
    ).orderBy("kind", F.desc("score")).collect()
    thresholds = {}
    for kind in KINDS:
        rows, n, right = [r for r in by_score if r["kind"] == kind], 0.0, 0.0
        if not 0 < sum(r["right"] for r in rows) < sum(r["n"] for r in rows):
            continue
        thresholds[kind] = 1.1  # above all scores
        for r, following in zip(rows, [*rows[1:], None]):
            n, right = n + r["n"], right + r["right"]
            if right >= min_precision * n:
                thresholds[kind] = (r["score"] + following["score"]) / 2 if following else 0.0
    return model, thresholds


def personal_spans(docs: DataFrame, min_precision: float = 0.98) -> DataFrame:
    """Spans of personal data: all that strict rules confirm, and those that the trees add.

    Returns ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end`` and ``strict``; a document
    without any keeps one row with null ``kind``. Added spans overlap neither strict ones nor
    each other: of candidates that overlap, the one with the highest score stays.
    """
    found = checkpointed(_candidates(docs))
    key = ["doc_id", "text_hash"]
    strict = F.col("strict") & F.col("valid")
    same = Window.partitionBy(*key, "kind", "start", "end")
    up_to, onwards = (Window.partitionBy(*key).orderBy("start").rangeBetween(*x) for x in ((Window.unboundedPreceding, 0), (0, Window.unboundedFollowing)))
    spans = found.where(F.col("kind").isNotNull()).withColumns({
        "label": F.when(F.max(strict).over(same), 1.0).when(~F.col("fits"), 0.0),
        "free": (F.coalesce(F.max(F.when(strict, F.col("end"))).over(up_to), F.lit(0)) <= F.col("start"))
        & (F.coalesce(F.min(F.when(strict, F.col("start"))).over(onwards), F.col("end")) >= F.col("end")),
    })
    chosen = found.where(strict).select(*key, "kind", "start", "end", F.lit(True).alias("strict"))
    loose = spans.where(~F.col("strict"))
    model = train_pii_model(spans, min_precision)
    # What fails its check is never added; kinds without examples of either label go by the check alone.
    scored = loose.where("free and fits").withColumn("score", F.lit(1.0))
    if model:
        trees, thresholds = model
        scored = trees.transform(_vectors(scored.drop("score")))
        least = F.coalesce(*(F.when(F.col("kind") == k, t) for k, t in thresholds.items()), F.lit(0.0))
        scored = scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= least)
    earlier = Window.partitionBy(*key).orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy(*key).orderBy("start", "end", "kind")
    scored = scored.withColumn("opens", (F.coalesce(F.max("end").over(earlier), F.lit(0)) <= F.col("start")).cast("int"))
    scored = scored.withColumn("cluster", F.sum("opens").over(in_order))
    best = F.row_number().over(Window.partitionBy(*key, "cluster").orderBy(F.desc("score"), "start", F.desc("end"), "kind"))
    added = scored.withColumn("best", best).where("best = 1").select(*key, "kind", "start", "end", F.lit(False).alias("strict"))
    chosen = chosen.unionByName(added)
    every = found.select(*key).distinct().withColumns({c: F.lit(None).cast(t) for c, t in (("kind", "string"), ("start", "int"), ("end", "int"), ("strict", "boolean"))})
    return chosen.unionByName(every)


def find_personal_data(docs: DataFrame, min_precision: float = 0.98) -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in every text.

    ``docs``: ``doc_id`` and ``text``. Returns a row per document: ``doc_id``; ``n_email``,
    ``n_ip``, ``n_card`` and ``n_phone``, the spans that strict rules confirm; ``base_sha256`` of
    those, written kind:start:end in the order of kinds, then places, joined by commas; and
    ``spans``, all spans written likewise, with those that the trained trees add. Places count
    characters, ends are exclusive. Null and empty texts hold nothing; repeated rows give one.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct(order.alias("kind_no"), "start", "end", "strict", F.concat_ws(":", "kind", "start", "end").alias("text")))
    spans = personal_spans(docs, min_precision).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(span)).alias("all"))
    strict = F.filter("all", lambda s: s["strict"])
    return spans.select(
        "doc_id",
        *(F.size(F.array_remove(F.transform(strict, lambda s: s["kind_no"] == k), False)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS, 1)),
        F.sha2(F.array_join(F.transform(strict, lambda s: s["text"]), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("all", lambda s: s["text"]), ",").alias("spans"),
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span by its kind in capitals; overlapping spans become one, named by the first.

    ``spans`` as ``personal_spans`` gives them. All rows and columns of ``docs`` stay.
    """
    return replace_spans(docs, spans.where(F.col("kind").isNotNull()).withColumn("new", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))))
