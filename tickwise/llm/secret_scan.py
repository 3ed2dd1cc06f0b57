"""Credentials in whole texts: wide patterns, and a random forest that drops false findings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.spans import pattern_matches
from tickwise.session import checkpointed

#: What may be a credential: a value after a telling name, a key of a known form, a private key
#: up to its END line (or its lines of base64, if that is missing), or any long run of letters and digits.
PATTERNS = {
    "assigned": r"(?i)(?:passw(?:or)?d|pwd|secret|token|api[_-]?key|access[_-]?key|auth)[\"']?\s{0,3}[:=]\s{0,3}[\"']?[^\s\"']{8,}+",
    "key": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,}+)",
    "private": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)*+)",
    "run": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
}
#: A folder's name, a drive or a URL. Base64 has slashes too, but hardly a plain word before one.
PATH = r"(?:^|[/~.])[a-z_.-]{2,}/|^[A-Za-z]:\\|://"
FEATURES = ["length", "transitions", "digits", "coverage", "in_path", "named", "doubted", "known_form"]


def frequent_words(docs: DataFrame, most: int = 5_000) -> list[str]:
    """The ``most`` frequent words of the texts, of four letters or more, in lower case."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}+"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def secret_candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """All matches with the features that tell credentials from other runs of characters.

    ``dictionary``: words that values made by chance don't hold, such as ``frequent_words`` gives.

    Returns ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``value`` and FEATURES. Shares are
    rounded to tenths and lengths to at most 64, so that candidates alike have equal features.
    """
    text = F.col("text")
    can = {"assigned": text.rlike("[:=]"), "key": text.rlike("AKIA|gh[pousr]_|xox[abp]-"), "private": text.contains("PRIVATE KEY"), "run": text.isNotNull()}
    found = pattern_matches(docs, {k: (p, can[k]) for k, p in PATTERNS.items()}).where("kind is not null")
    value = F.when(F.col("kind") == "assigned", F.regexp_extract("found", r"[:=]\s*[\"']?([^\s\"']+)$", 1)).otherwise(F.col("found"))
    found = found.withColumn("value", F.regexp_replace(value, r"[.,;:!?)]+$", ""))
    size = F.greatest(F.length("value"), F.lit(1))

    def share(kept: str) -> Column:
        return F.round(F.length(F.regexp_replace("value", kept, "")) / size, 1)

    runs = F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{4,}+"), F.lit(0))
    named = (F.col("kind") == "assigned") | F.lower("before").rlike(r"(pass|pwd|secret|token|key|auth|credential)[a-z_]*[\"']?\s*[:=]?\s*[\"']?$")
    features = {
        "length": F.least(size, F.lit(64)),
        # Runs of small letters, capitals, digits and other marks.
        "transitions": F.round(F.length(F.regexp_replace("value", "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", "#")) / size, 1),
        "digits": share("[^0-9]"),
        "coverage": F.round(F.length(F.array_join(F.filter(runs, lambda w: w.isin(dictionary)), "")) / size, 1),
        # Before a name, as in settings.password or ?token, such marks say nothing about the value.
        "in_path": F.col("value").rlike(PATH) | (~named & F.col("before").rlike(r"[/\\.@][^\s]*$")),
        "named": named,
        "doubted": F.lower("before").rlike(r"(?<!\p{L})(?:example|sample|sha-?[0-9]*|md5|commit|hash|checksum|uuid)(?!\p{L})"),
        "known_form": F.col("kind").isin("key", "private"),
    }
    found = found.withColumns({c: F.coalesce(x.cast("double"), F.lit(0.0)) for c, x in features.items()})
    return found.select("doc_id", "text_hash", "kind", "start", "end", "value", *FEATURES)


def train_secret_model(labelled: DataFrame, trees: int = 20) -> RandomForestClassificationModel | None:
    """Fit the forest on findings with FEATURES and ``is_secret``; None unless both labels occur.

    Findings with equal features are one weighted example, so all of them count.
    """
    examples = labelled.groupBy(*FEATURES, F.col("is_secret").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    examples = checkpointed(examples.where("label is not null").coalesce(1))
    if examples.select("label").distinct().count() < 2:
        return None
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    return RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees, maxDepth=6, seed=7).fit(inputs)


def find_secrets(candidates: DataFrame, model: RandomForestClassificationModel | None, min_score: float = 0.5) -> DataFrame:
    """Keep the candidates that the forest takes for credentials.

    Returns ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``score`` and ``value_sha256``; the value
    itself isn't repeated. Of overlapping patterns at one place each gives a row. Without a
    model only keys of known forms are kept, with score 1. Null and empty texts have none.
    """
    if model is None:
        scored = candidates.where("known_form = 1").withColumn("score", F.lit(1.0))
    else:
        scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates))
        scored = scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= min_score)
    return scored.select("doc_id", "text_hash", "kind", "start", "end", "score", F.sha2("value", 256).alias("value_sha256"))
