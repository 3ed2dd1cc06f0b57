"""From raw documents to packed training sequences, as stages that each read the last one's table.

A stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last return the
columns of the documents table, so that stages can be left out or run on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.decontamination import find_contamination
from tickwise.llm.lang_id import keep_learned_languages, train_language_model
from tickwise.llm.packing import pack_documents
from tickwise.llm.pii import personal_spans, redact
from tickwise.llm.simhash import near_duplicate_groups
from tickwise.session import scratch_path
from tickwise.sources.tables import read_table


def _by_text(docs: DataFrame) -> DataFrame:
    """Every text under its own hash as ``doc_id``, since ids may be null or stand for several texts."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def _only(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text is among ``texts``, given by hash as ``_by_text`` does."""
    kept = texts.select(F.col("doc_id").alias("kept_text")).distinct()
    return docs.join(kept, F.xxhash64(docs["text"]) == kept["kept_text"], "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text has no letters, or is in no language that the labelled ones have.

    Null and empty texts go. If no document has a label, all texts with letters stay. A low score
    alone is no reason to drop: short and mixed texts have one too.
    """
    return keep_learned_languages(docs, train_language_model(docs, foreign=True))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id; a null id comes last."""
    groups = near_duplicate_groups(_by_text(docs).distinct(), shingle_words=3, max_bits=3).select(F.col("doc_id").alias("text_hash"), "component_id")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(groups, "text_hash")
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    kept = first.select(F.struct("first.doc_id", "first.text_hash").alias("kept"))
    row = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))
    found = docs.join(kept, row.eqNullSafe(kept["kept"]), "left_semi")
    return found.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"]).drop("text_hash")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark windows."""
    found = find_contamination(_by_text(docs), read_table(spark, tables_dir, "benchmark"), window_words=13, min_share=0.05)
    return _only(docs, found.where("not contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind in brackets in the place of each piece of personal data."""
    masked = redact(docs, personal_spans(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, sequence_tokens=4096, end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
