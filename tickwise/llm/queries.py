"""The corpus operations applied to the landed tables, as jobs of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.decontamination import find_contamination
from tickwise.llm.fill_middle import fill_in_middle, restore_text
from tickwise.llm.lang_id import detect_language, train_language_model
from tickwise.llm.line_dedup import drop_shared_lines
from tickwise.llm.packing import pack_documents
from tickwise.llm.passages import repeated_passages
from tickwise.llm.phrases import collocations
from tickwise.llm.pii import find_personal_data
from tickwise.llm.simhash import near_duplicate_groups
from tickwise.llm.vector_search import nearest_vectors
from tickwise.llm.warc import archive_round_trip
from tickwise.sources.tables import read_table


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, three differing bits at most."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of the lower-case word vocabulary, each ended by id 1."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer, sequence_tokens=4096, end_id=1)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: windows of 13 words, contaminated from one word in twenty."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark, window_words=13, min_share=0.05)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model trained on the labelled ones that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    return detect_language(docs, train_language_model(docs, max_examples=8_000))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document; spans are added where 98 of 100 alike are confirmed."""
    return find_personal_data(read_table(spark, tables_dir, "documents"), min_precision=0.98)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC files, indexed by URL, and read back."""
    return archive_round_trip(read_table(spark, tables_dir, "pages"), date="2025-02-03T00:00:00Z", min_revisit_bytes=0)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a passage that stands in several documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"), min_words=20)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines of 40 characters or more that five documents share, as a digest."""
    found = drop_shared_lines(read_table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 closest phrases of two to five words of each language."""
    return collocations(read_table(spark, tables_dir, "documents"), max_words=5, min_count=100, top=2_000)


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, and put back, as digests."""
    found = restore_text(fill_in_middle(read_table(spark, tables_dir, "documents"), seed=7, percent=100, spm_percent=50))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )
