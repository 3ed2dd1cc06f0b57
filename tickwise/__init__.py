"""tickwise: market price and crypto news analytics as Spark DataFrame jobs.

The package turns raw quotes, broker records, API payloads and RSS documents into
typed tables, computes technical indicators, signals and alerts per asset, answers
market-wide questions over the latest snapshot, and cleans, tags and scores news.

Layout:
    sources/    readers and decoders for tables, broker records, payloads, feeds
    functions/  small Column helpers and the keyword vocabularies
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs of (spark, tables_dir) -> DataFrame, with their SQL checks
    streaming/  Structured Streaming versions of the jobs
"""

__all__ = ["session"]
