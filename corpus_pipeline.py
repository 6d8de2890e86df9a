"""Corpus pipeline: language ID, exact and fuzzy deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. Results are
materialized as Parquet, so losing an executor never triggers recomputation of an earlier stage.

The first stage drops texts that are null, empty or have no letters; the second drops duplicate
rows. Deduplication keeps the longest text, breaking ties by smallest id (nulls last). Texts are
never truncated. Other columns pass through regardless of name, except that the last stage
overwrites ``token_ids`` and ``n_tokens``. An empty table, or one with no ``lang`` labels, produces
no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.llm import (
    decontamination,
    exact_duplicates,
    language,
    near_duplicates,
    tokens,
)
from purlin.llm.corpus import documents
from purlin.workspace import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no language that covers at least half of the text."""
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on five-word shingle overlap."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, decontamination.benchmark_items(spark, sf_dir)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``."""
    encoded_df = tokens.encode(docs, tokens.default_tokenizer())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
