"""Skew-tolerant exact deduplication of documents, ignoring whitespace.

Duplicates are aggregated in three stages: within each task, within each salted digest group, and
across salts. Even a text that makes up a third of the corpus produces only one row per task, and
one row per salt in the final stage. The full content is part of the grouping key at every stage and
the digest is only used for partitioning, so hash collisions never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purlin.llm import corpus
from purlin.operators.keyed import broadcast_if_small, lookup_join
from purlin.workspace import checkpoint

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"
NUM_SALTS = 64

Digest = Callable[[Column], Column]


def remove_whitespace(text: Column) -> Column:
    """Remove whitespace using literal replacements, which scan bytes and are faster than a regex."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def group_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = corpus.sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    The canonical row of a duplicate group is the one with the most code points, with ties broken by
    smallest id, nulls last. Null, empty and blank texts form one group. Identical rows each count,
    and exactly one row per group is marked ``kept``. Texts are never truncated, other columns are
    ignored, and an empty input gives an empty result.
    """
    hashed_df = _digest_contents(docs, digest)
    groups_df = _aggregate_by_content(hashed_df, salts)
    members_df = _with_group_keys(hashed_df, groups_df).drop("row")
    labelled_df = checkpoint(
        lookup_join(members_df, groups_df, ["digest", "content"]).select(
            "rank.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            "digest",
            F.monotonically_increasing_id().alias("number"),
            F.when(F.col("rank") == F.col("winner"), F.col("group")).alias("won"),
        )
    )
    canonical_df = (
        labelled_df.dropna(subset="won")
        .groupBy("won")
        .agg(F.min("number").alias("number"))
    )
    flagged_df = labelled_df.drop("won").join(canonical_df, "number", "left")
    is_canonical = F.isnotnull("won").alias("kept")
    return flagged_df.select("doc_id", "keep_id", "group_size", is_canonical, "digest")


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = corpus.sha256
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` marks as ``kept``, with all their columns."""
    hashed_df = _digest_contents(docs, digest)
    groups_df = _aggregate_by_content(hashed_df, salts)
    canonical_keys_df = groups_df.select(
        "digest", "content", F.col("winner").alias("rank")
    )
    return corpus.select_one_row_per_key(
        _with_group_keys(hashed_df, groups_df), canonical_keys_df
    )


def _digest_contents(docs: DataFrame, digest: Digest) -> DataFrame:
    """Return each ``row`` with its ``content``, ``digest`` and ``rank`` (lowest is canonical)."""
    text = corpus.text_or_empty()
    rank = F.struct((-F.length(text)).alias("brevity"), *corpus.id_sort_keys())
    normalized_df = docs.select(
        corpus.row_struct(),
        remove_whitespace(text).alias("content"),
        rank.alias("rank"),
    )
    return normalized_df.withColumn("digest", digest(F.col("content")))


def _aggregate_by_content(hashed_df: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, with its ``group`` id, ``group_size`` and ``winner``."""
    # Use one salt per task so that partial aggregation removes all duplicates within the task.
    salt = (F.spark_partition_id() % salts).alias("salt")
    salted_groups_df = (
        hashed_df.select("digest", salt, "content", "rank")
        .groupBy("digest", "salt", "content")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("copies"))
    )
    groups_df = (
        salted_groups_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("rank").alias("winner"), F.sum("copies").alias("group_size"))
        .withColumn("collides", F.count("*").over(Window.partitionBy("digest")) > 1)
    )
    numbered_df = groups_df.withColumn("group", F.monotonically_increasing_id())
    return checkpoint(numbered_df.withColumn("content", _content_if_collision()))


def _with_group_keys(hashed_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the rows with the ``digest`` and ``content`` join keys used by ``groups_df``."""
    collisions_df = checkpoint(
        groups_df.filter("collides").select("digest", "collides").distinct()
    )
    flagged_df = hashed_df.join(broadcast_if_small(collisions_df), "digest", "left")
    return flagged_df.withColumn("content", _content_if_collision())


def _content_if_collision() -> Column:
    """Blank out ``content`` unless its digest has a collision, to avoid shuffling it again."""
    return F.when(F.col("collides"), F.col("content")).otherwise("")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the canonical document id and duplicate group size for each document."""
    return group_exact_duplicates(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
