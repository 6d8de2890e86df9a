"""Audit landed files for staging status, name collisions and duplicate content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.values import byte_count
from purlin.operators.keyed import with_group_aggregates
from purlin.operators.staging import (
    FIXED,
    has_status,
    stage,
    stage_well_formed_files,
    parse_documents,
)
from purlin.sources.datasets import read_landed_files
from purlin.workspace import checkpoint, new_temp_path

# Matches a -0.0 value in Spark's JSON output. The lookbehind excludes matches inside strings:
# only a key's closing quote follows a word character and precedes ":".
_NEGATIVE_ZERO = r'":-0\.0(?<=\w":-0\.0)(?=[,}])'


def write_file_audit(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each landed file's status, staged name, size and error, and return the audit table."""
    path = f"{output_dir}/file_audit"
    files_with_size = files.withColumn("byte_count", byte_count("file_text"))
    audit = stage(files_with_size).drop("file_text", "staged_text")
    audit.write.parquet(path, mode="overwrite")
    return files.sparkSession.read.schema(audit.schema).parquet(path)


def summarize_status_by_sender(audit: DataFrame) -> DataFrame:
    """Aggregate file count, total bytes and latest modification time by sender and status."""
    return audit.groupBy("sender", "status").agg(
        F.count("*").alias("file_count"),
        F.sum("byte_count").alias("byte_count"),
        F.max("modified_at").alias("last_modified"),
    )


def find_name_collisions(files: DataFrame) -> DataFrame:
    """Return the documents whose staged name is not unique."""
    staged_names = stage_well_formed_files(files).select(
        "file_name", "staged_name", has_status(FIXED).alias("was_fixed")
    )
    grouped = with_group_aggregates(
        checkpoint(staged_names), ["staged_name"], F.count("*").alias("group_size")
    )
    return grouped.filter("group_size > 1")


def find_duplicate_documents(files: DataFrame) -> DataFrame:
    """Return files with identical parsed documents, each with the earliest file in its group.

    Documents are compared by SHA-256 digest to avoid shuffling their content.
    """
    digests = parse_documents(files).select(
        "file_name",
        "modified_at",
        F.col("document.id").alias("roof_id"),
        _digest(F.col("document")).alias("digest"),
    )
    grouped = with_group_aggregates(
        checkpoint(digests),
        ["digest"],
        F.count("*").alias("group_size"),
        F.min_by("file_name", F.struct("modified_at", "file_name")).alias("kept_file"),
    )
    return grouped.filter("group_size > 1").select(
        "file_name", "roof_id", "group_size", "kept_file"
    )


def _digest(document: Column) -> Column:
    canonical_json = F.regexp_replace(F.to_json(document), _NEGATIVE_ZERO, '":0.0')
    return F.unhex(F.sha2(canonical_json, 256))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged, fixed, skipped and ignored files for each sender."""
    audit = write_file_audit(
        read_landed_files(spark, data_dir), new_temp_path(spark, "audit")
    )
    return summarize_status_by_sender(audit)


def staged_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that would overwrite each other if stored by staged name."""
    return find_name_collisions(read_landed_files(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that landed under multiple names, causing duplicates in the roof table."""
    return find_duplicate_documents(read_landed_files(spark, data_dir))
