"""Strict batch validation: reject a sender's entire daily batch if any file is malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.values import utc_date
from purlin.operators.keyed import broadcast_if_small, lookup_join
from purlin.operators.staging import (
    SKIPPED,
    has_json_suffix,
    has_status,
    is_document,
    stage,
)
from purlin.plans.ingest.intake import stage_into
from purlin.sources.datasets import read_landed_files
from purlin.workspace import checkpoint, new_temp_path

BATCH_KEY = ("sender", "batch_date")
FILES_PER_PAGE = 1000


def validate_and_stage_batches(
    files: DataFrame, staging_dir: str, notices_dir: str
) -> DataFrame:
    """Stage valid batches, write a notice per rejected batch, and return a summary of all batches.

    A batch is the JSON files from one sender on one UTC day. Validation runs first, in a pass that
    retains no file text, so documents from rejected batches are never written.
    """
    files = files.filter(has_json_suffix()).withColumn(
        "batch_date", utc_date("modified_at")
    )
    outcomes = checkpoint(
        stage(files, rules=()).select(*BATCH_KEY, "file_name", "status", "detail")
    )
    is_malformed = has_status(SKIPPED)
    batches = checkpoint(
        outcomes.groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(is_malformed).alias("malformed_count"),
            F.min(F.when(is_malformed, F.col("file_name"))).alias("first_malformed"),
        )
        .withColumn("published", F.col("malformed_count") == 0)
    )
    rejected_batches = batches.filter("NOT published")

    notices = build_rejection_notices(outcomes.filter(is_malformed), rejected_batches)
    notices.write.json(f"{notices_dir}/refusals", mode="overwrite")
    accepted_files = lookup_join(
        files,
        broadcast_if_small(rejected_batches.select(*BATCH_KEY)),
        BATCH_KEY,
        "left_anti",
    )
    staging_area = stage_into(accepted_files, staging_dir)

    staged_counts = (
        staging_area.outcomes()
        .groupBy(*BATCH_KEY)
        .agg(F.count_if(is_document()).alias("staged_count"))
    )
    return lookup_join(batches, staged_counts, BATCH_KEY).fillna({"staged_count": 0})


def build_rejection_notices(
    malformed_files: DataFrame,
    rejected_batches: DataFrame,
    files_per_page: int = FILES_PER_PAGE,
) -> DataFrame:
    """Build a notice for each rejected batch, listing every malformed file and its error.

    Notices with many files are paginated to keep row size bounded.
    """
    message = F.format_string(
        "None of your %d files was loaded, because %d of them cannot be read as JSON objects.",
        "file_count",
        "malformed_count",
    )
    headers = rejected_batches.select(
        *BATCH_KEY,
        message.alias("message"),
        F.ceil(F.col("malformed_count") / files_per_page).alias("page_count"),
    )
    page = F.pmod(F.xxhash64("file_name"), F.col("page_count")) + 1
    return (
        lookup_join(malformed_files, headers, BATCH_KEY)
        .groupBy(*headers.columns, page.alias("page"))
        .agg(
            F.sort_array(F.collect_list(F.struct("file_name", "detail"))).alias("files")
        )
    )


def strict_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or reject each sender's daily batch of landed files as a whole."""
    temp_dir = new_temp_path(spark, "gate")
    return validate_and_stage_batches(
        read_landed_files(spark, data_dir), f"{temp_dir}/staging", f"{temp_dir}/notices"
    )
