"""Resolve the latest version of each file from duplicate and out-of-order deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purlin.operators.keyed import max_row_per_key

# Ordering columns for deliveries of the same file name; the greatest takes precedence.
PRECEDENCE = ("modified_at", "delivery_id")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name."""
    return max_row_per_key(deliveries, ["file_name"], PRECEDENCE)


def effective_changes(deliveries: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, if it is newer than the applied version.

    ``applied`` has one row per known ``file_name``, including deleted files, with the
    ``modified_at`` and ``delivery_id`` of its content. A file from the initial load has no delivery
    id and is superseded by any delivery. Other columns of ``applied`` are passed through.
    """
    version = F.struct(*PRECEDENCE)
    applied_versions = applied.withColumn(
        "_applied", F.when(F.isnotnull("delivery_id"), version)
    )
    return (
        get_latest_deliveries(deliveries)
        .join(applied_versions.drop(*PRECEDENCE), "file_name", "left")
        .filter(F.isnull("_applied") | (version > F.col("_applied")))
        .drop("_applied")
    )


def as_initial_load(files: DataFrame) -> DataFrame:
    """Mark landed files as part of the initial load by setting ``delivery_id`` to null."""
    return files.withColumn("delivery_id", F.lit(None).cast("long"))
