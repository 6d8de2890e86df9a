"""Quarantine malformed files, unmodified, until their sender corrects or deletes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.sites import plane_count, plane_fields
from purlin.functions.values import byte_count
from purlin.operators.deliveries import get_latest_deliveries
from purlin.operators.staging import (
    REMOVED,
    SKIPPED,
    has_status,
    is_document,
    find_malformed_files,
    stage,
)
from purlin.sources.change_log import ChangeLog
from purlin.sources.datasets import read_landed_files, table
from purlin.sources.documents import StagedDocuments
from purlin.workspace import checkpoint, new_temp_path


class Quarantine:
    """A store for quarantined files and the staged corrections of released files."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = ChangeLog(spark, root, key="file_name", index="released")

    def hold(self, files: DataFrame) -> DataFrame:
        """Reset the quarantine to the malformed files in ``files``, and return them as stored."""
        malformed_files = find_malformed_files(files).withColumn(
            "byte_count", byte_count("file_text")
        )
        with self.log.commit(snapshot=True) as commit:
            return commit.write("held", malformed_files)

    def held(self) -> DataFrame:
        """Return the files still in quarantine, with their original text and parse error."""
        return self.log.read("held")

    def recovered(self) -> StagedDocuments:
        """Return the staged documents that replaced malformed files."""
        return StagedDocuments(self.log.read("released").filter(is_document()))

    def retry(self, deliveries: DataFrame) -> DataFrame:
        """Release files whose latest delivery is well-formed or a removal; return all files' outcomes.

        A correction is staged and its file released in one commit, so a file is never in both states.
        Only the latest delivery of each quarantined file is parsed.
        """
        quarantined_names = self.held().select("file_name")
        attempts = deliveries.join(quarantined_names, "file_name", "left_semi")
        latest_attempts = checkpoint(
            stage(get_latest_deliveries(attempts)).drop("file_text")
        )
        with self.log.commit() as commit:
            commit.write("released", latest_attempts.filter(~has_status(SKIPPED)))

        documents = StagedDocuments(latest_attempts).scan(
            ["roof_id", *plane_fields("id")]
        )
        attempt_counts = (
            attempts.select("file_name", "delivery_id")
            .distinct()
            .groupBy("file_name")
            .count()
        )
        outcome = (
            F.when(is_document(), "recovered")
            .when(has_status(REMOVED), "removed")
            .when(has_status(SKIPPED), "still_malformed")
            .otherwise("waiting")
        )
        return (
            quarantined_names.join(attempt_counts, "file_name", "left")
            .join(documents, "file_name", "left")
            .select(
                "file_name",
                outcome.alias("outcome"),
                F.coalesce("count", F.lit(0)).alias("attempts"),
                "delivery_id",
                "roof_id",
                F.when(is_document(), plane_count()).alias("plane_count"),
            )
        )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed landed files, and return each file's sender and error details."""
    quarantined = Quarantine(spark, new_temp_path(spark, "quarantine")).hold(
        read_landed_files(spark, data_dir)
    )
    return quarantined.select("file_name", "sender", "reason", "byte_count", "detail")


def retry_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed landed files, then release those a delivery corrected or removed."""
    quarantine = Quarantine(spark, new_temp_path(spark, "quarantine"))
    quarantine.hold(read_landed_files(spark, data_dir))
    return quarantine.retry(table(spark, data_dir, "roof_deliveries"))
