"""Streaming jobs that stage deliveries and incrementally load tables from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.sites import plane_count, plane_fields
from purlin.functions.values import parse_utc_timestamp
from purlin.operators.frames import constants, row_counts
from purlin.operators.interleave import interleave
from purlin.operators.keyed import broadcast_if_small
from purlin.operators.staging import SKIPPED, has_status, is_document
from purlin.schema import ROOT_COLUMNS
from purlin.session import default_settings
from purlin.sources.change_log import Commit
from purlin.sources.documents import LandedDocuments, stage_typed
from purlin.streaming.feed import FeedJob, deduplicate_deliveries
from purlin.tables import TABLES
from purlin.workspace import cached, checkpoint

# Only the DataSource V2 Parquet reader can push a count down to the file footers.
FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class StagingStream(FeedJob):
    """Appends to three tables: ``staged`` documents, ``quarantine``, and all ``deliveries``.

    Only ids go through stateful deduplication. File contents bypass it, are joined to the new ids
    in their input partitions, and are parsed only after that join.
    """

    def transform(self, feed: DataFrame) -> DataFrame:
        new_ids = deduplicate_deliveries(feed.select("delivery_id")).toDF("new_id")
        # The state store has far more partitions than one batch needs, and each would cost a task.
        num_partitions = feed.sparkSession.sparkContext.defaultParallelism
        return feed.unionByName(
            new_ids.coalesce(num_partitions), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        error_columns = ("file_text", "reason", "detail")
        document_columns = ("staged_name", "staged_text", "repairs", "roof_id")
        malformed_text = F.when(has_status(SKIPPED), F.col("file_text"))
        with cached(batch):
            staged = stage_typed(_get_new_deliveries(batch), fields=["roof_id"])
            staged = staged.drop("source_file_name").withColumn(
                "file_text", malformed_text
            )
            with cached(staged) as df:
                tables = {
                    "deliveries": df.drop("file_text", "staged_text"),
                    "staged": df.filter(is_document()).drop(*error_columns),
                    "quarantine": df.filter(has_status(SKIPPED)).drop(
                        *document_columns
                    ),
                }
                commit.write_all(tables, first_alone=True)

    def result(self) -> DataFrame:
        """Return the staging status of each delivery."""
        deliveries = self.log.read("deliveries")
        return deliveries.select(
            "delivery_id", "file_name", "status", "staged_name", "roof_id"
        )


def _get_new_deliveries(batch: DataFrame) -> DataFrame:
    """Return deduplicated new deliveries. Only duplicates within the batch need a shuffle."""
    ids = batch.groupBy(F.coalesce("delivery_id", "new_id").alias("id")).agg(
        F.count("delivery_id").alias("copies"), F.count("new_id").alias("new")
    )
    ids = checkpoint(ids.filter("new > 0").selectExpr("id AS delivery_id", "copies"))
    new_deliveries = batch.drop("new_id").join(broadcast_if_small(ids), "delivery_id")
    num_partitions = batch.sparkSession.sparkContext.defaultParallelism
    deduped = deduplicate_deliveries(new_deliveries.filter("copies > 1")).coalesce(
        num_partitions
    )
    return new_deliveries.filter("copies = 1").union(deduped).drop("copies")


class TableStream(FeedJob):
    """Appends each delivered document's rows to the eight tables, deduplicating across batches.

    All tables share one stateful deduplication, with each row stored in a column named after its
    table. A batch therefore processes only its own rows and never scans the stored tables. The
    deduplication key is the row's SHA-256 digest.
    """

    def transform(self, feed: DataFrame) -> DataFrame:
        documents = LandedDocuments(feed).scan(ROOT_COLUMNS.values())
        df = interleave(documents, TABLES, "delivery_id")
        digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
        return df.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")

    def store(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            commit.write_all(
                {
                    t.name: batch.filter(F.isnotnull(t.name)).select(f"{t.name}.*")
                    for t in TABLES
                },
                first_alone=True,
            )

    def tables(self) -> dict[str, DataFrame]:
        """Return the stored tables, keyed by name."""
        return {table.name: self.log.read(table.name) for table in TABLES}

    def result(self) -> DataFrame:
        """Return each table's row count, read from its Parquet footers."""
        spark = self.log.spark
        with default_settings(spark, FOOTER_COUNT_SETTINGS):
            counts = row_counts(self.tables()).collect()
        # The pushed-down count is null for an empty table.
        rows = [(name, count or 0) for name, count in counts]
        return constants(
            spark, rows, "table_name string NOT NULL, row_count bigint NOT NULL"
        )


class CurrentRoofStream(FeedJob):
    """Upserts each roof's most recently created model, regardless of arrival order."""

    output_mode, key, index = "update", "roof_id", "roofs"

    def transform(self, feed: DataFrame) -> DataFrame:
        documents = LandedDocuments(feed).scan(
            ["roof_id", "installation_id", "date_created", *plane_fields("id")]
        )
        model = F.struct(
            "delivery_id",
            "installation_id",
            parse_utc_timestamp().alias("created_at"),
            plane_count(),
        )
        models = documents.select("delivery_id", "roof_id", model.alias("model"))
        return (
            deduplicate_deliveries(models.filter("roof_id IS NOT NULL"))
            .groupBy("roof_id")
            .agg(
                F.max_by("model", F.struct("model.created_at", "delivery_id")).alias(
                    "latest"
                ),
                F.count("*").alias("model_count"),
            )
            .select("roof_id", "latest.*", "model_count")
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        commit.write("roofs", batch)

    def result(self) -> DataFrame:
        """Return the latest model for each roof."""
        return self.log.read("roofs")


def stream_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, repair and stage each delivery in the stream exactly once."""
    return StagingStream.over_all_deliveries(spark, data_dir)


def stream_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight tables from the delivery stream and return their row counts."""
    return TableStream.over_all_deliveries(spark, data_dir)


def stream_current_roofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest model for each roof from the delivery stream."""
    return CurrentRoofStream.over_all_deliveries(spark, data_dir)
