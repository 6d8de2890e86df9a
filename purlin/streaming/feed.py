"""Streaming source for the delivery feed and the base class for jobs that consume it.

Deliveries can be duplicated or arrive arbitrarily late and must still count exactly once, so no job
sets a watermark. State is stored in RocksDB and holds IDs, hashes and counts, never file contents.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from purlin.operators.frames import has_low_parallelism
from purlin.session import default_settings
from purlin.sources.change_log import ChangeLog, Commit
from purlin.sources.datasets import table_path
from purlin.sources.files import Location
from purlin.workspace import new_temp_path

DELIVERY_SCHEMA = """
    delivery_id bigint, file_name string, sender string,
    modified_at timestamp, received_at timestamp, file_text string
"""
BATCH_BYTES_PER_CORE = 128 * 2**20
# Jobs keep state for every delivery, which is too much to store on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from a folder of Parquet files or from a single file.

    A backlog is processed in micro-batches of about one split per core, or ``files_per_batch`` files.
    Spark splits each batch's files across the cores, so distributing file contents needs no shuffle.
    """
    num_cores = spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    # The streaming source requires a folder or a glob, so express a single file as a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if Location(spark, path).is_file() else path
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``delivery_id``. This shuffles, so drop or reduce the file text first."""
    return deliveries.dropDuplicates(["delivery_id"])


class FeedJob(ABC):
    """Base class for streaming jobs that update tables under one root with exactly-once semantics.

    Each micro-batch becomes one commit, numbered by its batch ID. On restart, Spark replays the last
    batch: it is rewritten if its commit was incomplete, and skipped otherwise.
    """

    output_mode = "append"
    key: str | None = None
    index: str | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.log = ChangeLog(spark, root, self.key, self.index)

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Transform the feed into the streaming DataFrame to store."""

    @abstractmethod
    def store(self, batch: DataFrame, commit: Commit) -> None:
        """Write one micro-batch of transformed rows to the commit."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.log.root}/_stream")
            .foreachBatch(self._commit_batch)
            .trigger(**trigger)
        )
        with default_settings(feed.sparkSession, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all deliveries received since the last run and return the result."""
        self.start(feed).awaitTermination()
        return self.result()

    @classmethod
    def over_all_deliveries(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run the job once over all deliveries in ``data_dir``, writing to a new temporary path.

        The input is known up front, so it is repartitioned if it is one batch with too few splits.
        """
        path = table_path(data_dir, "roof_deliveries")
        feed = read_feed(spark, path)
        if has_low_parallelism(spark.read.schema(DELIVERY_SCHEMA).parquet(path)):
            feed = feed.repartition(
                spark.sparkContext.defaultParallelism, "delivery_id"
            )
        return cls(spark, new_temp_path(spark, "stream")).catch_up(feed)

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.log.last_number():
            # An already committed batch must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with self.log.commit(batch_id) as commit:
            self.store(batch, commit)
        self.log.merge_small_commits()
