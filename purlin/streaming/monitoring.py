"""Streaming jobs that monitor the health of the delivery feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.operators.departures import UNDECLARED, detect_key_drift
from purlin.operators.keyed import lookup_join
from purlin.operators.ordering import with_next
from purlin.operators.staging import (
    FIXED,
    REMOVED,
    SKIPPED,
    has_json_suffix,
    has_status,
    is_well_formed,
    repair_well_formed_files,
    stage,
)
from purlin.sources.change_log import Commit
from purlin.streaming.feed import FeedJob, deduplicate_deliveries

_MICROS_PER_SECOND = 10**6
LATE_THRESHOLD_MICROS = 60 * 60 * _MICROS_PER_SECOND
FIX_WINDOW_MICROS = 24 * 60 * 60 * _MICROS_PER_SECOND


class HourlyStatusStream(FeedJob):
    """Counts deliveries by UTC hour of ``modified_at``. Late arrivals update their hour's row."""

    output_mode, key, index = "update", "hour_start", "hours"

    def transform(self, feed: DataFrame) -> DataFrame:
        statuses = stage(feed.filter(has_json_suffix())).select(
            "delivery_id", "status", "modified_at", "received_at"
        )
        delay_micros = F.unix_micros("received_at") - F.unix_micros("modified_at")
        counts = {
            "delivery_count": F.count("*"),
            "removed_count": F.count_if(has_status(REMOVED)),
            "malformed_count": F.count_if(has_status(SKIPPED)),
            "fixed_count": F.count_if(has_status(FIXED)),
            "late_count": F.count_if(delay_micros > LATE_THRESHOLD_MICROS),
        }
        return (
            deduplicate_deliveries(statuses)
            .groupBy(F.window("modified_at", "1 hour"))
            .agg(*(count.alias(name) for name, count in counts.items()))
            .selectExpr("window.start AS hour_start", *counts)
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        commit.write("hours", batch)

    def result(self) -> DataFrame:
        """Return one row for each hour with at least one delivery."""
        return self.log.read("hours")


class SchemaDriftStream(FeedJob):
    """Counts deliveries per undeclared key and raises one alert when a key first appears."""

    output_mode, key, index = "update", "path", "paths"

    def transform(self, feed: DataFrame) -> DataFrame:
        undeclared_keys = detect_key_drift(repair_well_formed_files(feed)).filter(
            F.col("drift") == UNDECLARED
        )
        first_seen = F.min(F.struct("received_at", "delivery_id"))
        return (
            undeclared_keys.select("path", "delivery_id", "received_at")
            .dropDuplicates(["path", "delivery_id"])
            .groupBy("path")
            .agg(
                F.count("*").alias("delivery_count"),
                first_seen["received_at"].alias("first_received_at"),
                first_seen["delivery_id"].alias("first_delivery_id"),
            )
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        new_paths = commit.write("paths", batch)
        if self.log.has("paths"):
            new_paths = new_paths.join(self.log.read("paths"), "path", "left_anti")
        commit.write(
            "alerts",
            new_paths.selectExpr(
                "path AS new_path", "first_delivery_id AS raised_by_delivery"
            ),
        )

    def alerts(self) -> DataFrame:
        """Return exactly one alert per path, from the batch in which it first appeared."""
        return self.log.read("alerts")

    def result(self) -> DataFrame:
        """Return the delivery count and earliest delivery for each undeclared path."""
        return self.log.read("paths")


class TurnaroundStream(FeedJob):
    """Matches each malformed delivery to the next well-formed one by file name, within a day.

    A stream-stream join would produce every pair of deliveries for a hot file name. Instead, each
    batch logs its events without the file contents and reprocesses the surrounding time range,
    finding the next well-formed event in a single ordered pass.
    """

    key, index = "delivery_id", "turnarounds"

    def transform(self, feed: DataFrame) -> DataFrame:
        json_files = feed.filter(has_json_suffix() & F.isnotnull("file_text"))
        events = json_files.select(
            "delivery_id",
            "file_name",
            "sender",
            F.unix_micros("modified_at").alias("micros"),
            (~is_well_formed()).alias("is_malformed"),
        )
        return deduplicate_deliveries(events).withColumnRenamed(
            "delivery_id", "event_id"
        )

    def store(self, batch: DataFrame, commit: Commit) -> None:
        events = new_events = commit.write("events", batch)
        # A new event can change the result for malformed events up to a day before it, and their
        # fixes can occur up to a day after it.
        time_ranges = new_events.groupBy("file_name").agg(
            (F.min("micros") - FIX_WINDOW_MICROS).alias("since"),
            F.max("micros").alias("until"),
        )
        if self.log.has("events"):
            start, end = time_ranges.agg(
                F.min("since"), F.max("until") + FIX_WINDOW_MICROS
            ).first()
            stored_events = self.log.read("events").filter(
                F.col("micros").between(start, end)
            )
            events = new_events.unionByName(stored_events)
        events_in_range = lookup_join(
            events, time_ranges, ["file_name"], "inner"
        ).filter(
            F.col("micros").between(F.col("since"), F.col("until") + FIX_WINDOW_MICROS)
        )
        commit.write("turnarounds", _compute_turnarounds(events_in_range))

    def result(self) -> DataFrame:
        """Return each malformed delivery with its fix, if one has arrived."""
        return self.log.read("turnarounds")


def _compute_turnarounds(events: DataFrame) -> DataFrame:
    """Compute the fix and time to fix for each malformed event at or before ``until``."""
    with_candidates = events.withColumn(
        "offer", F.when(~F.col("is_malformed"), F.struct("micros", "event_id"))
    )
    # Well-formed events sort first on timestamp ties, so a fix is always strictly later.
    order_by = ["micros", "is_malformed", "event_id"]
    matched = with_next(with_candidates, "file_name", order_by, "offer", "fix")
    micros_to_fix = F.col("fix.micros") - F.col("micros")
    within_window = micros_to_fix <= FIX_WINDOW_MICROS
    return matched.filter("is_malformed AND micros <= until").select(
        F.col("event_id").alias("delivery_id"),
        "file_name",
        "sender",
        F.when(within_window, F.col("fix.event_id")).alias("fix_delivery_id"),
        F.when(within_window, F.floor(micros_to_fix / _MICROS_PER_SECOND)).alias(
            "seconds_to_fix"
        ),
    )


def stream_status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, removals, repairs, malformed files and late arrivals per hour."""
    return HourlyStatusStream.over_all_deliveries(spark, data_dir)


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once on each undeclared key when it first appears in the feed."""
    return SchemaDriftStream.over_all_deliveries(spark, data_dir)


def stream_fix_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time to fix each malformed delivery, or null if not fixed within a day."""
    return TurnaroundStream.over_all_deliveries(spark, data_dir)
