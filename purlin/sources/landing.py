"""Read landed files from a folder or from a table with one row per file.

Spark's file sources are unsuitable for an externally populated folder: they ignore names starting
with a dot or an underscore, fail on colons, skip empty files, prefer ``key=value`` partition
subfolders, and hold the whole listing in memory. Instead, the listing is streamed into a manifest
that tells tasks which files to read.
"""

from __future__ import annotations

from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.operators.frames import compute_once, constants, repartition_if_small
from purlin.sources.files import Location, read_in_task
from purlin.workspace import new_temp_path

MANIFEST_COLUMNS = "file_name string, raw_name binary, length long, modified_millis long, work_before long"
FILES_PER_CHUNK = 100_000
TASK_BYTES = 64 * 2**20
# Estimated cost of opening a file, expressed as an equivalent number of bytes read.
OPEN_COST_BYTES = 16 * 2**10


def read_landing(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return ``file_name``, ``sender``, ``modified_at`` and ``file_text`` for each landed file.

    ``source`` is a DataFrame of such rows, a ``.parquet`` path to a table of such rows or of packed
    files, or a folder of raw files.
    """
    if isinstance(source, DataFrame):
        return source
    if not source.rstrip("/").endswith(".parquet"):
        return read_folder(spark, source)
    files = repartition_if_small(spark.read.parquet(source), "file_name")
    return _select_landing_columns(
        files if "file_text" in files.columns else with_file_text(files)
    )


def read_folder(
    spark: SparkSession, folder: str, sender: str | None = None
) -> DataFrame:
    """Read a folder's top-level files into the landing schema."""
    return _select_landing_columns(with_file_text(read_bytes(spark, folder)), sender)


def read_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``modified_at`` and ``content`` for each top-level file.

    The folder is listed eagerly, but a file is only opened if its content is used. Non-UTF-8 bytes
    in ``file_name`` are escaped, e.g. ``\\xff``; ``raw_name`` is the name on disk.
    """
    location = Location(spark, folder)
    url, (manifest, total_cost) = location.url(), _write_manifest(spark, location)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-total_cost // TASK_BYTES)
    )
    partition_id = F.floor(
        F.col("work_before") / (total_cost // num_partitions + 1)
    ).cast("int")

    @F.arrow_udf("binary")
    def read_content(file_names: pa.Array) -> pa.Array:
        return pa.array(read_in_task(url, file_names.to_pylist()), pa.binary())

    return manifest.repartitionById(num_partitions, partition_id).select(
        "file_name",
        "raw_name",
        F.timestamp_millis("modified_millis").alias("modified_at"),
        read_content("raw_name").alias("content"),
    )


def with_file_text(files: DataFrame) -> DataFrame:
    """Add ``file_text``, replacing invalid UTF-8 with the SUB character so JSON parsing fails."""
    text = F.col("content").cast("string")
    substituted_text = F.translate(
        F.make_valid_utf8(text), "\N{REPLACEMENT CHARACTER}", "\N{SUBSTITUTE}"
    )
    return compute_once(
        files, file_text=F.when(F.is_valid_utf8(text), text).otherwise(substituted_text)
    )


def _select_landing_columns(files: DataFrame, sender: str | None = None) -> DataFrame:
    """Select the landing columns, adding defaults if ``sender`` or ``modified_at`` is missing."""
    defaults = {
        "sender": F.lit(sender).cast("string"),
        "modified_at": F.lit(None).cast("timestamp"),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in files.columns
    }
    return files.withColumns(missing_columns).select(
        "file_name", *defaults, "file_text"
    )


def _write_manifest(spark: SparkSession, folder: Location) -> tuple[DataFrame, int]:
    """Write a folder's listing in chunks. Return the manifest and the total read cost in bytes."""
    manifest_path = new_temp_path(spark, "manifest")
    total_cost = 0
    for files in batched(folder.files(), FILES_PER_CHUNK):
        *cost_offsets, total_cost = accumulate(
            (file.length + OPEN_COST_BYTES for file in files), initial=total_cost
        )
        rows = (
            (file.name.decode(errors="backslashreplace"), *file, offset)
            for file, offset in zip(files, cost_offsets)
        )
        constants(spark, rows, MANIFEST_COLUMNS).coalesce(1).write.parquet(
            manifest_path, mode="append"
        )
    if not total_cost:
        return constants(spark, [], MANIFEST_COLUMNS), total_cost
    return spark.read.schema(MANIFEST_COLUMNS).parquet(manifest_path), total_cost
