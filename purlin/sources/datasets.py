"""Readers for a data directory's standard tables, stored as ``<name>.parquet``. See the README."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purlin.sources.documents import StoredDocuments
from purlin.sources.landing import read_landing

LOADED_TABLES = ("loaded_roofs", "loaded_planes", "loaded_edges")


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table, with one row per file."""
    return read_landing(spark, table_path(data_dir, "roof_files"))


def archive(spark: SparkSession, data_dir: str) -> StoredDocuments:
    """Return the archive of typed site models from previous years."""
    return StoredDocuments(spark, table_path(data_dir, "site_models"))


def read_loaded_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the flattened roof, plane and edge tables from previous loads, keyed by name."""
    return {name: table(spark, data_dir, name) for name in LOADED_TABLES}
