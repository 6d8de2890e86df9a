"""Publish tables as CSV, and typed documents as a single Parquet table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.sites import obstruction_count, plane_count, plane_fields
from purlin.operators.frames import union_all
from purlin.operators.staging import is_document
from purlin.schema import TYPED_DOCUMENT_SCHEMA
from purlin.sources.csv_tables import write_tables
from purlin.sources.datasets import archive, read_landed_files, table_path
from purlin.sources.documents import StoredDocuments, stage_typed
from purlin.tables import OBSTRUCTION_TABLE, OBSTRUCTIONS, ROOF_TABLE, TABLES
from purlin.workspace import new_temp_path


def append_documents(
    sources: Mapping[str, DataFrame], output_dir: str
) -> StoredDocuments:
    """Union typed documents from several sources and write one table with the declared schema.

    Fields are matched by name at every nesting level, and fields not in the schema are dropped.
    """
    combined = union_all(
        documents.to(TYPED_DOCUMENT_SCHEMA).withColumn("origin", F.lit(origin))
        for origin, documents in sources.items()
    )
    return StoredDocuments.write(combined, output_dir)


def write_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's eight tables as CSV, and return the obstruction table as read back."""
    output_tables = write_tables(
        archive(spark, data_dir), TABLES, new_temp_path(spark, "csv")
    )
    return output_tables[OBSTRUCTION_TABLE.name]


def write_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's roof table as exactly one CSV file, and return that file's records."""
    output_dir = new_temp_path(spark, "csv")
    output_tables = write_tables(
        archive(spark, data_dir), [ROOF_TABLE], output_dir, single_file=True
    )
    return output_tables[ROOF_TABLE.name]


def append_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed and archived documents to one table, and list them with their origin."""
    sources = {
        "landing": stage_typed(read_landed_files(spark, data_dir)).filter(
            is_document()
        ),
        "archive": spark.read.schema(TYPED_DOCUMENT_SCHEMA).parquet(
            table_path(data_dir, "site_models")
        ),
    }
    stored_documents = append_documents(sources, new_temp_path(spark, "documents"))
    root_columns = [
        "origin",
        "source_file_name",
        "roof_id",
        "installation_id",
        "version",
        "date_created",
    ]
    documents = stored_documents.scan(
        [*root_columns, *plane_fields("id"), f"{OBSTRUCTIONS.field}.id"]
    )
    return documents.select(*root_columns, plane_count(), obstruction_count())
