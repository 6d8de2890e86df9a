"""Infer the expected schema from a well-populated exemplar file, and rank candidate exemplars."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purlin.functions.nested import leaf_counts, leaves, type_name, typed_paths
from purlin.functions.values import byte_count
from purlin.operators.frames import constants
from purlin.operators.inference import infer_schema
from purlin.operators.staging import repair_well_formed_files, parse_documents
from purlin.schema import DOCUMENT_SCHEMA
from purlin.sources.datasets import read_landed_files, table
from purlin.sources.files import Location
from purlin.workspace import new_temp_path

# A manually verified file that populates every level of a site model.
EXEMPLAR = "roof_8.json"


def infer_exemplar_schema(files: DataFrame, exemplar: str = EXEMPLAR) -> StructType:
    """Infer the repaired exemplar's schema, which is empty if the file is missing or malformed."""
    exemplar_df = repair_well_formed_files(files.filter(F.col("file_name") == exemplar))
    return infer_schema(exemplar_df) or StructType()


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Save a schema as a JSON file so that later reads can enforce it."""
    Location(spark, path).write_text(schema.json())


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Load a schema written by ``save_schema``."""
    return StructType.fromJson(json.loads(Location(spark, path).read_text()))


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """List each path and its data type, excluding structs and arrays with no scalar leaves."""
    path_types = {
        path: type_name(data_type)
        for path, data_type in typed_paths(schema)
        if leaves(data_type, path)
    }
    return constants(spark, path_types.items(), "path string, data_type string")


def read_with_schema(files: DataFrame, schema: StructType) -> DataFrame:
    """Return ``file_name`` and the parsed ``document`` for every well-formed JSON file."""
    return parse_documents(files, schema).select("file_name", "document")


def count_captured_values(files: DataFrame, schema: StructType) -> DataFrame:
    """For each scalar path in the schema, count non-null values and the files containing them."""
    leaf_paths = [
        (index, path, type_name(data_type))
        for index, (path, data_type) in enumerate(leaves(schema))
    ]
    fields = constants(
        files.sparkSession, leaf_paths, "leaf int, path string, data_type string"
    )
    if not leaf_paths:
        return fields.selectExpr(
            "path", "data_type", "0L AS value_count", "0L AS file_count"
        )
    counts = (
        read_with_schema(files, schema)
        .select(F.posexplode(leaf_counts("document", schema)).alias("leaf", "found"))
        .filter("found > 0")
        .groupBy("leaf")
        .agg(F.sum("found").alias("value_count"), F.count("*").alias("file_count"))
    )
    return fields.join(counts, "leaf", "left").drop("leaf").fillna(0)


def rank_exemplars(files: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the files that populate the most declared scalar paths, smallest first on ties."""
    files_with_size = files.withColumn("byte_count", byte_count("file_text"))
    populated_count = F.size(
        F.array_remove(leaf_counts("document", DOCUMENT_SCHEMA), 0)
    )
    scored = parse_documents(files_with_size).select(
        "file_name", populated_count.alias("filled_paths"), "byte_count"
    )
    sort_keys = [F.desc("filled_paths"), "byte_count", "file_name"]
    top_files = scored.orderBy(*sort_keys).limit(top_n)
    return top_files.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
    )


def exemplar_schema(
    spark: SparkSession, data_dir: str, exemplar: str = EXEMPLAR
) -> DataFrame:
    """Infer the document schema from one landed file, save it, and list its paths."""
    schema = infer_exemplar_schema(table(spark, data_dir, "roof_files"), exemplar)
    if schema:
        save_schema(spark, schema, f"{new_temp_path(spark, 'schema')}/schema.json")
    return describe_schema(spark, schema)


def scan_with_exemplar_schema(
    spark: SparkSession, data_dir: str, exemplar: str = EXEMPLAR
) -> DataFrame:
    """Read all landed files with the exemplar's schema and count non-null values per field."""
    schema = infer_exemplar_schema(table(spark, data_dir, "roof_files"), exemplar)
    return count_captured_values(read_landed_files(spark, data_dir), schema)


def choose_exemplar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten landed files with the best coverage of the site model schema."""
    return rank_exemplars(read_landed_files(spark, data_dir))
