"""Detect schema drift that causes silent data loss: unknown keys, missing keys and wrong types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purlin.functions.nested import typed_paths
from purlin.operators.departures import (
    UNDECLARED,
    detect_key_drift,
    find_type_mismatches,
)
from purlin.operators.frames import constants
from purlin.operators.keyed import lookup_join
from purlin.operators.staging import repair_well_formed_files, with_repairs
from purlin.schema import DOCUMENT_SCHEMA
from purlin.sources.datasets import read_landed_files

MAX_TYPO_DISTANCE = 2


def detect_drift_by_sender(
    files: DataFrame, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Return undeclared and missing keys per sender, with file counts and first/last seen times."""
    return (
        detect_key_drift(repair_well_formed_files(files), schema)
        .groupBy("sender", "path", "drift")
        .agg(
            F.count("*").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )


def find_likely_typos(
    files: DataFrame,
    schema: StructType = DOCUMENT_SCHEMA,
    max_distance: int = MAX_TYPO_DISTANCE,
) -> DataFrame:
    """Find undeclared keys within ``max_distance`` edits of a declared key in the same object.

    Case-insensitive Levenshtein distances are computed once per distinct path, after aggregation.
    """
    path_types = [(None, schema), *typed_paths(schema)]
    declared_keys = constants(
        files.sparkSession,
        [
            (path, data_type.names)
            for path, data_type in path_types
            if isinstance(data_type, StructType)
        ],
        "parent string, declared array<string>",
    )
    undeclared_keys = (
        detect_key_drift(
            repair_well_formed_files(files, rules=()),
            schema,
            ["path", "parent", "key", "drift"],
        )
        .filter(F.col("drift") == UNDECLARED)
        .groupBy("path", "parent", "key")
        .agg(F.count("*").alias("file_count"))
    )
    candidates = F.transform(
        "declared",
        lambda name: F.struct(
            F.levenshtein(F.lower("key"), F.lower(name)).alias("distance"),
            name.alias("suggestion"),
        ),
    )
    return (
        lookup_join(undeclared_keys, declared_keys, ["parent"])
        .withColumn("nearest", F.array_min(candidates))
        .select("path", "nearest.suggestion", "nearest.distance", "file_count")
        .filter(F.col("distance") <= max_distance)
    )


def type_faults(files: DataFrame, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Count the type mismatches that remain after repairs, per file and path."""
    mismatches = find_type_mismatches(with_repairs(files), schema)
    return mismatches.select("file_name", "path", "found_type", "value_count")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys each sender adds or omits relative to the declared schema."""
    return detect_drift_by_sender(read_landed_files(spark, data_dir))


def suggest_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new repair rules for undeclared keys that resemble declared ones."""
    return find_likely_typos(read_landed_files(spark, data_dir))


def type_fault_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in landed files that load as null because of a type mismatch."""
    return type_faults(read_landed_files(spark, data_dir))
