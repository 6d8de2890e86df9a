"""Stage landed files, log the repairs applied, and coerce quoted numbers in all numeric fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.operators.coercion import coerce_numbers
from purlin.operators.flatten import identity_mapping, unnest
from purlin.operators.repair import (
    DEFAULT_REPAIR_RULES,
    MISSPELLED_PLANES_RULE,
    RepairRule,
)
from purlin.operators.staging import has_json_suffix, stage, stage_well_formed_files
from purlin.sources.datasets import read_landed_files
from purlin.sources.staging_area import StagingArea
from purlin.tables import PLANES, xyz
from purlin.workspace import new_temp_path

_PLANE_PATH_PATTERN = r"^siteModel\.buildings\[(\d+)]\.mountingPlanes\[(\d+)]"


def stage_into(
    files: DataFrame,
    staging_dir: str,
    rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES,
) -> StagingArea:
    """Stage the JSON files in ``files`` for any downstream reader, overwriting the staging area."""
    staged = stage(files.filter(has_json_suffix()), rules, unique_keys=True)
    return StagingArea(files.sparkSession, staging_dir).write(staged)


def list_repairs(
    files: DataFrame, rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES
) -> DataFrame:
    """Return one row per file and applied repair rule, with the number of JSON members changed."""
    return stage_well_formed_files(files, rules).select(
        "file_name", F.inline("repairs"), "staged_name"
    )


def stage_coerced(files: DataFrame, staging_dir: str) -> StagingArea:
    """Stage the files, coercing every quoted number in a numeric field to a number."""
    staged = stage(files.filter(has_json_suffix()), [MISSPELLED_PLANES_RULE])
    return StagingArea(files.sparkSession, staging_dir).write(coerce_numbers(staged))


def read_coerced_planes(staging_area: StagingArea) -> DataFrame:
    """Return each non-null plane staged by ``stage_coerced``, with its count of coerced strings."""
    join_keys = ["file_name", "building_index", "plane_index"]
    planes = unnest(
        staging_area.documents(),
        PLANES,
        {
            **identity_mapping(*join_keys, "roof_id", "installation_id"),
            "mounting_plane_id": "plane.id",
            "area": "plane.area",
            "azimuth_angle": "plane.azimuthAngle",
            "pitch_angle": "plane.pitchAngle",
            **xyz("centroid", "plane.centroid"),
        },
    )
    coerced_counts = (
        staging_area.outcomes()
        .select("file_name", F.explode("coerced_at").alias("at"))
        .groupBy(
            "file_name",
            F.regexp_extract("at", _PLANE_PATH_PATTERN, 1)
            .try_cast("int")
            .alias("building_index"),
            F.regexp_extract("at", _PLANE_PATH_PATTERN, 2)
            .try_cast("int")
            .alias("plane_index"),
        )
        .agg(F.count("*").alias("coerced_count"))
    )
    return planes.join(coerced_counts, join_keys, "left").fillna({"coerced_count": 0})


def stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, repair and stage every landed JSON file, and return each file's status."""
    staging_area = stage_into(
        read_landed_files(spark, data_dir), new_temp_path(spark, "staging")
    )
    return staging_area.outcomes().select(
        "file_name", "status", "staged_name", "staged_text"
    )


def repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of repairs per landed file and repair rule."""
    return list_repairs(read_landed_files(spark, data_dir))


def coerce_quoted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed files with all quoted numbers coerced, and return the resulting planes."""
    staging_area = stage_coerced(
        read_landed_files(spark, data_dir), new_temp_path(spark, "staging")
    )
    return read_coerced_planes(staging_area)
