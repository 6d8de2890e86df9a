"""Roof planning metrics, normalized from mixed source units to metres and degrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions import sites
from purlin.functions.geometry import distance
from purlin.functions.lists import count_non_null, total
from purlin.functions.units import (
    to_degrees,
    to_metres,
    to_square_metres,
    square_metres_per,
)
from purlin.functions.values import parse_utc_timestamp, replace_null_token
from purlin.operators.current import current_models
from purlin.operators.flatten import Documents, identity_mapping, scan, unnest
from purlin.operators.frames import compute_once
from purlin.operators.keyed import lookup_join
from purlin.operators.segments import SEGMENT_KEY, with_endpoints
from purlin.sources.datasets import archive, table
from purlin.tables import BUILDINGS, OBSTRUCTIONS, PLANES

SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
ANGLE_UNIT = "site_model_unit_angle"
AREA_UNIT = "site_model_unit_area"
LENGTH_UNIT_COLUMN = "site_model_unit_length"


def with_roof_columns(df: DataFrame, roofs: DataFrame, *columns: str) -> DataFrame:
    """Join roof columns onto child rows by source file. Roof rows may be duplicated or missing."""
    return lookup_join(
        df, roofs.select("source_file_name", *columns).distinct(), ["source_file_name"]
    )


def convert_planes_to_metric(planes: DataFrame, roofs: DataFrame) -> DataFrame:
    """Deduplicate planes, convert them to metric units and degrees, and add ``created_at``."""
    joined_df = with_roof_columns(
        planes.distinct(),
        roofs,
        ANGLE_UNIT,
        AREA_UNIT,
        LENGTH_UNIT_COLUMN,
        "date_created",
    )
    return joined_df.select(
        "source_file_name",
        "roof_id",
        "mounting_plane_id",
        to_square_metres("area", AREA_UNIT).alias("area_m2"),
        to_degrees("pitch_angle", ANGLE_UNIT).alias("pitch_degrees"),
        to_degrees("azimuth_angle", ANGLE_UNIT).alias("azimuth_degrees"),
        *(
            to_metres(f"centroid_{axis}", LENGTH_UNIT_COLUMN).alias(
                f"centroid_{axis}_m"
            )
            for axis in "xyz"
        ),
        parse_utc_timestamp().alias("created_at"),
    )


def summarize_roofs(documents: Documents) -> DataFrame:
    """Compute counts, area, area-weighted pitch and the largest plane's material per document."""
    df = scan(
        documents,
        "source_file_name",
        "roof_id",
        "site_model.units",
        f"{OBSTRUCTIONS.field}.id",
        *sites.plane_fields(
            "area", "pitchAngle", "roofMaterialType", "penetrations.id"
        ),
    )
    planes = F.col("planes")
    sized_planes = F.col("sized")
    df = compute_once(
        compute_once(df, planes=sites.planes()), sized=sites.sized(planes)
    )
    largest_index = (
        F.array_position(sized_planes["area"], F.array_max(sized_planes["area"])).cast(
            "int"
        )
        - 1
    )
    penetrations = F.flatten(F.array_compact(planes["penetrations"]))
    return df.select(
        "source_file_name",
        "roof_id",
        count_non_null(BUILDINGS.field).alias("building_count"),
        count_non_null(planes).alias("plane_count"),
        count_non_null(penetrations).alias("penetration_count"),
        sites.obstruction_count(),
        (
            total(sized_planes["area"]) * square_metres_per("site_model.units.area")
        ).alias("area_m2"),
        to_degrees(sites.mean_pitch(sized_planes), "site_model.units.angle").alias(
            "mean_pitch_degrees"
        ),
        F.get(sized_planes, largest_index)["roofMaterialType"].alias("main_material"),
    )


def sum_edge_lengths(edges: DataFrame, roofs: DataFrame) -> DataFrame:
    """Count distinct segments and sum their length in metres per document and edge condition."""
    totals = (
        with_endpoints(edges)
        .filter("start <> end")
        .select(
            *SEGMENT_KEY, replace_null_token("edge_condition").alias("edge_condition")
        )
        .distinct()
        .groupBy("source_file_name", "edge_condition")
        .agg(
            F.count("*").alias("segment_count"),
            F.sum(distance(F.col("low"), F.col("high"))).alias("length"),
        )
    )
    return with_roof_columns(totals, roofs, LENGTH_UNIT_COLUMN).select(
        "source_file_name",
        "edge_condition",
        "segment_count",
        to_metres("length", LENGTH_UNIT_COLUMN).alias("length_m"),
    )


def sum_current_area_by_sector(documents: Documents) -> DataFrame:
    """Aggregate the planes of each roof's current model by material and compass sector."""
    planes = unnest(
        documents,
        PLANES,
        {
            **identity_mapping("source_file_name"),
            "units": "site_model.units",
            "area": "plane.area",
            "azimuth": "plane.azimuthAngle",
            "material": "plane.roofMaterialType",
        },
    )
    normalized_df = compute_once(
        planes.filter("area > 0"),
        area_m2=to_square_metres("area", "units.area"),
        heading=F.pmod(to_degrees("azimuth", "units.angle"), F.lit(360.0)),
    ).dropna(subset=["area_m2", "heading"])
    return (
        normalized_df.select(
            "source_file_name",
            replace_null_token("material").alias("material"),
            _compass_sector(F.col("heading")).alias("sector"),
            "area_m2",
        )
        .join(current_models(documents), "source_file_name", "left_semi")
        .groupBy("material", "sector")
        .agg(
            F.count("*").alias("plane_count"),
            F.count_distinct("source_file_name").alias("roof_count"),
            F.sum("area_m2").alias("area_m2"),
        )
    )


def _compass_sector(heading: Column) -> Column:
    """Map a heading to its sector by comparison, as division could round across a boundary."""
    sector_width = 360 / len(SECTORS)
    sector_cases = (
        F.when(heading < (i + 0.5) * sector_width, name)
        for i, name in enumerate(SECTORS)
    )
    return F.coalesce(*sector_cases, F.lit(SECTORS[0]))


def metric_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded planes in square metres, metres and degrees."""
    planes, roofs = (
        table(spark, data_dir, name) for name in ("loaded_planes", "loaded_roofs")
    )
    return convert_planes_to_metric(planes, roofs)


def roof_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of planning metrics per archived site model."""
    return summarize_roofs(archive(spark, data_dir))


def edge_length_takeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length in metres of ridge, hip, valley and other edges per loaded model."""
    edges, roofs = (
        table(spark, data_dir, name) for name in ("loaded_edges", "loaded_roofs")
    )
    return sum_edge_lengths(edges, roofs)


def area_by_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roof area of the archive's current models by material and compass sector."""
    return sum_current_area_by_sector(archive(spark, data_dir))
