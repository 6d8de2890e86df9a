"""Detail tables with row-level lineage to document positions. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.lists import count_non_null, total
from purlin.functions.values import finite, replace_null_token
from purlin.operators.flatten import Documents, identity_mapping, unnest
from purlin.operators.frames import compute_once
from purlin.operators.rings import extract_rings
from purlin.sources.datasets import archive
from purlin.tables import BUILDINGS, OBSTRUCTIONS, PENETRATIONS, PLANE_POSITION_KEY, xyz

BUILDING_AREA_TOLERANCE = 0.001


def buildings(
    documents: Documents, tolerance: float = BUILDING_AREA_TOLERANCE
) -> DataFrame:
    """Reconcile each building's stated total area with the sum of its plane areas.

    The documents must include ``isPrimaryBuilding`` and ``totalRoofArea``, as the archive does.
    """
    df = unnest(
        documents,
        BUILDINGS,
        {
            **identity_mapping("source_file_name", "building_index", "roof_id"),
            "is_primary": "building.isPrimaryBuilding",
            "stated_area": "building.totalRoofArea",
            "planes": "building.mountingPlanes",
        },
        only=["building.mountingPlanes.area"],
    )
    stated_area = finite("stated_area")
    summed_area = finite("plane_area")
    return (
        compute_once(
            df,
            plane_count=count_non_null("planes"),
            plane_area=total(F.transform("planes.area", finite)),
        )
        .withColumn(
            "area_matches",
            F.abs(summed_area - stated_area) <= tolerance * F.abs(stated_area),
        )
        .drop("planes")
    )


def build_edge_lineage(documents: Documents) -> DataFrame:
    """Return the non-null edges of all four ring kinds, with null tokens replaced by nulls."""
    fields = ["id", "edgeCondition", "sidingMaterial", "startPoint", "endPoint"]
    rings = extract_rings(documents, fields)
    point_columns = xyz("start_point", "edge.startPoint") | xyz(
        "end_point", "edge.endPoint"
    )
    return (
        rings.withColumn("winding_direction", replace_null_token("winding_direction"))
        .selectExpr("*", "posexplode(edges) AS (edge_index, edge)")
        .filter("edge IS NOT NULL")
        .select(
            "source_file_name",
            "ring_path",
            "edge_index",
            "ring_kind",
            "roof_id",
            "mounting_plane_id",
            "owner_id",
            F.col("edge.id").alias("edge_id"),
            replace_null_token("edge.edgeCondition").alias("edge_condition"),
            replace_null_token("edge.sidingMaterial").alias("siding_material"),
            "winding_direction",
            *(F.col(field).alias(name) for name, field in point_columns.items()),
        )
    )


def build_penetration_lineage(documents: Documents) -> DataFrame:
    """Resolve each penetration's obstruction id to the first match in the same document."""
    columns = {
        **identity_mapping(*PLANE_POSITION_KEY, "penetration_index", "roof_id"),
        "mounting_plane_id": "plane.id",
        "penetration_id": "penetration.id",
        "obstruction_id": "penetration.obstructionId",
    }
    df = unnest(
        documents,
        PENETRATIONS,
        {
            **columns,
            "obstructions": OBSTRUCTIONS.field,
            "ids": f"{OBSTRUCTIONS.field}.id",
        },
        only=[
            f"{OBSTRUCTIONS.field}.{name}"
            for name in ("id", "featureName", "shapeType")
        ],
    )
    obstruction_expr = "get(obstructions, int(array_position(ids, obstruction_id)) - 1)"
    return df.withColumn("cause", F.expr(obstruction_expr)).selectExpr(
        *columns,
        "cause IS NOT NULL AS resolved",
        "cause.featureName AS feature_name",
        "cause.shapeType AS shape_type",
    )


def building_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's buildings, a level the eight tables omit, with reconciled areas."""
    return buildings(archive(spark, data_dir))


def edges_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ring edge in the archive with its exact position in the source document."""
    return build_edge_lineage(archive(spark, data_dir))


def penetrations_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every penetration in the archive with its roof and the obstruction that causes it."""
    return build_penetration_lineage(archive(spark, data_dir))
