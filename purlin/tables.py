"""The nesting levels of a site model and the eight relational tables flattened from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from purlin.operators.flatten import Documents, Level, TableSpec

BUILDINGS = Level("building", "site_model.buildings")
PLANES = Level("plane", "mountingPlanes", BUILDINGS)
EXTERIOR_EDGES = Level("edge", "polygon.exteriorRing.edges", PLANES)
INTERIOR_RINGS = Level("ring", "polygon.interiorRings", PLANES)
INTERIOR_EDGES = Level("edge", "edges", INTERIOR_RINGS)
PENETRATIONS = Level("penetration", "penetrations", PLANES)
PENETRATION_EDGES = Level("edge", "ring.edges", PENETRATIONS)
OBSTRUCTIONS = Level("obstruction", "site_model.obstructions")
OBSTRUCTION_EDGES = Level("edge", "ring.edges", OBSTRUCTIONS)

# Composite key for a plane across all documents. Plane ids are not unique and may be null.
PLANE_POSITION_KEY = ("source_file_name", BUILDINGS.index, PLANES.index)


def xyz(prefix: str, vector_path: str) -> dict[str, str]:
    """Map a vector's x, y and z column names to their source field paths."""
    return {f"{prefix}_{axis}": f"{vector_path}.{axis}" for axis in "xyz"}


# Downstream consumers depend on the table names, column names and column order.
_EDGE_COLUMNS = {
    "angle_between_bearing_vector_and_right_vector": "edge.angleBetweenBearingVectorAndRightVector",
    "angle_between_bearing_vector_and_up_vector": "edge.angleBetweenBearingVectorAndUpVector",
    "bearing_vector": "edge.bearingVector",
    "edge_condition": "edge.edgeCondition",
    **xyz("end_point", "edge.endPoint"),
    "siding_material": "edge.sidingMaterial",
    **xyz("start_point", "edge.startPoint"),
}

ROOF_TABLE = TableSpec(
    "1_roof",
    None,
    {
        "roof_id": "roof_id",
        "externalSiteModelSourceId": "external_site_model_source_id",
        "installationId": "installation_id",
        "version": "version",
        "dateCreated": "date_created",
        **xyz("site_model_heading_vector", "site_model.headingVector"),
        **xyz("site_model_north_vector", "site_model.northVector"),
        "site_model_unit_angle": "site_model.units.angle",
        "site_model_unit_area": "site_model.units.area",
        "site_model_unit_length": "site_model.units.length",
    },
    key=("roof_id",),
    merges_equal_rows=False,
)
PLANE_TABLE = TableSpec(
    "2_building_mounting_plane",
    PLANES,
    {
        "mounting_plane_id": "plane.id",
        "roof_id": "roof_id",
        "area": "plane.area",
        "azimuth_angle": "plane.azimuthAngle",
        **xyz("azimuth_vector", "plane.azimuthVector"),
        **xyz("centroid", "plane.centroid"),
        **xyz("coordinate_system_xaxis", "plane.coordinateSystem.xAxis"),
        **xyz("coordinate_system_yaxis", "plane.coordinateSystem.yAxis"),
        **xyz("coordinate_system_zaxis", "plane.coordinateSystem.zAxis"),
        "pitch_angle": "plane.pitchAngle",
        "roof_material_type": "plane.roofMaterialType",
    },
    key=("mounting_plane_id", "roof_id"),
)
PENETRATION_TABLE = TableSpec(
    "3_building_mounting_plane_penetration",
    PENETRATIONS,
    {
        "penetration_id": "penetration.id",
        "mounting_plane_id": "plane.id",
        "obstruction_id": "penetration.obstructionId",
        "penetration_ring_winding_direction": "penetration.ring.windingDirection",
    },
    key=("penetration_id", "mounting_plane_id"),
)
PENETRATION_EDGE_TABLE = TableSpec(
    "4_building_mounting_plane_penetration_ring_edge",
    PENETRATION_EDGES,
    {"ring_edge_id": "edge.id", "penetration_id": "penetration.id", **_EDGE_COLUMNS},
    cleans_null_tokens=True,
)
EXTERIOR_EDGE_TABLE = TableSpec(
    "5_building_mounting_plane_polygon_exterior_ring",
    EXTERIOR_EDGES,
    {
        "polygon_exterior_ring_edge_id": "edge.id",
        "mounting_plane_id": "plane.id",
        **_EDGE_COLUMNS,
        "polygon_exterior_ring_winding_direction": "plane.polygon.exteriorRing.windingDirection",
    },
    cleans_null_tokens=True,
)
INTERIOR_EDGE_TABLE = TableSpec(
    "6_building_mounting_plane_polygon_interior_ring_edge",
    INTERIOR_EDGES,
    {
        "polygon_interior_ring_edge_id": "edge.id",
        "mounting_plane_id": "plane.id",
        **_EDGE_COLUMNS,
    },
    key=("polygon_interior_ring_edge_id",),
    cleans_null_tokens=True,
)
OBSTRUCTION_TABLE = TableSpec(
    "7_site_model_obstruction",
    OBSTRUCTIONS,
    {
        "site_model_obstruction_id": "obstruction.id",
        "roof_id": "roof_id",
        **xyz("center", "obstruction.center"),
        "feature_name": "obstruction.featureName",
        "radius": "obstruction.radius",
        "shape_type": "obstruction.shapeType",
    },
    key=("site_model_obstruction_id", "roof_id"),
)
# Unlike the other edge tables, this one passes null tokens through to consumers unchanged.
OBSTRUCTION_EDGE_TABLE = TableSpec(
    "8_site_model_obstruction_ring_edge",
    OBSTRUCTION_EDGES,
    {
        "obstruction_ring_edge_id": "edge.id",
        "site_model_obstruction_id": "obstruction.id",
        **_EDGE_COLUMNS,
        "obstruction_ring_winding_direction": "obstruction.ring.windingDirection",
    },
)

TABLES = (
    ROOF_TABLE,
    PLANE_TABLE,
    PENETRATION_TABLE,
    PENETRATION_EDGE_TABLE,
    EXTERIOR_EDGE_TABLE,
    INTERIOR_EDGE_TABLE,
    OBSTRUCTION_TABLE,
    OBSTRUCTION_EDGE_TABLE,
)


@dataclass(frozen=True)
class ForeignKey:
    """A child table column that references the parent table column of the same name."""

    child: TableSpec
    column: str
    parent: TableSpec


FOREIGN_KEYS = (
    ForeignKey(PLANE_TABLE, "roof_id", ROOF_TABLE),
    ForeignKey(PENETRATION_TABLE, "mounting_plane_id", PLANE_TABLE),
    ForeignKey(PENETRATION_EDGE_TABLE, "penetration_id", PENETRATION_TABLE),
    ForeignKey(EXTERIOR_EDGE_TABLE, "mounting_plane_id", PLANE_TABLE),
    ForeignKey(INTERIOR_EDGE_TABLE, "mounting_plane_id", PLANE_TABLE),
    ForeignKey(OBSTRUCTION_TABLE, "roof_id", ROOF_TABLE),
    ForeignKey(OBSTRUCTION_EDGE_TABLE, "site_model_obstruction_id", OBSTRUCTION_TABLE),
)


def _with_lineage(table: TableSpec) -> TableSpec:
    index_cols = [level.index for level in table.level.chain] if table.level else []
    if table is INTERIOR_EDGE_TABLE:
        table = table.adding(
            polygon_interior_ring_winding_direction="ring.windingDirection"
        )
    return replace(
        table.adding("roof_id", "source_file_name", *index_cols),
        merges_equal_rows=False,
    )


# Nested ids restart in each document, so the base child tables cannot be joined back to their
# roofs. These variants add the roof id, source file name and array indexes to every row. That
# makes deduplication unnecessary, so they are built without a shuffle.
TABLES_WITH_LINEAGE = tuple(map(_with_lineage, TABLES))


def build_tables(
    documents: Documents, tables: Sequence[TableSpec] = TABLES
) -> dict[str, DataFrame]:
    """Build the output tables, keyed by name. They are lazy: nothing runs until an action."""
    return {table.name: table.build(documents) for table in tables}
