"""Validate a site model's stated values against values recomputed from its geometry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions import geometry
from purlin.functions.lists import length
from purlin.functions.units import to_degrees, square_metres_per
from purlin.functions.values import finite
from purlin.operators.flatten import Documents, identity_mapping, unnest
from purlin.operators.frames import compute_once
from purlin.operators.rings import extract_rings
from purlin.sources.datasets import archive
from purlin.tables import PLANE_POSITION_KEY, PLANES

CLOCKWISE = "Clockwise"
COUNTER_CLOCKWISE = "CounterClockwise"
MIN_WINDING_AREA = 1e-6
AREA_TOLERANCE = 0.01
ANGLE_TOLERANCE_DEGREES = 1.0

_ENDPOINT_FIELDS = ("startPoint", "endPoint")


def check_rings(documents: Documents) -> DataFrame:
    """Check each ring's closure and compare its winding, viewed from above, to the stated one."""
    edges, area = F.col("edges"), F.col("area")
    winding = F.when(area > MIN_WINDING_AREA, COUNTER_CLOCKWISE).when(
        area < -MIN_WINDING_AREA, CLOCKWISE
    )
    stated_winding = F.lower("winding_direction")
    has_stated_winding = stated_winding.isin(
        CLOCKWISE.lower(), COUNTER_CLOCKWISE.lower()
    )
    rings = compute_once(
        extract_rings(documents, _ENDPOINT_FIELDS), status=geometry.ring_status(edges)
    )
    return rings.withColumn(
        "area", F.when(F.col("status") == geometry.CLOSED, geometry.signed_area(edges))
    ).select(
        "source_file_name",
        "ring_path",
        length(edges).alias("edge_count"),
        "status",
        winding.alias("winding"),
        F.when(has_stated_winding, stated_winding == F.lower(winding)).alias(
            "winding_agrees"
        ),
    )


def check_areas(documents: Documents, tolerance: float = AREA_TOLERANCE) -> DataFrame:
    """Compare each plane's stated area to its polygon area excluding holes, in the stated unit."""
    planes = unnest(
        documents,
        PLANES,
        {
            **identity_mapping(*PLANE_POSITION_KEY),
            "mounting_plane_id": "plane.id",
            "stated_area": "plane.area",
            "length_unit": "site_model.units.length",
            "area_unit": "site_model.units.area",
            "polygon": "plane.polygon",
        },
        only=[
            f"plane.polygon.{ring_field}.edges.{endpoint}"
            for ring_field in ("exteriorRing", "interiorRings")
            for endpoint in _ENDPOINT_FIELDS
        ],
    )
    net_area = F.aggregate(
        F.coalesce(F.array_compact("polygon.interiorRings"), F.array()),
        geometry.ring_area(F.col("polygon.exteriorRing.edges")),
        lambda area, hole: area - geometry.ring_area(hole["edges"]),
    )
    converted_area = (
        net_area * square_metres_per("length_unit") / square_metres_per("area_unit")
    )
    stated_area = finite("stated_area")
    computed_area = finite("computed_area")
    return compute_once(planes, computed_area=converted_area).select(
        *PLANE_POSITION_KEY,
        "mounting_plane_id",
        "stated_area",
        "computed_area",
        (F.abs(stated_area - computed_area) <= tolerance * F.abs(computed_area)).alias(
            "area_ok"
        ),
    )


def check_orientations(
    documents: Documents, tolerance_degrees: float = ANGLE_TOLERANCE_DEGREES
) -> DataFrame:
    """Return stated pitches and azimuths that deviate from their vectors beyond the tolerance."""
    planes = unnest(
        documents,
        PLANES,
        {
            **identity_mapping(*PLANE_POSITION_KEY),
            "unit": "site_model.units.angle",
            "north": "site_model.northVector",
            "normal": "plane.coordinateSystem.zAxis",
            "facing": "plane.azimuthVector",
            "pitch": "plane.pitchAngle",
            "azimuth": "plane.azimuthAngle",
        },
    )
    plane_heading, north_heading = (
        geometry.heading_degrees(F.col(vector)) for vector in ("facing", "north")
    )
    angles = compute_once(
        planes,
        stated_pitch=to_degrees("pitch", "unit"),
        stated_azimuth=to_degrees("azimuth", "unit"),
        tilt=geometry.tilt_degrees(F.col("normal")),
        bearing=plane_heading - north_heading,
    )

    def build_finding(
        measure: str, stated_degrees: Column, deviation: Column
    ) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            stated_degrees.alias("stated_degrees"),
            finite(deviation).alias("deviation"),
        )

    pitch = F.col("stated_pitch")
    azimuth = F.col("stated_azimuth")
    findings = F.array(
        build_finding("pitch", pitch, F.abs(pitch - F.col("tilt"))),
        build_finding(
            "azimuth", azimuth, geometry.angular_difference(azimuth, F.col("bearing"))
        ),
    )
    return angles.select(*PLANE_POSITION_KEY, F.inline(findings)).filter(
        F.col("deviation") > tolerance_degrees
    )


def ring_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every ring in the archive and compute its winding direction."""
    return check_rings(archive(spark, data_dir))


def plane_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the area of every archived plane and flag stated areas that are over 1% off."""
    return check_areas(archive(spark, data_dir))


def plane_orientation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived planes whose pitch or azimuth deviates from their vectors by over one degree."""
    return check_orientations(archive(spark, data_dir))
