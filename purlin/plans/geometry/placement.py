"""Find the mounting plane under each obstruction.

Matching is scoped to a single document, so it runs within each row without a shuffle. Each plane's
bounding box is computed once and used to prefilter planes before the point-in-polygon test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.geometry import is_finite_point, polygon_contains
from purlin.functions.lists import length
from purlin.functions.sites import plane_fields, planes
from purlin.functions.values import finite
from purlin.operators.flatten import Documents, scan
from purlin.operators.frames import compute_once
from purlin.sources.datasets import archive
from purlin.tables import OBSTRUCTIONS

_VERTICES_PATH = "polygon.exteriorRing.edges.startPoint"


def match_obstructions_to_planes(documents: Documents) -> DataFrame:
    """For each obstruction, count the outlines containing its center and pick the highest plane."""
    sites = scan(
        documents,
        "source_file_name",
        *plane_fields("id", "centroid.z", f"{_VERTICES_PATH}.x", f"{_VERTICES_PATH}.y"),
        *(f"{OBSTRUCTIONS.field}.{name}" for name in ("id", "center.x", "center.y")),
    ).filter(length(OBSTRUCTIONS.field) > 0)
    sites = compute_once(
        sites, outlines=F.array_compact(F.transform(planes(), _build_outline))
    )
    matches = F.array_compact(F.transform(OBSTRUCTIONS.field, _locate_obstruction))
    return sites.select("source_file_name", F.inline(matches)).select(
        "source_file_name",
        "obstruction_index",
        "obstruction_id",
        length("beneath").cast("long").alias("plane_count"),
        F.array_max("beneath")["id"].alias("mounting_plane_id"),
    )


def _build_outline(plane: Column, place: Column) -> Column:
    """Return a plane's vertices, bounding box and ``rank``, or null if it has no valid polygon.

    The highest plane has the greatest rank.
    """
    vertices = plane["polygon"]["exteriorRing"]["edges"]["startPoint"]
    is_polygon = (length(vertices) >= 3) & F.forall(
        vertices, lambda point: is_finite_point(point, "xy")
    )
    bounding_box = (
        bound_fn(vertices[axis]).alias(f"{bound}_{axis}")
        for axis in "xy"
        for bound, bound_fn in (("low", F.array_min), ("high", F.array_max))
    )
    rank = F.struct(finite(plane["centroid"]["z"]), -place, plane["id"].alias("id"))
    return F.when(
        is_polygon,
        F.struct(vertices.alias("corners"), *bounding_box, rank.alias("rank")),
    )


def _locate_obstruction(obstruction: Column, index: Column) -> Column:
    """Return an obstruction with the ranks of the outlines ``beneath`` it, or null if it is null."""
    x, y = (obstruction["center"][axis] for axis in "xy")

    def contains_center(outline: Column) -> Column:
        in_x_range = x.between(outline["low_x"], outline["high_x"])
        in_y_range = y.between(outline["low_y"], outline["high_y"])
        return F.when(
            in_x_range & in_y_range, polygon_contains(outline["corners"], x, y)
        )

    placement = F.struct(
        index.alias("obstruction_index"),
        obstruction["id"].alias("obstruction_id"),
        F.filter("outlines", contains_center)["rank"].alias("beneath"),
    )
    return F.when(obstruction.isNotNull(), placement)


def obstruction_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archived obstruction to the mounting plane beneath it."""
    return match_obstructions_to_planes(archive(spark, data_dir))
