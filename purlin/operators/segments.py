"""Geometry helpers for flattened edges: endpoints and the segments shared between planes."""

from __future__ import annotations

from pyspark.sql import DataFrame

PLANE_KEY = ("source_file_name", "mounting_plane_id")
SEGMENT_KEY = ("source_file_name", "low", "high")

_ENDPOINTS = ("start", "end")
POINT_COLUMNS = tuple(
    f"{end}.{axis} AS {end}_point_{axis}" for end in _ENDPOINTS for axis in "xyz"
)


def with_endpoints(edges: DataFrame) -> DataFrame:
    """Filter to edges whose six coordinates are finite, and add four point columns.

    ``start`` and ``end`` follow the edge direction. ``low`` and ``high`` are the same points in sorted
    order, which identify the segment regardless of direction. Adding zero normalizes -0.0 to 0.0.
    """
    coordinate_columns = [f"{end}_point_{axis}" for end in _ENDPOINTS for axis in "xyz"]
    is_finite = " AND ".join(
        f"abs({column}) < double('inf')" for column in coordinate_columns
    )
    point_exprs = (
        f"struct({', '.join(f'{end}_point_{axis} + 0d AS {axis}' for axis in 'xyz')}) AS {end}"
        for end in _ENDPOINTS
    )
    return (
        edges.filter(is_finite)
        .selectExpr("*", *point_exprs)
        .selectExpr("*", "least(start, end) AS low", "greatest(start, end) AS high")
    )


def get_valid_plane_edges(edges: DataFrame) -> DataFrame:
    """Return the rows of ``with_endpoints`` that have a non-zero length and a non-null plane id."""
    return with_endpoints(edges).filter(
        "start <> end AND mounting_plane_id IS NOT NULL"
    )
