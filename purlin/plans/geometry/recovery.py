"""Reconstruct the area and orientation of missing planes from their flattened edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.geometry import heading_degrees, norm, tilt_degrees
from purlin.functions.units import to_square_metres
from purlin.operators.keyed import lookup_join
from purlin.operators.segments import PLANE_KEY, get_valid_plane_edges
from purlin.plans.reports.measures import LENGTH_UNIT_COLUMN, with_roof_columns
from purlin.sources.datasets import read_loaded_tables

# Below this pitch, coordinate rounding makes the azimuth unreliable.
MIN_PITCH_DEGREES = 0.1

_NORTH_VECTOR_COLUMNS = {axis: f"site_model_north_vector_{axis}" for axis in "xy"}


def measure_outlines(edges: DataFrame, roofs: DataFrame) -> DataFrame:
    """Compute each plane's distinct edge count and closure, plus area, pitch and azimuth if closed.

    The cross products of a closed outline's edges sum to twice its area times its normal,
    regardless of edge order (Newell's method). An outline is closed if every vertex has equal
    in-degree and out-degree. Both are sums, so no task needs all of a plane's edges. Interior
    rings are not among the edges, so the area includes holes.
    """
    cross_product = ", ".join(
        f"start.{b} * end.{c} - start.{c} * end.{b} AS {a}"
        for a, b, c in ("xyz", "yzx", "zxy")
    )
    outgoing_expr = (
        f"struct(start AS point, 1 AS leaves, 0 AS arrives, {cross_product})"
    )
    incoming_expr = (
        "struct(end AS point, 0 AS leaves, 1 AS arrives, 0d AS x, 0d AS y, 0d AS z)"
    )
    sum_exprs = {
        name: F.sum(name).alias(name) for name in ("leaves", "arrives", *"xyz")
    }
    outlines = (
        get_valid_plane_edges(edges)
        .select(*PLANE_KEY, "start", "end")
        .distinct()
        .selectExpr(*PLANE_KEY, f"inline(array({outgoing_expr}, {incoming_expr}))")
        .groupBy(*PLANE_KEY, "point")
        .agg(*sum_exprs.values())
        .groupBy(*PLANE_KEY)
        .agg(*sum_exprs.values(), F.expr("bool_and(leaves = arrives) AS is_closed"))
    )

    normal_scale = F.when(
        F.col("is_closed"), F.when(F.col("z") < 0, -0.5).otherwise(0.5)
    )
    outline_vectors = with_roof_columns(
        outlines, roofs, LENGTH_UNIT_COLUMN, *_NORTH_VECTOR_COLUMNS.values()
    ).withColumns(
        {
            "normal": F.struct(
                *((normal_scale * F.col(axis)).alias(axis) for axis in "xyz")
            ),
            "north": F.struct(
                *(
                    F.col(column).alias(axis)
                    for axis, column in _NORTH_VECTOR_COLUMNS.items()
                )
            ),
        }
    )
    normal = F.col("normal")
    pitch = tilt_degrees(normal)
    azimuth = F.pmod(
        heading_degrees(normal) - heading_degrees(F.col("north")), F.lit(360.0)
    )
    return outline_vectors.select(
        *PLANE_KEY,
        F.col("leaves").alias("edge_count"),
        "is_closed",
        to_square_metres(
            norm(*(normal[axis] for axis in "xyz")), LENGTH_UNIT_COLUMN
        ).alias("area_m2"),
        pitch.alias("pitch_degrees"),
        F.when(pitch >= MIN_PITCH_DEGREES, azimuth).alias("azimuth_degrees"),
    )


def recover_missing_planes(
    roofs: DataFrame, planes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Apply ``measure_outlines`` to edges that have no matching plane row."""
    orphan_edges = lookup_join(
        edges, planes.select(*PLANE_KEY).distinct(), PLANE_KEY, "left_anti"
    )
    return measure_outlines(orphan_edges, roofs)


def rebuild_lost_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the area, pitch and azimuth of planes dropped by partial loads."""
    return recover_missing_planes(*read_loaded_tables(spark, data_dir).values())
