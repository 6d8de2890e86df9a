"""Classify edge conditions (ridge, hip, valley, etc.) from roof geometry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.operators.frames import compute_once
from purlin.operators.keyed import lookup_join, with_group_aggregates
from purlin.operators.segments import (
    PLANE_KEY,
    POINT_COLUMNS,
    SEGMENT_KEY,
    with_endpoints,
)
from purlin.plans.learning.classifier import bucketize, is_held_out, train_and_predict
from purlin.sources.datasets import table
from purlin.workspace import checkpoint, new_temp_path

# Target classes. Here "none" is a valid label: a free edge, such as an eave.
CONDITIONS = ("break", "hip", "none", "parapet", "ridge", "valley", "wall")
FEATURES = (
    "is_level",
    "is_shared",
    "is_flat",
    "rise",
    "least_rise",
    "greatest_rise",
    "sides",
)


def build_edge_features(edges: DataFrame) -> DataFrame:
    """Return the features, ``label`` and ``held_out`` flag for each distinct edge with a plane id.

    Conditions differ in whether the roof rises or falls on either side of the edge: it falls on
    both sides of a ridge or hip, and rises on both sides of a valley. The features are angles and
    counts, so they are independent of a document's units.
    """
    # Take the min of the label index rather than the string, so Spark can use hash aggregation.
    position = F.array_position(F.lit(list(CONDITIONS)), F.lower("edge_condition"))
    label_index = F.nullif(position, F.lit(0))
    distinct_edges = (
        with_endpoints(edges.filter("mounting_plane_id IS NOT NULL"))
        .groupBy(*PLANE_KEY, "start", "end")
        .agg(F.min(label_index).cast("int").alias("condition"))
    )
    with_plane_stats = with_group_aggregates(
        checkpoint(distinct_edges),
        PLANE_KEY,
        F.struct(*(F.avg(f"start.{axis}").alias(axis) for axis in "xyz")).alias(
            "middle"
        ),
        (F.min("start.z") == F.max("start.z")).alias("is_flat"),
        F.least(F.count("*"), F.lit(5)).alias("sides"),
    )
    inward_slope = _inward_slope_degrees(F.col("start"), F.col("end"), F.col("middle"))
    with_slope = checkpoint(
        compute_once(with_plane_stats, degrees=inward_slope)
        .withColumn("rise", bucketize(F.col("degrees"), -1, 1, 1))
        .drop("middle", "degrees")
    )
    with_segment_stats = with_group_aggregates(
        with_slope.selectExpr(
            "*", "least(start, end) AS low", "greatest(start, end) AS high"
        ),
        SEGMENT_KEY,
        (F.min("mounting_plane_id") != F.max("mounting_plane_id")).alias("is_shared"),
        F.min("rise").alias("least_rise"),
        F.max("rise").alias("greatest_rise"),
    )
    held_out_by_file = edges.groupBy("source_file_name").agg(
        F.bool_or(is_held_out()).alias("held_out")
    )
    return (
        lookup_join(with_segment_stats, held_out_by_file, ["source_file_name"])
        .withColumns(
            {
                "label": F.elt(F.col("condition"), *map(F.lit, CONDITIONS)),
                "is_level": F.col("start.z") == F.col("end.z"),
            }
        )
        .selectExpr(*PLANE_KEY, *POINT_COLUMNS, "label", "held_out", *FEATURES)
    )


def _inward_slope_degrees(start: Column, end: Column, centroid: Column) -> Column:
    """Return a plane's inward slope from an edge, perpendicular to that edge in plan view."""
    dx, dy, dz = (end[axis] - start[axis] for axis in "xyz")
    cx, cy, cz = (centroid[axis] - start[axis] for axis in "xyz")
    edge_fraction = F.try_divide(cx * dx + cy * dy, dx * dx + dy * dy)
    inward_distance = F.try_divide(F.abs(cx * dy - cy * dx), F.hypot(dx, dy))
    return F.degrees(F.atan2(cz - edge_fraction * dz, inward_distance))


def train_and_predict_edge_conditions(edges: DataFrame, model_dir: str) -> DataFrame:
    """Train and save the model, and predict the condition of every distinct edge."""
    return train_and_predict(
        build_edge_features(edges),
        FEATURES,
        model_dir,
        depth=7,
        least_leaf_share=0.0005,
    )


def predict_edge_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the condition of every loaded edge, labelled or not."""
    edges = table(spark, data_dir, "loaded_edges")
    return train_and_predict_edge_conditions(edges, new_temp_path(spark, "edge-model"))
