"""Derive plane adjacency, connected roof sections and ring order from flattened edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.geometry import distance
from purlin.operators.components import connected_components
from purlin.operators.cycles import cycle_positions
from purlin.operators.keyed import lookup_join, with_group_aggregates
from purlin.operators.segments import (
    PLANE_KEY,
    POINT_COLUMNS,
    SEGMENT_KEY,
    get_valid_plane_edges,
)
from purlin.sources.datasets import table
from purlin.workspace import checkpoint

PLANES_PER_TILE = 256


def find_adjacent_planes(
    edges: DataFrame, planes_per_tile: int = PLANES_PER_TILE
) -> DataFrame:
    """Return each pair of planes in a document that share whole segments, with the segment count.

    Nearly every shared segment has exactly two planes, so its min and max plane ids give the pair.
    """
    segment_planes = (
        get_valid_plane_edges(edges)
        .selectExpr(*SEGMENT_KEY, "mounting_plane_id AS plane")
        .distinct()
    )
    shared_segments = checkpoint(
        segment_planes.groupBy(*SEGMENT_KEY)
        .agg(
            F.min("plane").alias("plane_a"),
            F.max("plane").alias("plane_b"),
            F.count("*").alias("planes"),
        )
        .filter("planes > 1")
    )
    pairs = shared_segments.filter("planes = 2").drop("planes")
    high_degree = shared_segments.filter("planes > 2")
    if not high_degree.isEmpty():
        tile_counts = high_degree.select(
            *SEGMENT_KEY, F.ceil(F.col("planes") / planes_per_tile).alias("tiles")
        )
        pairs = pairs.unionByName(
            _pair_planes_by_tile(
                lookup_join(segment_planes, tile_counts, SEGMENT_KEY, "inner")
            )
        )
    return pairs.groupBy("source_file_name", "plane_a", "plane_b").agg(
        F.count("*").alias("shared_segments"),
        F.sum(distance(F.col("low"), F.col("high"))).alias("shared_length"),
    )


def _pair_planes_by_tile(segment_planes: DataFrame) -> DataFrame:
    """Generate all plane pairs for segments shared by three or more planes.

    To avoid skew, planes are hashed into tiles and repartitioned by tile pair, so no single task
    has to generate every pair for a segment.
    """
    tiles = segment_planes.groupBy(
        *SEGMENT_KEY, F.pmod(F.xxhash64("plane"), F.col("tiles"))
    ).agg(F.collect_list("plane"))
    left, right = (
        tiles.toDF(*SEGMENT_KEY, f"tile_{side}", f"planes_{side}") for side in "ab"
    )
    num_partitions = segment_planes.sparkSession.sparkContext.defaultParallelism
    return (
        left.join(right, list(SEGMENT_KEY))
        .repartition(num_partitions, *SEGMENT_KEY, "tile_a", "tile_b")
        .selectExpr(*SEGMENT_KEY, "explode(planes_a) AS plane_a", "planes_b")
        .selectExpr(*SEGMENT_KEY, "plane_a", "explode(planes_b) AS plane_b")
        .filter("plane_a < plane_b")
    )


def find_roof_sections(edges: DataFrame) -> DataFrame:
    """Return each plane with the minimum plane id and the size of its connected component.

    Each plane is linked only to the minimum plane id on each of its segments, which yields the
    same components as linking all pairs.
    """
    segment_planes = get_valid_plane_edges(edges).selectExpr(
        *SEGMENT_KEY, "mounting_plane_id AS b"
    )
    links = with_group_aggregates(segment_planes, SEGMENT_KEY, F.min("b").alias("a"))
    components = connected_components(
        links.drop("low", "high").distinct(), ["source_file_name"]
    )
    sections = with_group_aggregates(
        components,
        ["source_file_name", "component"],
        F.min("node").alias("section_id"),
        F.count("*").alias("section_size"),
    )
    return sections.withColumnRenamed("node", "mounting_plane_id").drop("component")


def order_ring_edges(edges: DataFrame) -> DataFrame:
    """Return each distinct edge with its traversal position, if its plane's edges form a ring."""
    ordered_edges = cycle_positions(
        get_valid_plane_edges(edges).select(*PLANE_KEY, "start", "end"), PLANE_KEY
    )
    return ordered_edges.selectExpr(
        *PLANE_KEY, *POINT_COLUMNS, "position AS ring_position"
    )


def plane_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of loaded planes that share an edge."""
    return find_adjacent_planes(table(spark, data_dir, "loaded_edges"))


def connected_roof_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each loaded model's planes into connected roof sections."""
    return find_roof_sections(table(spark, data_dir, "loaded_edges"))


def rebuild_ring_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the edge traversal order of each loaded plane's outline."""
    return order_ring_edges(table(spark, data_dir, "loaded_edges"))
