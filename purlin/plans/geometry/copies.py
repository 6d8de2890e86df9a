"""Detect copied roofs by finding identical outlines under different roof ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions import sites
from purlin.functions.geometry import is_finite_point
from purlin.functions.lists import flatten_non_null
from purlin.functions.values import parse_utc_timestamp
from purlin.operators.flatten import Documents, scan
from purlin.operators.frames import compute_once
from purlin.operators.keyed import with_group_aggregates
from purlin.sources.datasets import archive
from purlin.workspace import checkpoint


def find_duplicate_geometry(documents: Documents) -> DataFrame:
    """Return documents whose set of outline vertices also occurs under another roof id.

    The comparison ignores ids, labels and plane order. ``roof_count`` counts the roofs with those
    vertices, and ``first_file`` is their earliest document, the likely original. Each document is
    hashed with SHA-256 within its row, which avoids shuffling geometry and pairwise comparisons.
    """
    fields = sites.plane_fields("polygon.exteriorRing.edges.startPoint")
    roofs = scan(documents, "source_file_name", "roof_id", "date_created", *fields)
    digests = (
        compute_once(roofs.filter("roof_id IS NOT NULL"), corners=_distinct_vertices())
        .filter("array_size(corners) > 0")
        .select(
            "source_file_name",
            "roof_id",
            F.array_size("corners").alias("corner_count"),
            parse_utc_timestamp().alias("created_at"),
            F.unhex(F.sha2(F.to_json("corners"), 256)).alias("digest"),
        )
    )
    sort_key = F.struct(F.isnull("created_at"), "created_at", "source_file_name")
    grouped = with_group_aggregates(
        checkpoint(digests),
        ["digest"],
        F.count_distinct("roof_id").alias("roof_count"),
        F.min_by("source_file_name", sort_key).alias("first_file"),
    )
    return grouped.filter("roof_count > 1").drop("created_at", "digest")


def _distinct_vertices() -> Column:
    """Return the sorted, distinct, finite start points of all outlines.

    Adding zero normalizes -0.0 to 0.0.
    """
    edges = flatten_non_null(sites.planes()["polygon"]["exteriorRing"]["edges"])
    vertices = F.transform(
        F.filter(edges["startPoint"], lambda point: is_finite_point(point)),
        lambda point: F.array(*(point[axis] + 0.0 for axis in "xyz")).cast("string"),
    )
    return F.sort_array(F.array_distinct(vertices))


def copied_roof_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived site models whose geometry is an exact copy of another roof's."""
    return find_duplicate_geometry(archive(spark, data_dir))
