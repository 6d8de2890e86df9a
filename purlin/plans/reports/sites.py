"""Cluster roof IDs that refer to the same physical site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.operators.components import connected_components
from purlin.operators.frames import union_all
from purlin.operators.keyed import lookup_join, with_group_aggregates
from purlin.sources.datasets import table
from purlin.workspace import checkpoint


def cluster_sites(models: DataFrame) -> DataFrame:
    """Cluster roofs connected by shared installation IDs, directly or transitively.

    Each installation is represented by its minimum roof ID, and only that roof is linked to the
    others. This keeps the number of links linear rather than quadratic in roofs per installation.
    """
    pairs = (
        models.select("roof_id", "installation_id")
        .filter("roof_id IS NOT NULL")
        .distinct()
    )
    min_roof_ids = (
        pairs.dropna()
        .groupBy("installation_id")
        .agg(F.min("roof_id").alias("least_roof"))
    )
    pairs = checkpoint(lookup_join(pairs, min_roof_ids, ["installation_id"]))

    links = pairs.filter("least_roof <> roof_id").selectExpr(
        "least_roof AS a", "roof_id AS b"
    )
    components = connected_components(links).withColumnRenamed("node", "roof_id")
    roofs = (
        pairs.groupBy("roof_id")
        .agg(F.count_if(F.col("least_roof") == F.col("roof_id")).alias("represented"))
        .join(components, "roof_id", "left")
        .withColumn("component", F.coalesce("component", "roof_id"))
    )
    return with_group_aggregates(
        roofs,
        ["component"],
        F.min("roof_id").alias("site_id"),
        F.count("*").alias("roof_count"),
        F.sum("represented").alias("installation_count"),
    ).drop("represented", "component")


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a site to every roof ID in the archive and the loaded roofs table."""
    return cluster_sites(
        union_all(
            table(spark, data_dir, name).select("roof_id", "installation_id")
            for name in ("site_models", "loaded_roofs")
        )
    )
