"""Recover complete planes from malformed files that cannot be loaded.

Salvaged documents are kept separate from the loaded tables, as a stopgap until a correction arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.lists import count_non_null
from purlin.operators.mending import TRUNCATED_MARKER, parse_lenient_json
from purlin.operators.repair import DEFAULT_REPAIR_RULES
from purlin.operators.staging import is_malformed
from purlin.schema import DOCUMENT_SCHEMA
from purlin.sources.datasets import read_landed_files
from purlin.tables import PLANE_TABLE


def salvage_planes(malformed_files: DataFrame) -> DataFrame:
    """Return one row per plane whose text is fully present in a malformed file.

    Truncated planes are dropped, because their last number or array may be incomplete.
    ``building_complete`` indicates that the plane's building is also complete, so none of its planes
    are missing. A complete building with no planes yields one row with a null ``plane_index``.
    ``damage`` is ``cut`` if the document is truncated and ``sloppy`` if it only has JSON syntax
    errors. The remaining columns match the plane table.
    """

    def is_complete_sql(struct: str) -> str:
        return f"{struct} IS NOT NULL AND {struct}.{TRUNCATED_MARKER} IS NULL"

    # Keep only values derived from the parent struct, to avoid copying it into every exploded row.
    documents = parse_lenient_json(
        malformed_files, "file_text", DOCUMENT_SCHEMA, DEFAULT_REPAIR_RULES
    )
    buildings = documents.selectExpr(
        "file_name",
        "document_index",
        "document.id AS roof_id",
        f"if({is_complete_sql('document')}, 'sloppy', 'cut') AS damage",
        "document.siteModel.buildings",
    ).selectExpr("*", "posexplode(buildings) AS (building_index, building)")
    mounting_planes = F.col("building.mountingPlanes")
    planes = buildings.select(
        "*",
        F.expr(is_complete_sql("building")).alias("building_complete"),
        F.when(count_non_null(mounting_planes) > 0, mounting_planes).alias("planes"),
    ).selectExpr("*", "posexplode_outer(planes) AS (plane_index, plane)")
    return planes.filter(
        f"if(plane_index IS NULL, building_complete, {is_complete_sql('plane')})"
    ).select(
        "file_name",
        "document_index",
        "building_index",
        "plane_index",
        F.lit(True).alias("salvaged"),
        "damage",
        "building_complete",
        *(F.expr(f"{field} AS {name}") for name, field in PLANE_TABLE.columns.items()),
        count_non_null("plane.polygon.exteriorRing.edges").alias("edge_count"),
    )


def salvage_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete planes and buildings in malformed landed files, flagged as salvaged."""
    return salvage_planes(read_landed_files(spark, data_dir).filter(is_malformed()))
