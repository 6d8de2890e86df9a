"""Rebuild nested site models from previously loaded flat tables so they can be reloaded."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from purlin.functions.values import finite
from purlin.operators.flatten import TableSpec
from purlin.operators.staging import SUFFIX
from purlin.schema import (
    DOCUMENT_SCHEMA,
    EDGE_SCHEMA,
    PLANE_SCHEMA,
    ROOT_COLUMNS,
    TYPED_DOCUMENT_SCHEMA,
)
from purlin.sources.datasets import read_loaded_tables, table_path
from purlin.tables import EXTERIOR_EDGE_TABLE, PLANE_TABLE, ROOF_TABLE
from purlin.workspace import new_temp_path

REBUILT_TABLE = "rebuilt_files"

_FILE = "source_file_name"
_PLANE_ID = "mounting_plane_id"
_EXTERIOR_RING_PATH = "plane.polygon.exteriorRing"


def build_nested_documents(
    roofs: DataFrame, planes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Build a JSON ``document_text`` and completeness metrics for each file in any input table.

    Rows are deduplicated and non-finite numbers become null. All planes go in a single building,
    and planes and edges are sorted by id, nulls last. Edges attach to the first plane with their
    plane id, or to a placeholder plane if its row is missing. A file without a roof row uses the
    minimum roof id of its other rows. All rows are shuffled once, partitioned by file.
    """
    combined = _to_keyed_struct(roofs, "roof", F.lit(None))
    for df, name in ((planes, "plane"), (edges, "edge")):
        combined = combined.unionByName(
            _to_keyed_struct(df, name, F.col(_PLANE_ID)), allowMissingColumns=True
        )

    edge = _build_struct(
        EDGE_SCHEMA, "edge.", _fields(EXTERIOR_EDGE_TABLE, F.col("edge"))
    )
    by_plane_id = (
        combined.repartition(_FILE)
        .distinct()
        .groupBy(_FILE, _PLANE_ID)
        .agg(
            F.min("roof").alias("roof"),
            F.min(F.coalesce("plane.roof_id", "edge.roof_id")).alias("least_roof_id"),
            F.sort_array(F.collect_list("plane")).alias("plane_rows"),
            _collect_sorted_by_id(edge["id"], edge, F.isnotnull("edge")).alias("edges"),
            F.min("edge.polygon_exterior_ring_winding_direction").alias("winding"),
        )
    )

    has_orphan_edges = (F.size("plane_rows") == 0) & (F.size("edges") > 0)
    plane_rows = F.when(has_orphan_edges, F.array(F.lit(None))).otherwise(
        F.col("plane_rows")
    )
    sorted_planes = _collect_sorted_by_id(
        F.col(_PLANE_ID), F.transform(plane_rows, _build_plane_struct), F.lit(True)
    )
    files = by_plane_id.groupBy(_FILE).agg(
        F.min("roof").alias("roof"),
        F.min("least_roof_id").alias("least_roof_id"),
        F.flatten(sorted_planes).alias("planes"),
        F.sum(F.size("edges")).alias("edge_count"),
    )
    return files.withColumn(
        "roof_id", F.nvl2("roof", "roof.roof_id", "least_roof_id")
    ).select(
        _FILE,
        "roof_id",
        F.isnotnull("roof").alias("has_roof_row"),
        F.size("planes").cast("long").alias("plane_count"),
        "edge_count",
        F.to_json(_build_document_struct(), {"ignoreNullFields": "false"}).alias(
            "document_text"
        ),
    )


def write_rebuilt_documents(documents: DataFrame, output_dir: str) -> DataFrame:
    """Store nested documents as ``<output>/rebuilt_files.parquet``, a source for the load."""
    name = F.col(_FILE)
    path = table_path(output_dir, REBUILT_TABLE)
    files = documents.withColumnRenamed("document_text", "file_text").withColumn(
        "file_name",
        F.when(name.endswith(SUFFIX), name).otherwise(F.concat(name, F.lit(SUFFIX))),
    )
    files.write.parquet(path, mode="overwrite")
    stored = documents.sparkSession.read.schema(files.schema).parquet(path)
    return stored.drop("file_name").withColumnRenamed("file_text", "document_text")


def _to_keyed_struct(df: DataFrame, name: str, plane_id: Column) -> DataFrame:
    row = F.struct(df.drop(_FILE).columns)
    return df.select(_FILE, plane_id.alias(_PLANE_ID), row.alias(name))


def _collect_sorted_by_id(key: Column, value: Column, condition: Column) -> Column:
    entry = F.struct(
        key.isNull().alias("lacks_id"), key.alias("id"), value.alias("value")
    )
    return F.sort_array(F.collect_list(F.when(condition, entry)))["value"]


def _fields(spec: TableSpec, row: Column) -> dict[str, Column]:
    """Map each of the table's dotted source field paths to its value in a flat row.

    For root-level fields, the loaded tables use the same column names as typed documents.
    """
    return {
        field: row[name if "." in field else field]
        for name, field in spec.columns.items()
    }


def _build_struct_fields(
    schema: StructType, prefix: str, fields: Mapping[str, Column]
) -> dict[str, Column]:
    """Build the schema fields that have values in ``fields``. All-null structs become null."""
    columns = {}
    for schema_field in schema:
        path = prefix + schema_field.name
        nested_values = [
            value for field, value in fields.items() if field.startswith(f"{path}.")
        ]
        if path in fields:
            is_double = isinstance(schema_field.dataType, DoubleType)
            columns[schema_field.name] = (
                finite(fields[path]) if is_double else fields[path]
            )
        elif nested_values:
            nested_struct = _build_struct(schema_field.dataType, f"{path}.", fields)
            columns[schema_field.name] = F.when(
                reduce(or_, map(F.isnotnull, nested_values)), nested_struct
            )
    return columns


def _build_struct(
    schema: StructType, prefix: str, fields: Mapping[str, Column]
) -> Column:
    return F.struct(
        *(
            value.alias(key)
            for key, value in _build_struct_fields(schema, prefix, fields).items()
        )
    )


def _build_plane_struct(row: Column, place: Column) -> Column:
    has_ring = (place == 0) & (F.size("edges") > 0)
    overrides = {
        "plane.id": F.col(_PLANE_ID),
        f"{_EXTERIOR_RING_PATH}.edges": F.when(has_ring, F.col("edges")),
        f"{_EXTERIOR_RING_PATH}.windingDirection": F.when(has_ring, F.col("winding")),
    }
    return _build_struct(PLANE_SCHEMA, "plane.", _fields(PLANE_TABLE, row) | overrides)


def _build_document_struct() -> Column:
    building = F.struct(F.col("planes").alias("mountingPlanes"))
    overrides = {"roof_id": F.col("roof_id"), "site_model.buildings": F.array(building)}
    columns = _build_struct_fields(
        TYPED_DOCUMENT_SCHEMA, "", _fields(ROOF_TABLE, F.col("roof")) | overrides
    )
    return F.struct(
        *(columns[ROOT_COLUMNS[key]].alias(key) for key in DOCUMENT_SCHEMA.names)
    )


def rebuild_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild JSON site models from loaded flat tables whose source documents no longer exist."""
    documents = build_nested_documents(*read_loaded_tables(spark, data_dir).values())
    return write_rebuilt_documents(documents, new_temp_path(spark, "rebuilt"))
