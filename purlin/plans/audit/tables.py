"""Audit the eight tables for completeness and for rows merged or dropped during flattening."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin import tables as specs
from purlin.operators.flatten import Documents, Level, TableSpec, unnest
from purlin.operators.frames import union_all
from purlin.operators.profile import profile_columns
from purlin.sources.datasets import archive
from purlin.tables import TABLES, build_tables

ARRAY_LEVELS = {
    "buildings": specs.BUILDINGS,
    "planes": specs.PLANES,
    "exterior_edges": specs.EXTERIOR_EDGES,
    "interior_rings": specs.INTERIOR_RINGS,
    "interior_edges": specs.INTERIOR_EDGES,
    "penetrations": specs.PENETRATIONS,
    "penetration_edges": specs.PENETRATION_EDGES,
    "obstructions": specs.OBSTRUCTIONS,
    "obstruction_edges": specs.OBSTRUCTION_EDGES,
}
# Reading one leaf field is enough to detect a null element. Most levels use their id field.
_PROBE_FIELDS = {
    specs.BUILDINGS: "mountingPlanes.id",
    specs.INTERIOR_RINGS: "windingDirection",
}


def count_column_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, row count and null count for every column of every table."""
    return profile_columns(
        tables, row_count="count(*)", null_count="count(*) - count({column})"
    )


def reconcile_row_counts(
    documents: Documents, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Break down flattened row counts into duplicates, rows merged by cleaning, and final rows."""

    def reconcile_table(table: TableSpec) -> DataFrame:
        # For each final row, count its flattened source rows and their distinct raw variants.
        df = table.flat_rows(documents)
        columns = list(table.columns)
        if table.merges_equal_rows:
            df = df.groupBy(columns).agg(F.count("*").alias("copies"))
        else:
            df = df.selectExpr("1L AS copies")
        if table.cleans_null_tokens:
            agg_exprs = F.sum("copies").alias("copies"), F.count("*").alias("spellings")
            df = table.clean(df).groupBy(columns).agg(*agg_exprs)
        else:
            df = df.selectExpr("copies", "1L AS spellings")
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(copies), 0) AS flat_rows",
            "coalesce(sum(copies - spellings), 0) AS repeated_rows",
            "coalesce(sum(spellings - 1), 0) AS token_merged_rows",
            "count(*) AS final_rows",
        )

    return union_all(map(reconcile_table, tables))


def count_cross_roof_merges(
    documents: Documents, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """For each table without a roof id, count the rows shared by multiple roofs."""

    def count_shared_rows(table: TableSpec) -> DataFrame:
        roof_counts = (
            table.adding("roof_id").build(documents).groupBy(*table.columns).count()
        )
        return roof_counts.selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            "count_if(count > 1) AS shared_rows",
            "coalesce(max(count), 0) AS max_roofs",
            "coalesce(sum(count), 0) AS rows_with_roof_id",
        )

    return union_all(
        count_shared_rows(table) for table in tables if "roof_id" not in table.columns
    )


def compute_array_stats(documents: Documents) -> DataFrame:
    """Profile each array level, counting null and empty arrays, which produce no child rows."""

    def profile_level(name: str, level: Level) -> DataFrame:
        leaf_path = f"{level.list}.{_PROBE_FIELDS.get(level, 'id')}"
        return unnest(
            documents, level.parent, {"items": level.list}, only=[leaf_path]
        ).selectExpr(
            f"'{name}' AS list_name",
            "count(*) AS parent_count",
            "count_if(items IS NULL) AS null_lists",
            "count_if(array_size(items) = 0) AS empty_lists",
            "coalesce(sum(array_size(items)), 0) AS element_count",
            "coalesce(sum(array_size(filter(items, item -> item IS NULL))), 0) AS null_elements",
            "bigint(coalesce(max(array_size(items)), 0)) AS max_length",
        )

    return union_all(profile_level(name, level) for name, level in ARRAY_LEVELS.items())


def build_table_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive's eight tables and report null counts for each column."""
    return count_column_nulls(build_tables(archive(spark, data_dir)))


def table_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flattened and final row counts of each of the archive's tables."""
    return reconcile_row_counts(archive(spark, data_dir))


def cross_roof_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows deduplicated across roofs in the archive's tables that lack a roof id."""
    return count_cross_roof_merges(archive(spark, data_dir))


def childless_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where flattening the archive drops parents because their arrays are null or empty."""
    return compute_array_stats(archive(spark, data_dir))
