"""Clean and audit flat tables that earlier loads appended to without validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.sql import quoted
from purlin.functions.values import NULL_TOKENS, is_null_token
from purlin.operators.flatten import clean_null_tokens, string_columns
from purlin.operators.frames import union_all
from purlin.operators.keyed import with_group_aggregates
from purlin.sources.datasets import read_loaded_tables, table
from purlin.workspace import checkpoint


def clean_and_deduplicate(df: DataFrame) -> DataFrame:
    """Replace null tokens with null and deduplicate; ``copies`` counts the merged rows."""
    columns = [quoted(name) for name in df.columns]
    return clean_null_tokens(df).groupBy(columns).agg(F.count("*").alias("copies"))


def find_null_like_strings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null-like values in each string column and flag those that cleaning converts to null."""
    unpivoted = union_all(
        df.unpivot(
            [], [quoted(column) for column in columns], "column_name", "token"
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
        if (columns := string_columns(df))
    )
    return (
        unpivoted.filter(F.lower(F.trim("token")).isin("", *NULL_TOKENS))
        .groupBy("table_name", "column_name", "token")
        .agg(F.count("*").alias("row_count"))
        .withColumn("is_cleaned", is_null_token("token"))
    )


def count_orphans(roofs: DataFrame, planes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count orphan rows and parents without children, per file and plane id.

    Each table is scanned once and aggregated by plane id, then by file. Aggregating before the
    join prevents duplicates from causing fan-out or skew. A null plane id never matches.
    """
    file_col = "source_file_name"
    plane_col = "mounting_plane_id"
    tables = {
        "roofs": roofs.withColumn(plane_col, F.lit(None)),
        "planes": planes,
        "edges": edges,
    }
    all_keys = union_all(
        df.select(file_col, plane_col, F.lit(name).alias("of"))
        for name, df in tables.items()
    )
    count_exprs = (F.count_if(F.col("of") == name).alias(name) for name in tables)
    counts = with_group_aggregates(
        checkpoint(all_keys.groupBy(file_col, plane_col).agg(*count_exprs)),
        [file_col],
        *(F.sum(name).alias(f"file_{name}") for name in ("roofs", "planes")),
    )
    findings_expr = f"""stack(4,
        'roof_without_planes', if(file_planes = 0, roofs, 0),
        'plane_without_roof', if(file_roofs = 0, planes, 0),
        'plane_without_edges', if(edges = 0 OR {plane_col} IS NULL, planes, 0),
        'edge_without_plane', if(planes = 0 OR {plane_col} IS NULL, edges, 0)
    ) AS (finding, row_count)"""
    findings = counts.selectExpr(file_col, plane_col, findings_expr).filter(
        "row_count > 0"
    )
    return findings.select("finding", file_col, plane_col, "row_count")


def clean_loaded_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded edges, deduplicated after replacing null tokens with null."""
    return clean_and_deduplicate(table(spark, data_dir, "loaded_edges"))


def null_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns of the loaded tables that store nulls as strings."""
    return find_null_like_strings(read_loaded_tables(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report roofs, planes and edges that partial loads left without parent or child rows."""
    return count_orphans(*read_loaded_tables(spark, data_dir).values())
