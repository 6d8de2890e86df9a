"""Dry-run a batch of deliveries to preview its effect on the eight tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.operators.deliveries import get_latest_deliveries
from purlin.operators.flatten import TableSpec
from purlin.operators.frames import union_all
from purlin.operators.keyed import broadcast_if_small
from purlin.operators.staging import has_json_suffix
from purlin.schema import ROOT_COLUMNS
from purlin.sources.datasets import read_landed_files, table
from purlin.sources.documents import LandedDocuments, StoredDocuments
from purlin.tables import TABLES
from purlin.workspace import checkpoint, new_temp_path


def count_table_changes(
    files: DataFrame, deliveries: DataFrame, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Count each table's rows before and after the deliveries, and the rows added and removed.

    Each file version is parsed once and flagged as present ``before``, ``after`` or both. One
    aggregation per table then compares the two states without materializing either.
    """
    changed_files = checkpoint(
        deliveries.selectExpr("file_name", "true AS is_changed").distinct()
    )
    existing_files = files.join(
        broadcast_if_small(changed_files), "file_name", "left"
    ).selectExpr(
        "file_name", "file_text", "1 AS before", "if(is_changed, 0, 1) AS after"
    )
    incoming_files = get_latest_deliveries(
        deliveries.filter(has_json_suffix())
    ).selectExpr("file_name", "file_text", "0 AS before", "1 AS after")
    parsed = LandedDocuments(existing_files.unionByName(incoming_files)).scan(
        ROOT_COLUMNS.values()
    )
    temp_path = new_temp_path(files.sparkSession, "preview")
    documents = StoredDocuments.write(parsed.drop("file_name", "file_text"), temp_path)

    def diff_table(spec: TableSpec) -> DataFrame:
        agg_fn = F.max if spec.merges_equal_rows else F.sum
        count_exprs = {
            "rows_before": "before",
            "rows_added": "greatest(after - before, 0)",
            "rows_removed": "greatest(before - after, 0)",
            "rows_after": "after",
        }
        return (
            spec.adding("before", "after")
            .clean_rows(documents)
            .groupBy(*spec.columns)
            .agg(agg_fn("before").alias("before"), agg_fn("after").alias("after"))
            .selectExpr(
                f"'{spec.name}' AS table_name",
                *(
                    f"coalesce(sum({expr}), 0) AS {name}"
                    for name, expr in count_exprs.items()
                ),
            )
        )

    return union_all(map(diff_table, tables))


def preview_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the landing folder's deliveries would add and remove in each table."""
    return count_table_changes(
        read_landed_files(spark, data_dir), table(spark, data_dir, "roof_deliveries")
    )
