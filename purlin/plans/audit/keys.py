"""Validate the declared but unenforced primary and foreign keys of the eight tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.operators.flatten import Documents, TableSpec
from purlin.operators.frames import constants, union_all
from purlin.sources.datasets import archive
from purlin.tables import FOREIGN_KEYS, TABLES, ForeignKey


def find_key_violations(
    documents: Documents, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Return primary key values in the final tables that are duplicated or contain a null."""

    def select_primary_keys(table: TableSpec) -> DataFrame:
        first_key, second_key = (*table.key, "bigint(NULL)")[:2]
        return table.build(documents).selectExpr(
            f"'{table.name}' AS table_name",
            f"{first_key} AS first_id",
            f"{second_key} AS second_id",
            " OR ".join(f"{column} IS NULL" for column in table.key) + " AS has_null",
        )

    return (
        union_all(select_primary_keys(table) for table in tables if table.key)
        .groupBy("table_name", "first_id", "second_id")
        .agg(F.count("*").alias("row_count"), F.bool_or("has_null").alias("has_null"))
        .filter("row_count > 1 OR has_null")
    )


def count_foreign_key_matches(
    documents: Documents, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the child rows that match zero, one or multiple parents.

    Ids below the root restart in each document, so joining on them can match every child to a
    parent from every roof. ``parents_per_row`` is the fan-out factor of that join. It is computed
    from per-id row counts, without running the join.
    """
    tables = {
        table.name: table for key in foreign_keys for table in (key.child, key.parent)
    }

    def select_join_keys(table: TableSpec) -> DataFrame:
        """Build the table once and explode each row by the keys it is the child or parent of."""
        key_structs = (
            f"struct({key_index} AS key, {key.column} AS id, {table is key.child} AS is_child)"
            for key_index, key in enumerate(foreign_keys)
            if table in (key.child, key.parent)
        )
        return table.build(documents).selectExpr(
            f"inline(array({', '.join(key_structs)}))"
        )

    metric_conditions = {
        "row_count": "true",
        "null_rows": "id IS NULL",
        "orphan_rows": "id IS NOT NULL AND parents = 0",
        "resolved_rows": "parents = 1",
        "ambiguous_rows": "parents > 1",
    }
    metrics = (
        union_all(map(select_join_keys, tables.values()))
        .groupBy("key", "id")
        .agg(
            F.count_if("is_child").alias("children"),
            F.expr("count(id) FILTER (WHERE NOT is_child) AS parents"),
        )
        .groupBy("key")
        .agg(
            *(
                F.expr(f"sum(if({condition}, children, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            ),
            F.expr(
                "try_divide(sum(double(children) * parents), sum(children)) AS parents_per_row"
            ),
        )
    )
    key_metadata = constants(
        documents.sparkSession,
        [
            (key_index, key.child.name, key.column, key.parent.name)
            for key_index, key in enumerate(foreign_keys)
        ],
        "key int, table_name string, column_name string, parent_table string",
    )
    return (
        key_metadata.join(metrics, "key", "left")
        .drop("key")
        .fillna(0, list(metric_conditions))
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key values in the archive's tables that are duplicated or contain a null."""
    return find_key_violations(archive(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which child-to-parent joins on the archive's tables are safe and which fan out."""
    return count_foreign_key_matches(archive(spark, data_dir))
