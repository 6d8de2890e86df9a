"""Flatten documents into several tables in a single pass.

A stream cannot store its documents once and scan them per table as a batch job does: a union of
eight flattened tables would parse every document eight times. Instead, each document emits its
rows for all tables at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField

from purlin.functions.sql import quoted
from purlin.functions.values import NULL_TOKENS
from purlin.operators.flatten import TableSpec


def interleave(
    documents: DataFrame, tables: Sequence[TableSpec], document_id_col: str
) -> DataFrame:
    """Return the cleaned rows of all tables, each as a struct in the column named after its table.

    In deduplicated tables, duplicate rows are byte-identical and ``document_id_col`` is null.
    In other tables, that column distinguishes rows from different documents.
    """

    def build_rows_expr(table: TableSpec) -> str:
        column_exprs = ", ".join(
            _column_expr(table, field) for field in table.flat_rows(documents).schema
        )
        row_struct = f"struct({column_exprs})"
        output_fields = [
            f"{'NULL' if table.merges_equal_rows else document_id_col} AS {document_id_col}",
            *(
                f"{row_struct if other is table else 'NULL'} AS {quoted(other.name)}"
                for other in tables
            ),
        ]
        rows_expr = f"array(struct({', '.join(output_fields)}))"
        for level in reversed(table.level.chain if table.level else ()):
            rows_expr = f"coalesce(flatten(transform({level.list}, {level.name} -> {rows_expr})), array())"
        return rows_expr

    return documents.selectExpr(
        f"inline(concat({', '.join(map(build_rows_expr, tables))}))"
    )


def _column_expr(table: TableSpec, field: StructField) -> str:
    expr = table.columns[field.name]
    if isinstance(field.dataType, DoubleType):
        # Rows are compared by hash, so add zero to normalize -0.0 to 0.0.
        expr = f"{expr} + 0d"
    elif isinstance(field.dataType, StringType) and table.cleans(field.name):
        expr = f"CASE WHEN lower({expr}) NOT IN {NULL_TOKENS} THEN {expr} END"
    return f"{expr} AS {field.name}"
