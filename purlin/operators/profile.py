"""Profile every column of several tables with the same aggregates, in one pass per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purlin.functions.sql import literal, quoted
from purlin.operators.frames import union_all


def profile_columns(tables: Mapping[str, DataFrame], **metrics: str) -> DataFrame:
    """Return ``table_name``, 1-based ``column_position``, ``column_name`` and metrics per column.

    Each metric is a SQL aggregate expression with a ``{column}`` placeholder.
    """

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_exprs = [
            ", ".join(
                [
                    f"{position} AS column_position",
                    f"{literal(column)} AS column_name",
                    *(
                        f"{sql.format(column=quoted(column))} AS {metric}"
                        for metric, sql in metrics.items()
                    ),
                ]
            )
            for position, column in enumerate(df.columns, start=1)
        ]
        structs = ", ".join(f"struct({expr})" for expr in column_exprs)
        profile_df = df.selectExpr(f"array({structs}) AS profile")
        return profile_df.select(F.lit(name).alias("table_name"), F.inline("profile"))

    return union_all(profile_table(name, df) for name, df in tables.items())
