"""DataFrame helpers for building query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that uses it, which would
    parse a document several times. The output of a single-row generator is never inlined.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def constants(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    """Create a small DataFrame of literal rows, such as schema paths, embedded in the query plan."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that more than half of the cores would be idle."""
    return (
        2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive work. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if has_low_parallelism(df) else df
