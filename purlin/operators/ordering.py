"""Skew-resistant lag, lead and rank operations that avoid processing a whole key in one task.

Rows are range-partitioned by the sort order, so a hot key spans many partitions. Each partition is
processed independently, and a per-partition summary passes state on to later partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purlin.operators.frames import constants
from purlin.operators.keyed import lookup_join
from purlin.workspace import checkpoint


def with_previous(
    rows: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` in the key's preceding rows."""
    return _with_nearest_value(rows, key, order, value, name, descending=False)


def with_next(
    rows: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the first non-null ``value`` in the key's following rows."""
    return _with_nearest_value(rows, key, order, value, name, descending=True)


def with_rank(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add column ``name`` with the global 1-based row number under the total ordering ``order``."""
    partitioned_df = _range_partition(rows, order)
    partition_sizes = sorted(partitioned_df.groupBy("_range").count().collect())
    offsets = zip(
        (range_id for range_id, _ in partition_sizes),
        accumulate((n for _, n in partition_sizes), initial=0),
    )
    offsets_df = constants(rows.sparkSession, offsets, "_range int, _offset long")
    rank = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order)
    )
    return partitioned_df.join(offsets_df, "_range").select(
        *rows.columns, rank.alias(name)
    )


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and checkpoint them, so later steps see the same sampled bounds."""
    return checkpoint(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )


def _with_nearest_value(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    descending: bool,
) -> DataFrame:
    direction, first_by, last_by = (
        (F.desc, F.max_by, F.min_by) if descending else (F.asc, F.min_by, F.max_by)
    )
    partitioned_df = _range_partition(
        rows, [direction(column) for column in (key, *order)]
    )

    # Only a partition's first key can need a value from earlier partitions, and only its last
    # non-null value can be needed by later ones.
    sort_key = F.struct(key, *order)
    start_boundary = F.struct(key, F.lit(None).alias(value), F.lit(0).alias("_side"))
    end_boundary = F.struct(key, value, F.lit(1).alias("_side"))
    boundaries = F.array(
        first_by(start_boundary, sort_key),
        last_by(end_boundary, F.when(F.isnotnull(value), sort_key)),
    )
    boundary_window = Window.partitionBy(key).orderBy("_range", "_side")
    carryover_df = (
        partitioned_df.groupBy("_range")
        .agg(F.array_compact(boundaries).alias("ends"))
        .select("_range", F.inline("ends"))
        .withColumn("_inherited", F.last(value, ignorenulls=True).over(boundary_window))
        .filter("_side = 0")
        .select("_range", key, "_inherited")
    )

    local_window = (
        Window.partitionBy("_range", key)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nearest_value = F.coalesce(
        F.last(value, ignorenulls=True).over(local_window), "_inherited"
    )
    return lookup_join(partitioned_df, carryover_df, ["_range", key]).select(
        *rows.columns, nearest_value.alias(name)
    )
