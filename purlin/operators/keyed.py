"""Per-key aggregations and joins that stay parallel when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    """
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    max_df = df.groupBy(*keys).agg(
        F.max_by(non_key_struct, F.struct(*order)).alias("_best")
    )
    return max_df.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle,
    which a table aggregated by the join keys would not. The null-safe condition forces a separate
    shuffle of the lookup table, so skew join optimization can always apply.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Measure a stored or checkpointed table and add a broadcast hint if it is within ``max_bytes``.

    The planner cannot know the size of such a table, and would shuffle the other side of a join
    before it finds out. A larger table is returned unchanged and gets a shuffle join.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would run each group in one task.

    ``df`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)
