"""Put the directed edges of each group in traversal order, if they form a single cycle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purlin.operators.keyed import lookup_join, with_group_aggregates
from purlin.workspace import checkpoint, checkpoint_iteration

SHORT_CYCLE_ROWS = 512


def cycle_positions(
    edges: DataFrame, group_keys: Sequence[str], max_local_rows: int = SHORT_CYCLE_ROWS
) -> DataFrame:
    """Return one row per distinct group, ``start`` and ``end``, with its ``position`` in the cycle.

    Position 0 is the edge with the smallest start. All positions in a group are null unless a
    single cycle visits each of its edges and vertices exactly once. Groups of up to
    ``max_local_rows`` rows are collected into an array and traversed within one row; larger ones
    use distributed pointer jumping. Both methods are exact.
    """
    group_sizes = edges.groupBy(*group_keys).count()
    large_groups = checkpoint(
        group_sizes.filter(F.col("count") > max_local_rows).drop("count")
    )
    if large_groups.isEmpty():
        return _positions_by_traversal(edges, group_keys)
    local_positions = _positions_by_traversal(
        lookup_join(edges, large_groups, group_keys, "left_anti"), group_keys
    )
    return local_positions.unionByName(
        _positions_by_pointer_jumping(
            lookup_join(edges, large_groups, group_keys, "left_semi"), group_keys
        )
    )


def _positions_by_traversal(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Follow successors from the first edge, for as many steps as the group has edges."""
    successors = (
        "transform(edges, edge -> int(array_position(edges.start, edge.end)) - 1)"
    )
    next_edge = "coalesce(get(successors, element_at(seen, -1)), -1)"
    visits = f"aggregate(edges, array(0), (seen, _) -> array_append(seen, {next_edge}))"
    # A traversal that first returns to its start on the last step cannot have repeated an edge.
    is_cycle = "array_position(slice(visits, 2, size(edges)), 0) = size(edges)"
    return (
        edges.groupBy(*group_keys)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("edges"))
        .selectExpr("*", f"{successors} AS successors")
        .selectExpr("*", f"explode(array({visits})) AS visits")
        .selectExpr("*", f"explode(array({is_cycle})) AS is_cycle")
        .selectExpr("*", "posexplode(edges) AS (number, edge)")
        .selectExpr(
            *group_keys,
            "edge.*",
            "CASE WHEN is_cycle THEN int(array_position(visits, number)) - 1 END AS position",
        )
    )


def _positions_by_pointer_jumping(
    edges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute positions by pointer jumping towards the origin, doubling the jump each iteration."""
    edges = checkpoint(edges.distinct())
    unbranched_groups = checkpoint(
        edges.groupBy(*group_keys)
        .agg(
            F.count("*").alias("length"),
            F.min("start").alias("origin"),
            F.least(F.count_distinct("start"), F.count_distinct("end")).alias("points"),
        )
        .filter("points = length")
    )
    pointers = lookup_join(edges, unbranched_groups, group_keys, "inner").selectExpr(
        *group_keys, "start", "origin", "length", "end AS reached", "1L AS steps"
    )
    max_length = unbranched_groups.agg(F.max("length")).first()[0] or 1
    for iteration in range((max_length - 1).bit_length()):
        next_hops = pointers.selectExpr(
            *group_keys, "start AS reached", "reached AS further", "steps AS more_steps"
        )
        advanced = (
            pointers.filter("reached <> origin")
            .join(next_hops, [*group_keys, "reached"])
            .withColumns(
                {"reached": F.col("further"), "steps": F.expr("steps + more_steps")}
            )
            .select(pointers.columns)
        )
        pointers = checkpoint_iteration(
            pointers.filter("reached = origin").unionByName(advanced), iteration
        )

    converged = with_group_aggregates(
        pointers.filter("reached = origin"), group_keys, F.count("*").alias("arrivals")
    )
    positions = converged.filter("arrivals = length").selectExpr(
        *group_keys, "start", "int(length - steps) AS position"
    )
    return lookup_join(edges, positions, [*group_keys, "start"])
