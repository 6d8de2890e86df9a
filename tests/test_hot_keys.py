"""Skew handling strategies, forced on small inputs and compared with naive computations."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from purlin.operators import components
from purlin.operators.cycles import cycle_positions
from purlin.operators.keyed import with_group_aggregates
from purlin.operators.ordering import with_next, with_previous, with_rank
from purlin.plans.geometry.placement import match_obstructions_to_planes
from purlin.plans.geometry.topology import find_adjacent_planes
from purlin.schema import TYPED_DOCUMENT_SCHEMA
from purlin.workspace import checkpoint_iteration
from tests.support import samples
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def many_partitions(settings):
    """Disable AQE coalescing so small inputs span several partitions, as large inputs would."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_group_aggregates_use_skew_join_for_hot_key(spark, settings):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "CASE WHEN id % 10 = 0 THEN id % 1000 END AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(skew_join_conf):
        totals_df = with_group_aggregates(df, ["key"], F.count("*").alias("size"))
        assert {(row.key is None, row.size) for row in totals_df.collect()} == {
            (True, 54_000),
            (False, 60),
        }
        assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_previous_and_next_values_skip_all_null_range_partitions(spark):
    df = spark.range(2000).selectExpr(
        "CASE WHEN id % 4 = 0 THEN id % 24 ELSE 9 END AS key",
        "id AS position",
        "CASE WHEN id IN (1, 1801) OR id % 44 = 0 THEN id END AS value",
    )
    for operator, sort_order in ((with_previous, F.asc), (with_next, F.desc)):
        window = Window.partitionBy("key").orderBy(sort_order("position"))
        lagged_value = F.lag("value").over(window)
        expected_df = df.withColumn("found", lagged_value).withColumn(
            "found", F.last("found", ignorenulls=True).over(window)
        )
        assert_same_rows(
            operator(df, "key", ["position"], "value", "found"), expected_df
        )


def test_ranks_are_consecutive_across_range_partitions(spark):
    ranked_df = with_rank(spark.range(500), [F.desc("id")], "rank")
    assert_same_rows(ranked_df, [(i, 500 - i) for i in range(500)])


def test_connected_components_merges_chains_and_stars_across_chunks(
    spark, settings, monkeypatch
):
    rng = random.Random(1)
    nodes = [2**62 + offset for offset in rng.sample(range(10_000), 700)]
    chain = nodes[:400]
    star = nodes[400:690]
    isolated_nodes = nodes[690:]
    edges = [
        *(("x", a, b) for a, b in itertools.pairwise(chain)),
        *(("x", node, star[0]) for node in star),
        *(("x", node, node) for node in isolated_nodes),
        ("y", chain[0], star[0]),
    ]
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 39)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        edges_df = spark.createDataFrame(edges, "scope string, a long, b long")
        labelled_nodes = collect_rows(
            components.connected_components(edges_df, ["scope"])
        )

    nodes_by_component = {}
    for scope, node, component in sorted(labelled_nodes):
        nodes_by_component.setdefault((scope, component), []).append(node)
    expected = [chain, star, *([node] for node in isolated_nodes), [chain[0], star[0]]]
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


@pytest.mark.parametrize("short_rows", [0, 5, 1000])
def test_cycle_positions_are_independent_of_size_threshold(spark, short_rows):
    def make_cycle(*nodes: int) -> list[tuple[int, int]]:
        return list(itertools.pairwise([*nodes, nodes[0]]))

    rings = {
        "long": make_cycle(0, *random.Random(2).sample(range(1, 99), 32)),
        "power_of_two": make_cycle(1, 8, 7, 6, 5, 4, 3, 2),
        "there_and_back": make_cycle(1, 2),
    }
    non_rings = {
        "two_loops": make_cycle(1, 2, 3) + make_cycle(4, 5, 6),
        "figure_eight": make_cycle(1, 2, 3) + make_cycle(1, 4, 5),
        "path": make_cycle(1, 2, 3, 4, 5, 6, 7)[:-1],
        "tail_in": [*make_cycle(1, 2, 3), (9, 1)],
        "tail_first": [*make_cycle(1, 2, 3), (0, 1)],
        "apart": [(1, 2), (3, 4)],
    }
    rows = [
        (name, *edge) for name, edges in (rings | non_rings).items() for edge in edges
    ]
    edges_df = spark.createDataFrame(
        rows + rows[:3], "name string, start long, end long"
    )
    expected = [
        (name, *edge, i)
        for name, edges in rings.items()
        for i, edge in enumerate(edges)
    ]
    expected += [
        (name, *edge, None) for name, edges in non_rings.items() for edge in edges
    ]
    assert_same_rows(cycle_positions(edges_df, ["name"], short_rows), expected)


def test_segment_shared_by_many_planes_yields_each_pair_once(spark):
    endpoints = [f"0d AS start_point_{axis}" for axis in "xyz"]
    endpoints += ["3d AS end_point_x", "4d AS end_point_y", "0d AS end_point_z"]
    edges_df = spark.range(40).selectExpr(
        "'a' AS source_file_name", "id AS mounting_plane_id", *endpoints
    )
    assert_same_rows(
        find_adjacent_planes(edges_df, planes_per_tile=6),
        [("a", a, b, 1, 5.0) for a, b in itertools.combinations(range(40), 2)],
    )


def test_obstructions_match_planes_of_widely_varying_sizes(spark):
    rng = random.Random(3)
    boxes = [
        (rng.uniform(-9, 9), rng.uniform(-9, 9), 10 ** rng.uniform(-1, 4))
        for _ in range(80)
    ]
    centers = [(rng.uniform(-10, 10), rng.uniform(-10, 10)) for _ in range(200)]
    planes = [
        {
            "id": i,
            "centroid": samples.point(0, 0, -box[2]),
            "polygon": {"exteriorRing": ring},
        }
        for i, box in enumerate(boxes)
        for ring in [samples.make_square_ring(*box)]
    ]
    model = samples.document(buildings=[{"mountingPlanes": planes}])
    model["siteModel"]["obstructions"] = [
        samples.obstruction(0, *center) for center in centers
    ]
    documents_df = spark.createDataFrame(
        [samples.make_archive_row("a", model)], TYPED_DOCUMENT_SCHEMA
    )

    expected = []
    for index, (px, py) in enumerate(centers):
        matches = [
            (s, i)
            for i, (x, y, s) in enumerate(boxes)
            if x < px < x + s and y < py < y + s
        ]
        expected.append(
            ("a", index, 0, len(matches), min(matches, default=(0, None))[1])
        )
    assert_same_rows(match_obstructions_to_planes(documents_df), expected)


def test_checkpointing_keeps_planning_fast_for_iterative_self_joins(spark):
    df = spark.range(1)
    for iteration in range(36):
        df = checkpoint_iteration(df.join(df, "id"), iteration)
    assert df.count() == 1
