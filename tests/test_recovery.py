"""Test that plane measurements computed from edges match the values in the plane rows."""

import math

import pyarrow.parquet as pq

from purlin.plans.geometry.recovery import measure_outlines, rebuild_lost_planes
from purlin.sources.datasets import read_loaded_tables
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.samples import document, make_gable_building, point

UNITS = ("length", "area", "angle")


def test_recovers_missing_plane_measurements_unless_outline_is_incomplete(
    spark, make_data_dir
):
    rotated = document()
    rotated["siteModel"] |= {
        "northVector": point(1, 1),
        "units": dict.fromkeys(UNITS, "FOOT"),
    }
    models = {
        "whole": document(),
        "turned": rotated,
        "flat": document(buildings=[make_gable_building(rise=0)]),
    }
    roofs, planes, edges = [], [], []
    for name, model in (
        models | {"halved": document(), "roofless": document()}
    ).items():
        roof_rows, plane_rows, *_, edge_rows = list(plain.flat_rows(model).values())[:5]
        selected_edges = {"whole": edge_rows[::-1] * 2, "halved": edge_rows[::2]}.get(
            name, edge_rows
        )
        roofs += [(name, *roof_rows[0])] * (0 if name == "roofless" else 2)
        planes.append((name, 1, 0, *plane_rows[0][2:]))
        edges += [(name, 1, row[1], row[0], *row[2:]) for row in selected_edges]
    edges += [
        ("whole", 1, None, *edges[0][3:]),
        (*edges[0][:8], math.nan, *edges[0][9:]),
    ]

    data_dir = make_data_dir(
        loaded_roofs=roofs, loaded_planes=planes, loaded_edges=edges
    )
    pitch = math.degrees(math.atan2(3, 4))
    expected = [
        ("whole", 1, 4, True, 50.0, pitch, 270.0),
        ("turned", 1, 4, True, 50 * 0.3048**2, pitch, 225.0),
        ("flat", 1, 4, True, 40.0, 0.0, None),
        ("halved", 1, 2, False, None, None, None),
        ("roofless", 1, 4, True, None, pitch, None),
    ]
    assert_same_rows(rebuild_lost_planes(spark, data_dir), expected, tolerance=1e-9)


def test_rebuilds_only_planes_with_edges_but_no_plane_row(spark, data_dir):
    def read_rows(name: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    outlines = {}
    for edge in read_rows("loaded_edges"):
        coords = tuple(
            edge[f"{endpoint}_point_{axis}"]
            for endpoint in ("start", "end")
            for axis in "xyz"
        )
        is_valid = (
            None not in coords
            and all(map(math.isfinite, coords))
            and coords[:3] != coords[3:]
        )
        if is_valid and edge["mounting_plane_id"] is not None:
            plane = edge["source_file_name"], edge["mounting_plane_id"]
            outlines.setdefault(plane, set()).add(coords)
    for plane in read_rows("loaded_planes"):
        outlines.pop((plane["source_file_name"], plane["mounting_plane_id"]), None)

    rebuilt = rebuild_lost_planes(spark, data_dir).toArrow().select(range(3))
    assert_same_rows(
        rebuilt, [(*plane, len(edges)) for plane, edges in outlines.items()]
    )


def test_computed_pitches_match_existing_plane_rows(spark, given_dir):
    roofs_df, planes_df, edges_df = read_loaded_tables(spark, given_dir).values()
    degree_files_df = roofs_df.filter("site_model_unit_angle = 'degree'").select(
        "source_file_name"
    )
    comparison_df = (
        measure_outlines(edges_df, roofs_df)
        .join(planes_df, ["source_file_name", "mounting_plane_id"])
        .join(degree_files_df, "source_file_name", "left_semi")
        .selectExpr("int(abs(pitch_degrees - pitch_angle) < 0.5) AS agrees")
    )
    count, match_rate = comparison_df.selectExpr("count(agrees)", "avg(agrees)").first()
    assert count > 1000 and match_rate > 0.95
