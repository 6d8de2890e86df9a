"""Estimates must stay within their stated error of the exact answer."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from purlin.plans.discovery.structure import (
    estimate_path_frequencies,
    sampled_schema_census,
)
from purlin.plans.reports import estimates
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.samples import APRIL, create_files_df


def read(data_dir: str, table_name: str):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    actual = collect_rows(estimates.approx_distinct_keys(spark, data_dir))
    assert len(actual) == 15 + 22 + 16
    for table, column, row_count, null_count, estimate in actual:
        values = read(data_dir, table)[column].to_pylist()
        exact = len(set(plain.identity(values)) - {None})
        assert (row_count, null_count) == (len(values), values.count(None))
        assert abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    roofs = {
        row["source_file_name"]: row
        for row in read(data_dir, "loaded_roofs").to_pylist()
    }
    measures = {
        "area_m2": ("area", "area", {"inch": 0.0254**2, "foot": 0.3048**2, "meter": 1}),
        "pitch_degrees": (
            "pitch_angle",
            "angle",
            {"degree": 1, "radian": 180 / math.pi},
        ),
    }
    values = defaultdict(list)
    for plane in read(data_dir, "loaded_planes").to_pylist():
        roof = roofs.get(plane["source_file_name"], {})
        for measure, (column, unit, factors) in measures.items():
            factor = factors.get(str(roof.get(f"site_model_unit_{unit}")).lower())
            if factor and plane[column] is not None and math.isfinite(plane[column]):
                source = roof["external_site_model_source_id"]
                values[source, measure].append(plane[column] * factor)

    actual = collect_rows(estimates.approx_plane_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in actual],
        [
            (*key, p, len(group))
            for key, group in values.items()
            for p in (1, 25, 50, 75, 99)
        ],
    )
    for source, measure, percentile, count, estimate in actual:
        ordered = sorted(values[source, measure])
        low = (percentile - 0.5) * count / 100
        high = (percentile + 0.5) * count / 100
        assert (
            ordered[max(math.floor(low), 1) - 1]
            <= estimate
            <= ordered[math.ceil(high) - 1]
        )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_a_percent(
    spark, data_dir
):
    edges = read(data_dir, "loaded_edges")
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_hot_keys(spark, data_dir))
    }
    exact = Counter(
        (column, value)
        for column in ("roof_id", "mounting_plane_id", "polygon_exterior_ring_edge_id")
        for value in edges[column].drop_null().to_pylist()
    )
    assert {
        key for key, count in exact.items() if count >= 0.01 * len(edges)
    } <= actual.keys()
    for key, estimate in actual.items():
        assert exact[key] >= 0.005 * len(edges) >= abs(estimate - exact[key])


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS key"
    )
    ((_, value, estimate),) = collect_rows(
        estimates.find_hot_keys(spark.range(300_000).selectExpr(key_expr), ["key"])
    )
    assert value == -1 and abs(estimate - 3000) <= 1500


def test_sampled_path_frequencies_are_accurate_and_independent_of_partitioning(spark):
    documents = {
        f"{n}.json": {"id": n, "note": [1, "a", None][n % 3]} for n in range(3000)
    }
    files_df = create_files_df(spark, documents)
    actual = collect_rows(estimate_path_frequencies(files_df))
    assert_same_rows(estimate_path_frequencies(files_df.repartition(7)), actual)
    (_, id_frequency, sample_size), (_, note_frequency, _) = sorted(actual)
    assert 230 < sample_size < 370 and id_frequency == 1
    assert abs(note_frequency - 2 / 3) <= 3 / math.sqrt(sample_size)


def test_schema_census_samples_ten_percent_of_large_folder(spark, make_data_dir):
    texts = ['{"id": 1}', '{"id": 1, "note": 2}']
    files = [(f"{n}.json", "crew", APRIL, texts[n % 2]) for n in range(1000)]
    actual_df = sampled_schema_census(spark, make_data_dir(roof_files=files))
    (_, id_frequency, sample_size), (_, note_frequency, _) = sorted(
        collect_rows(actual_df)
    )
    assert 70 < sample_size < 130 and id_frequency == 1
    assert abs(note_frequency - 1 / 2) <= 1.5 / math.sqrt(sample_size)
