"""Evaluate models on held-out rows against simple baselines."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from purlin.plans.learning import (
    classifier,
    edge_conditions,
    materials,
    missing_units,
    outliers,
    shapes,
)
from purlin.schema import TYPED_DOCUMENT_SCHEMA
from purlin.sources.datasets import table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_records, collect_rows
from tests.support.samples import make_archive_row, document, make_gable_building

SQUARE_METRES_PER_UNIT = {"inch": 0.0254**2, "foot": 0.3048**2, "meter": 1}
DEGREES_PER_UNIT = {"degree": 1, "radian": 180 / math.pi}


def is_finite(number) -> bool:
    return number is not None and math.isfinite(number)


def is_held_out(roof_id: int | None) -> bool:
    return roof_id is not None and roof_id % 5 == 0


def unit(model: dict, dimension: str) -> str:
    return str(plain.at(model, f"siteModel.units.{dimension}")).lower()


def check_predictions(
    rows: list[tuple], ground_truth: dict, groups: dict
) -> tuple[float, float]:
    """Check keys, labels and split; return model and per-group majority baseline accuracies."""
    assert_same_rows(
        [row[:-1] for row in rows],
        [(*key, *values) for key, values in ground_truth.items()],
    )
    label_counts = defaultdict(Counter)
    for key, (label, held_out) in ground_truth.items():
        if label and not held_out:
            label_counts[groups[key]][label] += 1
    assert {row[-1] for row in rows} <= {
        label for counts in label_counts.values() for label in counts
    }
    majority_labels = {
        group: counts.most_common(1)[0][0] for group, counts in label_counts.items()
    }
    is_correct = [
        (predicted == label, majority_labels.get(groups[tuple(key)]) == label)
        for *key, label, held_out, predicted in rows
        if label and held_out
    ]
    return tuple(np.mean(is_correct, axis=0)) if is_correct else (1.0, 1.0)


def test_edge_condition_accuracy_meets_rule_baseline_within_tolerance(spark, data_dir):
    edges = pq.read_table(f"{data_dir}/loaded_edges.parquet").to_pylist()
    held_out = {
        edge["source_file_name"] for edge in edges if is_held_out(edge["roof_id"])
    }
    labels_by_edge = defaultdict(set)
    planes_by_segment = defaultdict(set)
    for edge in edges:
        file_name = edge["source_file_name"]
        plane_id = edge["mounting_plane_id"]
        coords = tuple(
            edge[f"{end}_point_{axis}"] for end in ("start", "end") for axis in "xyz"
        )
        if plane_id is not None and all(map(is_finite, coords)):
            labels_by_edge[file_name, plane_id, *coords].add(
                str(edge["edge_condition"] or "").lower()
            )
            planes_by_segment[file_name, frozenset([coords[:3], coords[3:]])].add(
                plane_id
            )
    valid_labels = {"break", "hip", "none", "parapet", "ridge", "valley", "wall"}
    ground_truth = {
        k: (min(labels & valid_labels, default=None), k[0] in held_out)
        for k, labels in labels_by_edge.items()
    }
    groups = {
        k: (k[4] == k[7], len(planes_by_segment[k[0], frozenset([k[2:5], k[5:]])]) > 1)
        for k in ground_truth
    }

    rows = collect_rows(edge_conditions.predict_edge_condition(spark, data_dir))
    accuracy, baseline = check_predictions(rows, ground_truth, groups)
    assert accuracy >= baseline - 0.03


def test_material_accuracy_meets_pitch_bucket_baseline_within_tolerance(
    spark, data_dir
):
    ground_truth, groups = {}, {}
    for name, model in plain.Data(data_dir).archive.items():
        for *indices, plane in plain.get_mounting_planes(model):
            if plane is not None:
                label = (plane["roofMaterialType"] or "").strip(" ").lower()
                label = None if label in ("none", "null", "n/a", "") else label
                ground_truth[name, *indices] = label, is_held_out(model["id"])
                factor = DEGREES_PER_UNIT.get(unit(model, "angle"))
                pitch = plane["pitchAngle"]
                groups[name, *indices] = (
                    pitch * factor // 5 if factor and is_finite(pitch) else None
                )

    rows = collect_rows(materials.impute_roof_material(spark, data_dir))
    accuracy, baseline = check_predictions(rows, ground_truth, groups)
    assert accuracy >= baseline - 0.05


def test_unit_accuracy_exceeds_majority_class_baseline(spark, data_dir, given_dir):
    ground_truth = {}
    for name, model in plain.Data(data_dir).archive.items():
        length, area, angle = (
            unit(model, dimension) for dimension in ("length", "area", "angle")
        )
        is_known = {
            length,
            area,
        } <= SQUARE_METRES_PER_UNIT.keys() and angle in DEGREES_PER_UNIT
        ground_truth[(name,)] = (
            f"{length}/{area}/{angle}" if is_known else None
        ), is_held_out(model["id"])

    rows = collect_rows(missing_units.infer_missing_units(spark, data_dir))
    accuracy, baseline = check_predictions(
        rows, ground_truth, dict.fromkeys(ground_truth)
    )
    # Only this dataset's units match its measurements; the edge-case dataset uses random units.
    if data_dir == given_dir:
        assert accuracy > max(baseline, 0.95)


def test_saved_model_reproduces_predictions_without_label_leakage(
    spark, given_dir, tmp_path
):
    edges_df = table(spark, given_dir, "loaded_edges")
    expected = collect_rows(
        edge_conditions.train_and_predict_edge_conditions(
            edges_df, f"{tmp_path}/a"
        ).drop("label")
    )
    assert json.loads((tmp_path / "a" / "accuracy.json").read_text())["accuracy"] > 0.9

    corrupted_label = F.when(F.col("roof_id") % 5 == 0, "wall").otherwise(
        F.col("edge_condition")
    )
    edge_conditions.train_and_predict_edge_conditions(
        edges_df.withColumn("edge_condition", corrupted_label).repartition(5),
        f"{tmp_path}/b",
    )
    predictions_df = classifier.predict(
        classifier.load_model(f"{tmp_path}/b"),
        edge_conditions.build_edge_features(edges_df),
    )
    assert_same_rows(predictions_df.drop("label", *edge_conditions.FEATURES), expected)


@pytest.mark.parametrize("label", ["slate", None])
def test_training_with_one_or_zero_labelled_examples(spark, tmp_path, label):
    rows = [(1, label, False), (2, "thatch", True)]
    examples_df = spark.createDataFrame(
        rows, "size int, label string, held_out boolean"
    )
    predictions_df = classifier.train_and_predict(
        examples_df, ["size"], str(tmp_path), depth=2, least_leaf_share=0.0
    )
    assert [row.predicted for row in predictions_df.collect()] == [label, label]


def _k_means_cost(points: np.ndarray, clusters: np.ndarray) -> float:
    groups = (points[clusters == cluster] for cluster in set(clusters))
    return sum(group.var(axis=0).sum() * len(group) for group in groups)


def _k_means_plus_plus(points: np.ndarray, seed: int) -> np.ndarray:
    def compute_squared_distances(centers) -> np.ndarray:
        return ((points[:, None] - np.array(centers)) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centers = [rng.choice(points)]
    while len(centers) < 6:
        weights = compute_squared_distances(centers).min(axis=1)
        centers.append(rng.choice(points, p=weights / weights.sum()))
    for _ in range(100):
        clusters = compute_squared_distances(centers).argmin(axis=1)
        centers = [points[clusters == c].mean(axis=0) for c in set(clusters)]
    return clusters


def test_roof_clustering_cost_is_close_to_best_of_ten_k_means_runs(spark, data_dir):
    expected = []
    for name, model in plain.Data(data_dir).archive.items():
        pairs = [
            (p["area"], p["pitchAngle"])
            for _, _, p in plain.get_mounting_planes(model)
            if p
        ]
        valid_pairs = np.array(
            [pair for pair in pairs if all(map(is_finite, pair)) and pair[0] > 0]
        )
        area_factor = SQUARE_METRES_PER_UNIT.get(unit(model, "area"))
        angle_factor = DEGREES_PER_UNIT.get(unit(model, "angle"))
        if len(valid_pairs) and area_factor and angle_factor:
            pitch = float(np.average(valid_pairs[:, 1], weights=valid_pairs[:, 0]))
            expected.append(
                (
                    name,
                    len(valid_pairs),
                    float(valid_pairs[:, 0].sum()) * area_factor,
                    pitch * angle_factor,
                )
            )

    rows = collect_rows(shapes.cluster_roof_shapes(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected, tolerance=1e-9)
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    if rows:
        points = np.array(
            [(math.log(n), math.log(area), pitch) for _, n, area, pitch, _ in rows]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        clusters = np.array([row[4] for row in rows])
        assert set(clusters) <= set(range(6))
        best_cost = min(
            _k_means_cost(points, _k_means_plus_plus(points, seed))
            for seed in range(10)
        )
        assert _k_means_cost(points, clusters) <= 1.25 * best_cost


def test_identical_roofs_form_one_cluster(spark):
    documents_df = spark.createDataFrame(
        [make_archive_row(n, document()) for n in "abc"], TYPED_DOCUMENT_SCHEMA
    )
    assert [
        row.cluster_id for row in shapes.cluster_shapes(documents_df).collect()
    ] == [0, 0, 0]


def test_every_site_model_has_finite_score_and_unique_rank(spark, data_dir):
    rows = collect_records(outliers.unusual_model_scores(spark, data_dir).sort("rank"))
    assert [row["rank"] for row in rows] == list(
        range(1, len(plain.Data(data_dir).archive) + 1)
    )
    scores = [row["score"] for row in rows]
    assert scores == sorted(scores, reverse=True) and all(map(is_finite, scores))


def test_injected_outliers_rank_highest_and_report_reasons(spark):
    models = {
        f"plain{n}": document(
            buildings=[make_gable_building(rise=2 + n % 5 / 4, depth=8 + n % 7)]
        )
        for n in range(200)
    }
    models["wrong_units"], models["upside_down"] = document(), document()
    models["wrong_units"]["siteModel"]["units"] |= {"area": "inch", "length": "inch"}
    models["upside_down"]["siteModel"]["buildings"][0]["mountingPlanes"][0][
        "pitchAngle"
    ] = 143.0
    rows = [make_archive_row(name, model) for name, model in models.items()]
    top_df = outliers.score_models(
        spark.createDataFrame(rows, TYPED_DOCUMENT_SCHEMA)
    ).filter("rank <= 2")
    reasons = dict(top_df.select("source_file_name", "reasons").collect())
    assert reasons.keys() == {"wrong_units", "upside_down"}
    assert "steepest_pitch_degrees 143.0" in reasons["upside_down"]


def test_missing_units_rank_below_incorrect_units(spark):
    models = {
        f"plain{n}": document(buildings=[make_gable_building(depth=8 + n % 5)])
        for n in range(100)
    }
    models["bare"], models["wrong_area"] = document(), document()
    models["bare"]["siteModel"]["units"] = None
    models["wrong_area"]["siteModel"]["units"]["area"] = "inch"
    rows = [make_archive_row(name, model) for name, model in models.items()]
    top_df = outliers.score_models(
        spark.createDataFrame(rows, TYPED_DOCUMENT_SCHEMA)
    ).filter("rank <= 2")
    assert_same_rows(
        top_df.select("rank", "source_file_name"), [(1, "wrong_area"), (2, "bare")]
    )


@pytest.mark.parametrize("max_classes", [9, 2])
def test_training_keeps_label_that_is_a_minority_in_every_feature_group(
    spark, max_classes
):
    labels = ["second", "a", "b"][:max_classes]
    rows = [(0, "a")] * 3 + [(1, "b")] * 3 + [(0, "second"), (1, "second")] * 2
    examples_df = spark.createDataFrame(rows, "x int, label string")
    examples_df = examples_df.withColumn("held_out", F.lit(False))
    model = classifier.train(examples_df, ["x"], 0, 0.0, max_classes)
    assert model.stages[-1].getLabels() == labels
    # "second" is the most frequent label, but the other two outnumber it once merged into one class.
    assert (
        classifier.predict(model, examples_df).first().predicted
        == labels[max_classes == 2]
    )
