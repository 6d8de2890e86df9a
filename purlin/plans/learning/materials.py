"""Predict a plane's roof material from its pitch, size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions import sites
from purlin.functions.geometry import tilt_degrees
from purlin.functions.lists import length
from purlin.functions.units import to_degrees, to_square_metres
from purlin.functions.values import NULL_TOKENS
from purlin.operators.flatten import Documents, identity_mapping, unnest
from purlin.operators.frames import compute_once
from purlin.plans.learning.classifier import bucketize, is_held_out, train_and_predict
from purlin.sources.datasets import archive
from purlin.tables import BUILDINGS, PLANE_POSITION_KEY
from purlin.workspace import new_temp_path

MISSING_MATERIAL_TOKENS = (*NULL_TOKENS, "n/a", "")
FEATURES = ("pitch", "building_pitch", "size", "sides")

_PLANE_FIELDS = (
    "roofMaterialType",
    "area",
    "pitchAngle",
    "coordinateSystem.zAxis",
    "polygon.exteriorRing.edges.id",
)


def build_plane_features(documents: Documents) -> DataFrame:
    """Return the features, ``label`` and ``held_out`` flag for each non-null plane.

    A building usually has one roof material, chosen for its main pitch, so the building's mean
    pitch is also a feature. If a plane has no usable pitch, it is derived from the normal vector.
    """
    buildings = unnest(
        documents,
        BUILDINGS,
        {
            **identity_mapping("source_file_name", "building_index", "roof_id"),
            "units": "site_model.units",
            "planes": "building.mountingPlanes",
        },
        only=[f"building.mountingPlanes.{field}" for field in _PLANE_FIELDS],
    )
    building_pitch = to_degrees("mean_pitch", "units.angle")
    planes = (
        compute_once(
            buildings, mean_pitch=sites.mean_pitch(sites.sized(F.col("planes")))
        )
        .selectExpr("*", "posexplode(planes) AS (plane_index, plane)")
        .filter("plane IS NOT NULL")
    )
    material = F.lower(F.trim("plane.roofMaterialType"))
    pitch = F.coalesce(
        to_degrees("plane.pitchAngle", "units.angle"),
        tilt_degrees(F.col("plane.coordinateSystem.zAxis")),
    )
    return planes.select(
        *PLANE_POSITION_KEY,
        F.when(~material.isin(*MISSING_MATERIAL_TOKENS), material).alias("label"),
        is_held_out().alias("held_out"),
        bucketize(pitch, 0, 90, 36).alias("pitch"),
        bucketize(building_pitch, 0, 90, 18).alias("building_pitch"),
        bucketize(F.log2(to_square_metres("plane.area", "units.area")), 0, 8, 8).alias(
            "size"
        ),
        F.least(length("plane.polygon.exteriorRing.edges"), F.lit(5)).alias("sides"),
    )


def train_and_predict_materials(documents: Documents, model_dir: str) -> DataFrame:
    """Train and save the model, and predict the material of every plane."""
    return train_and_predict(
        build_plane_features(documents),
        FEATURES,
        model_dir,
        depth=6,
        least_leaf_share=0.01,
    )


def impute_roof_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the material of every archived plane, labelled or not."""
    return train_and_predict_materials(
        archive(spark, data_dir), new_temp_path(spark, "material-model")
    )
