"""Infer a document's units from its numeric values, so models without units can be measured."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions import sites
from purlin.functions.geometry import ring_area, tilt_degrees
from purlin.functions.lists import median
from purlin.functions.units import DEGREES_PER_UNIT, METRES_PER_UNIT
from purlin.functions.values import finite
from purlin.operators.flatten import Documents, scan
from purlin.operators.frames import compute_once
from purlin.plans.learning.classifier import bucketize, is_held_out, train_and_predict
from purlin.sources.datasets import archive
from purlin.workspace import new_temp_path

FEATURES = ("area_ratio", "pitch_ratio", "size")

_KNOWN_UNITS = {
    "length": METRES_PER_UNIT,
    "area": METRES_PER_UNIT,
    "angle": DEGREES_PER_UNIT,
}
_PLANE_FIELDS = (
    "area",
    "pitchAngle",
    "coordinateSystem.zAxis",
    "polygon.exteriorRing.edges.startPoint",
    "polygon.exteriorRing.edges.endPoint",
)


def build_unit_features(documents: Documents) -> DataFrame:
    """Return each document's features, ``held_out`` flag and ``label`` (e.g. inch/foot/degree).

    The ratio of stated area to polygon area relates the area unit to the length unit, and the ratio
    of stated pitch to the normal's tilt identifies the angle unit. The largest polygon area gives
    the absolute scale, since roof sizes vary far less than the difference between feet and metres.
    """
    fields = ("source_file_name", "roof_id", "site_model.units")
    df = scan(documents, *fields, *sites.plane_fields(*_PLANE_FIELDS))

    def measure_plane(plane: Column) -> Column:
        return F.struct(
            plane["area"].alias("stated"),
            ring_area(plane["polygon"]["exteriorRing"]["edges"]).alias("outline"),
            plane["pitchAngle"].alias("pitch"),
            tilt_degrees(plane["coordinateSystem"]["zAxis"]).alias("tilt"),
        )

    def median_log2(value_fn: Callable[[Column], Column]) -> Column:
        return median(
            F.transform("planes", lambda plane: finite(F.log2(value_fn(plane))))
        )

    log_features = compute_once(
        compute_once(df, planes=F.transform(sites.planes(), measure_plane)),
        area_ratio=median_log2(
            lambda plane: F.try_divide(plane["stated"], plane["outline"])
        ),
        pitch_ratio=median_log2(
            lambda plane: F.try_divide(plane["pitch"], plane["tilt"])
        ),
        size=F.log2(F.array_max("planes.outline")),
    )
    units = [F.lower(f"site_model.units.{kind}") for kind in _KNOWN_UNITS]
    valid_units = [
        F.when(unit.isin(*names), unit)
        for unit, names in zip(units, _KNOWN_UNITS.values())
    ]
    return log_features.select(
        "source_file_name",
        F.concat(
            valid_units[0], F.lit("/"), valid_units[1], F.lit("/"), valid_units[2]
        ).alias("label"),
        is_held_out().alias("held_out"),
        # Offset the bounds by 0.5 to centre the most common ratio, 1, in its bucket.
        bucketize(F.col("area_ratio"), -12.5, 12.5, 25).alias("area_ratio"),
        bucketize(F.col("pitch_ratio"), -8.5, 8.5, 17).alias("pitch_ratio"),
        bucketize(F.col("size"), 0, 24, 48).alias("size"),
    )


def train_and_predict_units(documents: Documents, model_dir: str) -> DataFrame:
    """Train and save the classifier, then predict the units of every document."""
    return train_and_predict(
        build_unit_features(documents),
        FEATURES,
        model_dir,
        depth=6,
        least_leaf_share=0.002,
    )


def infer_missing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the length, area and angle units of every archived site model, stated or not."""
    return train_and_predict_units(
        archive(spark, data_dir), new_temp_path(spark, "unit-model")
    )
