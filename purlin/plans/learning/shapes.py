"""Cluster site models into roof types by complexity, size and pitch."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions import sites
from purlin.functions.lists import total
from purlin.functions.units import to_degrees, to_square_metres
from purlin.operators.flatten import Documents, scan
from purlin.operators.frames import compute_once
from purlin.sources.datasets import archive
from purlin.workspace import checkpoint, run_concurrently

NUM_CLUSTERS = 6
NUM_RESTARTS = 10
CELLS_PER_STDDEV = 32

_FEATURES = ("ln(plane_count)", "ln(area_m2)", "mean_pitch_degrees")
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def build_shape_features(documents: Documents) -> DataFrame:
    """Return plane count, area and mean pitch per document with known units and a usable plane."""
    fields = (
        "source_file_name",
        "site_model.units",
        *sites.plane_fields("area", "pitchAngle"),
    )
    df = compute_once(
        scan(documents, *fields),
        used=sites.filter_finite_pitch(sites.sized(sites.planes())),
    )
    df = compute_once(
        df, area=total("used.area"), pitch=sites.mean_pitch(F.col("used"))
    )
    return df.select(
        "source_file_name",
        F.size("used").cast("long").alias("plane_count"),
        to_square_metres("area", "site_model.units.area").alias("area_m2"),
        to_degrees("pitch", "site_model.units.angle").alias("mean_pitch_degrees"),
    ).dropna()


def cluster_shapes(documents: Documents, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a k-means ``cluster_id`` to ``build_shape_features`` rows, using standardized features.

    Documents are first aggregated into a fine grid. k-means then iterates over the weighted cells,
    whose number does not grow with the data, so multiple restarts are cheap.
    """
    shapes = checkpoint(build_shape_features(documents))
    if shapes.isEmpty():
        return shapes.withColumn("cluster_id", F.lit(0))
    points = shapes.withColumn("point", _standardize_features(shapes))
    centroid = F.array(*(F.avg(F.col("point")[i]) for i in range(len(_FEATURES))))
    cells = checkpoint(
        points.groupBy(
            F.transform("point", lambda value: F.floor(value * CELLS_PER_STDDEV))
        )
        .agg(array_to_vector(centroid).alias("features"), F.count("*").alias("weight"))
        .select("features", "weight")
    )

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct cells than clusters.
        options = {
            "weightCol": "weight",
            "predictionCol": "cluster_id",
            "solver": "row",
        }
        return KMeans(k=num_clusters, tol=0.02, seed=seed, **options).fit(cells)

    models = run_concurrently(shapes.sparkSession, fit, range(NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(
        points.withColumn("features", array_to_vector("point"))
    )
    return clustered.drop("point", "features")


def _standardize_features(shapes: DataFrame) -> Column:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    stats = shapes.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in _FEATURES)
    ).first()
    return F.array(
        *(
            (
                F.coalesce((F.expr(feature) - mean) / stddev, F.lit(0.0))
                if stddev and stddev > _MIN_STDDEV
                else F.lit(0.0)
            )
            for feature, (mean, stddev) in zip(_FEATURES, stats)
        )
    )


def cluster_roof_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archived site models into six roof types."""
    return cluster_shapes(archive(spark, data_dir))
