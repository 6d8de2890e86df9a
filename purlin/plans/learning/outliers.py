"""Rank site models by outlier score to find defects that no validation rule covers yet.

Each measure of a model is compared with its empirical distribution over all models. Its surprisal
is the negative log of the fraction of models that are at least as extreme, and the score is the sum
of the surprisals (based on Li et al., "ECOD", 2022). The method is non-parametric, handles both
counts and continuous values, and shows which measures contribute most to the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purlin.functions import sites
from purlin.functions.geometry import norm, tilt_degrees
from purlin.functions.lists import count_non_null, length, total
from purlin.functions.units import to_degrees, to_metres, to_square_metres
from purlin.functions.values import finite, is_finite
from purlin.operators.flatten import Documents, scan
from purlin.operators.frames import compute_once
from purlin.operators.keyed import lookup_join
from purlin.operators.ordering import with_rank
from purlin.sources.datasets import archive
from purlin.tables import BUILDINGS, OBSTRUCTIONS
from purlin.workspace import checkpoint

MAX_REASONS = 3
# Values are binned on a logarithmic scale with steps of about 3%. The full range of finite doubles
# spans fewer than 50,000 bins, which bounds the size of the histogram table.
_BINS_PER_LOG_UNIT = 32
_PLANE_FIELDS = (
    "id",
    "area",
    "pitchAngle",
    "azimuthAngle",
    "centroid",
    "coordinateSystem.zAxis",
    "polygon.exteriorRing.edges.id",
)


def compute_model_measures(documents: Documents) -> DataFrame:
    """Return a map of unit-independent ``measures`` for each document.

    Measures that cannot be computed are replaced by a single count. They tend to be null together,
    when planes or units are missing, and would otherwise rank all such models above those with
    undiscovered defects.
    """
    df = scan(
        documents,
        "source_file_name",
        "roof_id",
        "site_model.units",
        f"{OBSTRUCTIONS.field}.id",
        *sites.plane_fields(*_PLANE_FIELDS),
    )
    units = F.col("site_model.units")

    def measure_plane(plane: Column) -> Column:
        pitch = to_degrees(plane["pitchAngle"], units["angle"])
        stated_sum = plane["area"] + plane["pitchAngle"] + plane["azimuthAngle"]
        return F.struct(
            plane["id"].alias("id"),
            plane["centroid"].alias("centroid"),
            to_square_metres(plane["area"], units["area"]).alias("area"),
            pitch.alias("pitch"),
            F.abs(pitch - tilt_degrees(plane["coordinateSystem"]["zAxis"])).alias(
                "pitch_error"
            ),
            length(plane["polygon"]["exteriorRing"]["edges"]).alias("sides"),
            (~is_finite(stated_sum)).cast("double").alias("lacks_value"),
        )

    def extent(axis: str) -> Column:
        return F.array_max(f"planes.centroid.{axis}") - F.array_min(
            f"planes.centroid.{axis}"
        )

    plane_count = length("planes")
    measures = {
        "plane_count": plane_count,
        "planes_per_building": F.try_divide(
            plane_count, count_non_null(BUILDINGS.field)
        ),
        "obstructions_per_plane": F.try_divide(sites.obstruction_count(), plane_count),
        "smallest_plane_m2": F.array_min("planes.area"),
        "largest_plane_m2": F.array_max("planes.area"),
        "steepest_pitch_degrees": F.array_max("planes.pitch"),
        "worst_pitch_error_degrees": F.array_max("planes.pitch_error"),
        "site_width_m": to_metres(norm(extent("x"), extent("y")), units["length"]),
        "site_height_m": to_metres(extent("z"), units["length"]),
        "fewest_sides": F.array_min("planes.sides"),
        "most_sides": F.array_max("planes.sides"),
        "repeated_plane_ids": plane_count - length(F.array_distinct("planes.id")),
        "planes_lacking_values": total("planes.lacks_value"),
    }
    values = F.array(*(value.cast("double") for value in measures.values()))
    measure_map = F.map_from_arrays(F.lit(list(measures)), F.transform(values, finite))
    df = compute_once(df, planes=F.transform(sites.planes(), measure_plane))
    df = compute_once(
        df, known=F.map_filter(measure_map, lambda _, value: value.isNotNull())
    )
    missing_count_map = F.create_map(
        F.lit("missing_measures"), float(len(measures)) - F.size("known")
    )
    return df.select(
        "source_file_name",
        "roof_id",
        F.map_concat("known", missing_count_map).alias("measures"),
    )


def score_models(documents: Documents) -> DataFrame:
    """Return each document's outlier ``score``, ``rank`` (1 is highest) and top ``reasons``."""
    binned = (
        checkpoint(compute_model_measures(documents))
        .selectExpr(
            "source_file_name", "roof_id", "explode(measures) AS (measure, value)"
        )
        .withColumn(
            "bin",
            F.rint(F.signum("value") * F.log1p(F.abs("value")) * _BINS_PER_LOG_UNIT),
        )
    )
    reason = F.concat_ws(" ", "measure", F.round("value", 2).cast("string"))
    # Sorting also makes the summation order deterministic, so identical models score identically.
    scored = (
        lookup_join(
            binned, F.broadcast(_compute_tail_surprisal(binned)), ["measure", "bin"]
        )
        .groupBy("source_file_name", "roof_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("surprise", reason.alias("reason"))), asc=False
            )
        )
        .toDF("source_file_name", "roof_id", "findings")
        .select(
            "source_file_name",
            "roof_id",
            total("findings.surprise").alias("score"),
            F.array_join(F.slice("findings.reason", 1, MAX_REASONS), ", ").alias(
                "reasons"
            ),
        )
    )
    return with_rank(checkpoint(scored), [F.desc("score"), "source_file_name"], "rank")


def _compute_tail_surprisal(binned: DataFrame) -> DataFrame:
    """Compute the negative log of the empirical tail probability for each measure and bin."""
    measure_window = Window.partitionBy("measure")
    tail_counts = (
        F.sum("count").over(measure_window.orderBy(order("bin")))
        for order in (F.asc, F.desc)
    )
    # Two-sided probability: double the smaller tail, so a value at the median scores zero.
    tail_probability = F.least(
        2 * F.least(*tail_counts) / F.sum("count").over(measure_window), F.lit(1.0)
    )
    return (
        binned.groupBy("measure", "bin")
        .count()
        .select("measure", "bin", F.abs(F.log(tail_probability)).alias("surprise"))
    )


def unusual_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all archived site models for inspection, by descending outlier score."""
    return score_models(archive(spark, data_dir))
