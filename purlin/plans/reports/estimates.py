"""Single-pass approximate profiling with mergeable sketches. Only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.units import to_degrees, to_square_metres
from purlin.operators.profile import profile_columns
from purlin.plans.reports.measures import ANGLE_UNIT, AREA_UNIT, with_roof_columns
from purlin.sources.datasets import read_loaded_tables, table

# 2**15 HyperLogLog buckets give a standard error of 0.6%.
LOG2_BUCKETS = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (1, 25, 50, 75, 99)
HOT_KEY_THRESHOLD = 0.01


def estimate_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row and null counts and an approximate non-null distinct count per column."""
    hash_expr = "CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END"
    return profile_columns(
        tables,
        row_count="count(*)",
        null_count="count(*) - count({column})",
        distinct_estimate=f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {LOG2_BUCKETS}))",
    ).drop("column_position")


def estimate_plane_quantiles(
    planes: DataFrame, roofs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of plane area (square metres) and pitch (degrees) per source system."""
    source_col = "external_site_model_source_id"
    values = (
        with_roof_columns(planes, roofs, source_col, AREA_UNIT, ANGLE_UNIT)
        .select(
            source_col,
            to_square_metres("area", AREA_UNIT).alias("area_m2"),
            to_degrees("pitch_angle", ANGLE_UNIT).alias("pitch_degrees"),
        )
        .unpivot(source_col, None, "measure", "value")
        .filter("value IS NOT NULL")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = values.groupBy(source_col, "measure").agg(
        F.lit(list(percentiles)).alias("percent"),
        F.count("*").alias("value_count"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "estimate"
        ),
    )
    return sketches.select(
        source_col,
        "measure",
        "value_count",
        F.inline(F.arrays_zip("percent", "estimate")),
    ).select(sketches.columns)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], threshold: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find values of bigint columns that occur in at least a ``threshold`` fraction of rows.

    Values below half the threshold are never returned. The frequent-items sketch tracks 100 times
    the maximum number of hot keys, which keeps its error well within the ``threshold / 4`` margin
    on either side of the cutoff.
    """
    top_k = math.ceil(2 / threshold)
    sketches = profile_columns(
        {"rows": df.select(*columns)},
        row_count="count(*)",
        frequent=f"approx_top_k({{column}}, {top_k}, {50 * top_k})",
    )
    return (
        sketches.selectExpr("*", "inline(frequent) AS (key_value, row_estimate)")
        .filter(F.isnotnull("key_value"))
        .filter(F.col("row_estimate") >= 0.75 * threshold * F.col("row_count"))
        .select("column_name", "key_value", "row_estimate")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column in the loaded tables, to find candidate keys."""
    return estimate_distinct_counts(read_loaded_tables(spark, data_dir))


def approx_plane_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate area and pitch quantiles of the loaded planes, to set validation thresholds."""
    planes, roofs = (
        table(spark, data_dir, name) for name in ("loaded_planes", "loaded_roofs")
    )
    return estimate_plane_quantiles(planes, roofs)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in the loaded edges that are frequent enough to cause join skew."""
    id_columns = ["roof_id", "mounting_plane_id", "polygon_exterior_ring_edge_id"]
    return find_hot_keys(table(spark, data_dir, "loaded_edges"), id_columns)
