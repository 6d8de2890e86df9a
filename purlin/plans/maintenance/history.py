"""Track changes to installations and roofs between consecutive site models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from purlin.functions.values import parse_utc_timestamp, utc_date
from purlin.operators.flatten import Documents, identity_mapping, unnest
from purlin.operators.keyed import max_row_per_key
from purlin.operators.ordering import with_previous
from purlin.sources.datasets import archive
from purlin.tables import PLANE_POSITION_KEY, PLANES

_COMPARED_FIELDS = ("area", "pitchAngle", "azimuthAngle", "roofMaterialType")


def build_installation_periods(documents: Documents) -> DataFrame:
    """Build contiguous validity periods (SCD Type 2) of each installation's roof and version.

    Two passes avoid putting a whole installation in one window partition. Periods are first built
    within each day, which has at most one model per second; then only each day's first and last
    periods are merged across days.
    """
    fields = identity_mapping(
        "installation_id", "roof_id", "version", "source_file_name", "date_created"
    )
    models = (
        unnest(documents, None, fields)
        .withColumn("valid_from", parse_utc_timestamp())
        .drop("date_created")
        .dropna(subset=["installation_id", "valid_from"])
    )
    deduplicated = max_row_per_key(
        models, ["installation_id", "valid_from"], ["source_file_name"]
    )
    daily_periods = _merge_periods(
        deduplicated.withColumns(
            {
                "block": utc_date("valid_from"),
                "valid_to": F.lit(None).cast("timestamp"),
                "model_count": F.lit(1),
            }
        )
    )
    is_interior_period = (F.col("period") > 1) & F.isnotnull("valid_to")
    periods = _merge_periods(
        daily_periods.withColumn("block", F.when(is_interior_period, F.col("block")))
    )
    return periods.select(
        "installation_id",
        "valid_from",
        "valid_to",
        "roof_id",
        "version",
        "source_file_name",
        "model_count",
        F.isnull("valid_to").alias("is_current"),
    )


def _merge_periods(periods: DataFrame) -> DataFrame:
    """Per block, close each open period at the next, or merge them if roof and version match."""
    window = Window.partitionBy("installation_id", "block").orderBy("valid_from")
    state = F.struct("roof_id", "version")
    previous_open_state = F.lag(F.when(F.isnull("valid_to"), state)).over(window)
    return (
        periods.withColumns(
            {
                "starts": ~previous_open_state.eqNullSafe(state),
                "ends_at": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn("period", F.count_if("starts").over(window))
        .groupBy("installation_id", "block", "period", "roof_id", "version")
        .agg(
            F.min_by("source_file_name", "valid_from").alias("source_file_name"),
            F.max_by("ends_at", "valid_from").alias("valid_to"),
            F.min("valid_from").alias("valid_from"),
            F.sum("model_count").alias("model_count"),
        )
    )


def detect_plane_changes(documents: Documents) -> DataFrame:
    """Return the planes added, removed or changed between consecutive models of each roof.

    Planes are matched by id. For duplicate ids, the first occurrence in the document is used.
    """
    models = (
        unnest(
            documents,
            None,
            identity_mapping("roof_id", "source_file_name", "date_created"),
        )
        .select(
            "roof_id", parse_utc_timestamp().alias("created_at"), "source_file_name"
        )
        .withColumn("file", F.col("source_file_name"))
        .dropna()
    )
    model_pairs = with_previous(
        models, "roof_id", ["created_at", "source_file_name"], "file", "previous_file"
    )
    exploded_pairs = model_pairs.filter("previous_file IS NOT NULL").withColumn(
        "file", F.explode(F.array("source_file_name", "previous_file"))
    )
    columns = {
        **identity_mapping(*PLANE_POSITION_KEY),
        **{name: f"plane.{name}" for name in ("id", *_COMPARED_FIELDS)},
    }
    planes = (
        unnest(documents, PLANES, columns)
        .filter("id IS NOT NULL")
        .withColumnsRenamed({"source_file_name": "file", "id": "mounting_plane_id"})
    )

    values = F.struct(*_COMPARED_FIELDS)
    position = F.struct("building_index", "plane_index")
    is_old = F.col("file") == F.col("previous_file")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    group_keys = ["source_file_name", "mounting_plane_id", "roof_id", "previous_file"]
    return (
        planes.join(exploded_pairs, "file")
        .groupBy(group_keys)
        .agg(
            F.min_by(values, F.when(is_old, position)).alias("old"),
            F.min_by(values, F.when(~is_old, position)).alias("new"),
        )
        .filter("NOT old <=> new")
        .select(
            *group_keys,
            change_type.alias("change"),
            F.col("old.area").alias("old_area"),
            F.col("new.area").alias("new_area"),
        )
    )


def installation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each installation's archived roof models."""
    return build_installation_periods(archive(spark, data_dir))


def plane_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planes that differ between consecutive archived models of a roof."""
    return detect_plane_changes(archive(spark, data_dir))
