"""Expressions over the ``site_model`` column of typed documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from purlin.functions.lists import flatten_non_null, count_non_null, length, total
from purlin.functions.values import finite, is_finite
from purlin.tables import OBSTRUCTIONS, PLANES


def plane_fields(*names: str) -> list[str]:
    """Return the paths a scan must read for ``planes()`` to include the given fields."""
    return [f"{PLANES.field}.{name}" for name in names]


def planes() -> Column:
    """Return all buildings' non-null planes in document order; null if ``buildings`` is null."""
    return flatten_non_null(PLANES.field)


def plane_count() -> Column:
    """Count the non-null planes."""
    return length(planes()).cast("long").alias("plane_count")


def obstruction_count() -> Column:
    """Count the non-null obstructions."""
    return count_non_null(OBSTRUCTIONS.field).alias("obstruction_count")


def sized(plane_array: Column) -> Column:
    """Filter to planes with a finite, positive area."""
    return F.filter(plane_array, lambda plane: finite(plane["area"]) > 0)


def filter_finite_pitch(plane_array: Column) -> Column:
    """Filter to planes with a finite pitch."""
    return F.filter(plane_array, lambda plane: is_finite(plane["pitchAngle"]))


def mean_pitch(positive_area_planes: Column) -> Column:
    """Return the area-weighted mean of the finite pitches in the document's unit; null if none."""
    valid_planes = filter_finite_pitch(positive_area_planes)
    weighted_pitches = F.transform(
        valid_planes, lambda plane: plane["area"] * plane["pitchAngle"]
    )
    return total(weighted_pitches) / total(valid_planes["area"])
