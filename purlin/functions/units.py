"""Conversions from a document's units. Unit names are case-insensitive and are not trimmed."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from purlin.functions.values import finite

# Supported units. An area unit is the square of the length unit of the same name.
METRES_PER_UNIT = {"inch": 0.0254, "foot": 0.3048, "meter": 1.0}
DEGREES_PER_UNIT = {"degree": 1.0, "radian": 180 / math.pi}


def _conversion_factor(unit: Column | str, factors: Mapping[str, float]) -> Column:
    factor_map = F.create_map(
        *(F.lit(part) for entry in factors.items() for part in entry)
    )
    return F.try_element_at(factor_map, F.lower(unit))


def square_metres_per(unit: Column | str) -> Column:
    """Return the square metres per square ``unit``; null for an unknown unit."""
    return _conversion_factor(
        unit, {name: metres * metres for name, metres in METRES_PER_UNIT.items()}
    )


def to_metres(length: Column | str, unit: Column | str) -> Column:
    """Convert a length to metres; null if it is not finite or its unit is unknown."""
    return finite(length) * _conversion_factor(unit, METRES_PER_UNIT)


def to_square_metres(area: Column | str, unit: Column | str) -> Column:
    """Convert an area to square metres; null if it is not finite or its unit is unknown."""
    return finite(area) * square_metres_per(unit)


def to_degrees(angle: Column | str, unit: Column | str) -> Column:
    """Convert an angle to degrees without wrapping; null if non-finite or its unit is unknown."""
    return finite(angle) * _conversion_factor(unit, DEGREES_PER_UNIT)
