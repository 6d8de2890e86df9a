"""Geometry expressions for points (structs of x, y and z) and rings (arrays of edges).

The z axis points up. Coordinates are compared exactly, and -0.0 equals 0.0.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from purlin.functions.lists import length
from purlin.functions.values import is_finite

INCOMPLETE = "incomplete"
OPEN = "open"
CLOSED = "closed"


def is_finite_point(point: Column, axes: str = "xyz") -> Column:
    """Return whether the point has a finite coordinate on every given axis; never null."""
    return reduce(and_, (is_finite(point[axis]) for axis in axes))


def norm(*components: Column) -> Column:
    """Return the Euclidean norm of a vector, avoiding overflow from squaring its components."""
    return reduce(F.hypot, components)


def distance(start: Column, end: Column) -> Column:
    """Return the Euclidean distance between two 3D points."""
    return norm(*(end[axis] - start[axis] for axis in "xyz"))


def ring_status(edges: Column) -> Column:
    """Classify a ring as ``incomplete``, ``closed`` or ``open``.

    A ring is incomplete if it has fewer than three edges or a non-finite point. Otherwise it is
    closed if every edge ends where the next one starts, and open if not.
    """
    is_complete = (length(edges) >= 3) & F.forall(
        F.concat(edges["startPoint"], edges["endPoint"]),
        lambda point: is_finite_point(point),
    )
    return (
        F.when(~is_complete, INCOMPLETE)
        .when(edges["endPoint"] == _rotate_left(edges["startPoint"]), CLOSED)
        .otherwise(OPEN)
    )


def signed_area(edges: Column, u_axis: str = "x", v_axis: str = "y") -> Column:
    """Return the area of a closed ring projected onto two axes; positive if counter-clockwise."""

    def add_shoelace_term(acc: Column, edge: Column) -> Column:
        start, end = edge["startPoint"], edge["endPoint"]
        return acc + (start[u_axis] * end[v_axis] - start[v_axis] * end[u_axis])

    return F.aggregate(edges, F.lit(0.0), add_shoelace_term) / 2


def ring_area(edges: Column) -> Column:
    """Return a ring's 3D area from its three projections; null unless the ring is closed."""
    projected_areas = (signed_area(edges, *axes) for axes in ("yz", "zx", "xy"))
    return F.when(ring_status(edges) == CLOSED, norm(*projected_areas))


def polygon_contains(vertices: Column, x: Column, y: Column) -> Column:
    """Return whether a polygon contains a point in the xy plane, using the even-odd rule."""

    def crosses_ray(start: Column, end: Column) -> Column:
        fraction = F.try_divide(y - start["y"], end["y"] - start["y"])
        spans_y = (start["y"] > y) != (end["y"] > y)
        return spans_y & (x < start["x"] + fraction * (end["x"] - start["x"]))

    crossings = F.array_remove(
        F.zip_with(vertices, _rotate_left(vertices), crosses_ray), False
    )
    return F.size(crossings) % 2 == 1


def tilt_degrees(normal: Column) -> Column:
    """Return the angle from the +z axis, 0 to 180; null for a zero or non-finite vector."""
    xy_norm = F.hypot(normal["x"], normal["y"])
    has_direction = is_finite_point(normal) & ((xy_norm > 0) | (normal["z"] != 0))
    return F.when(has_direction, F.degrees(F.atan2(xy_norm, normal["z"])))


def heading_degrees(vector: Column) -> Column:
    """Return the clockwise angle from the +y axis; null if (x, y) is zero or non-finite."""
    x, y = vector["x"], vector["y"]
    return F.when(
        is_finite_point(vector, "xy") & ((x != 0) | (y != 0)), F.degrees(F.atan2(x, y))
    )


def angular_difference(first: Column, second: Column) -> Column:
    """Return the smallest angle between two headings, 0 to 180 degrees."""
    delta = F.abs(first - second) % 360
    return F.least(delta, 360 - delta)


def _rotate_left(items: Column) -> Column:
    """Rotate an array left by one position, moving the first element to the end."""
    return F.concat(F.slice(items, F.lit(2), length(items)), F.slice(items, 1, 1))
