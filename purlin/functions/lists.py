"""Array expressions that operate within a single row and need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def length(items: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def count_non_null(items: Column | str) -> Column:
    """Count the non-null elements, returning 0 for a null array."""
    return length(F.array_compact(items)).cast("long")


def flatten_non_null(arrays: Column | str) -> Column:
    """Flatten an array of arrays in order, skipping null inner arrays and null elements."""
    return F.array_compact(F.flatten(F.array_compact(arrays)))


def median(numbers: Column | str) -> Column:
    """Return the upper median of the non-null numbers, or null if there are none."""
    wrapped_sorted = F.array(F.sort_array(F.array_compact(numbers)))
    return F.transform(
        wrapped_sorted, lambda items: F.get(items, F.shiftright(length(items), 1))
    )[0]


def total(numbers: Column | str) -> Column:
    """Sum the non-null numbers in array order, returning null if there are none."""
    return F.aggregate(
        numbers,
        F.lit(None).cast("double"),
        lambda acc, x: F.coalesce(acc + x, acc, x),
    )
