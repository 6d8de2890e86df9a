"""Compare results as multisets of rows, with a floating-point tolerance."""

import math
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result) -> list[tuple]:
    """Collect the rows of a Spark DataFrame, Arrow table or iterable as tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    if len(actual) == len(expected) and all(
        _values_match(left, right, tolerance)
        for pair in zip(actual, expected)
        for left, right in zip(*pair, strict=True)
    ):
        return
    actual_keys = set(map(_row_sort_key, actual))
    expected_keys = set(map(_row_sort_key, expected))
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}\n"
        f"unexpected: {[row for row in actual if _row_sort_key(row) not in expected_keys][:3]}\n"
        f"missing: {[row for row in expected if _row_sort_key(row) not in actual_keys][:3]}"
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        v.isoformat() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    return repr(non_floats), *(
        f"{v + 0.0:.7e}" if type(v) is float else "" for v in row
    )


def _values_match(left, right, tolerance: float) -> bool:
    if type(left) is float and type(right) is float:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
