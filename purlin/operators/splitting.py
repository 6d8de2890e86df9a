"""Normalize documents of any structure into linked tables: one for the root and one per array.

Documents are processed in batches, column by column, directly into typed Arrow arrays.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purlin.functions import json_text

ROOT_TABLE = "$"
SCALAR_COLUMN = "value"
# A row's scalars are stored in one map column per type.
VALUE_TYPES = {
    "booleans": pa.bool_(),
    "integers": pa.int64(),
    "fractions": pa.float64(),
    "texts": pa.string(),
}

_ROW_SCHEMA = pa.schema(
    dict.fromkeys(["file_name", "table_path", "parent_path"], pa.string())
    | {"positions": pa.list_(pa.int32())}
    | {name: pa.map_(pa.string(), kind) for name, kind in VALUE_TYPES.items()}
)


class _TableRows(NamedTuple):
    """Rows of one table. ``places`` holds each row's file index followed by its array positions."""

    path: str
    parent: str | None
    values: list
    places: np.ndarray


class _ColumnValues(NamedTuple):
    """Values of one type at the same key path, with their row indices."""

    keys: tuple[str, ...]
    kind: type
    values: Sequence
    rows: np.ndarray


def split_into_tables(staged_df: DataFrame) -> DataFrame:
    """Return one row per document and per array element, including null elements.

    ``table_path`` names the row's table and ``parent_path`` its parent table.
    ``file_name`` and ``positions`` (one per enclosing array) form the row's key, and dropping the
    last position gives the parent's key. The ``VALUE_TYPES`` maps hold the non-null scalars outside
    nested arrays, keyed by relative path. In these paths, dots and backslashes within a key are
    backslash-escaped. Integers that overflow 64 bits are stored as strings.
    """
    return staged_df.select("file_name", "staged_text").mapInArrow(
        _split_batches, from_arrow_schema(_ROW_SCHEMA)
    )


def plain_path(escaped: Column) -> Column:
    """Unescape a relative path. The resulting dotted path may be ambiguous."""
    return F.regexp_replace(escaped, r"\\([\\.])", "$1")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_names, texts in zip(*map(json_text.few_at_a_time, batch.columns)):
            documents = list(map(json_text.parse, texts))
            root_rows = _TableRows(
                "", None, documents, np.arange(len(texts), dtype=np.int32)[:, None]
            )
            yield pa.concat_batches(
                _tables(root_rows, pa.array(file_names, pa.string()))
            )


def _tables(root_rows: _TableRows, file_names: pa.Array) -> Iterator[pa.RecordBatch]:
    stack = [root_rows]
    while stack:
        path, parent_path, values, row_keys = stack.pop()
        table_path = json_text.encodable(path[1:]) if path else ROOT_TABLE
        scalars = defaultdict(list)
        for column in _extract_columns(values):
            if column.kind is not list:
                for name, converted in _convert_scalars(column):
                    scalars[name].append(converted)
            elif elements := list(chain.from_iterable(column.values)):
                child_path = path + "".join(f".{key}" for key in column.keys) + "[]"
                stack.append(
                    _TableRows(
                        child_path,
                        table_path,
                        elements,
                        _element_positions(column, row_keys),
                    )
                )

        num_rows, depth = len(values), row_keys.shape[1] - 1
        arrays = [
            file_names.take(row_keys[:, 0]),
            *(
                pa.repeat(pa.scalar(name, pa.string()), num_rows)
                for name in (table_path, parent_path)
            ),
            pa.ListArray.from_arrays(
                np.arange(num_rows + 1) * depth, row_keys[:, 1:].ravel()
            ),
            *(
                _to_map_array(scalars[name], value_type, num_rows)
                for name, value_type in VALUE_TYPES.items()
            ),
        ]
        yield pa.record_batch(arrays, schema=_ROW_SCHEMA)


def _extract_columns(values: list) -> Iterator[_ColumnValues]:
    """Yield the scalar and array columns of the given rows, without descending into arrays."""
    stack = [((), values, np.arange(len(values)))]
    while stack:
        keys, path_values, row_indices = stack.pop()
        value_types = set(map(type, path_values))
        for value_type in value_types - {type(None)}:
            column = _ColumnValues(keys, value_type, path_values, row_indices)
            if len(value_types) > 1:
                column = _filter_column(
                    column, [type(value) is value_type for value in path_values]
                )
            if value_type is dict:
                stack += _transpose_objects(column)
            else:
                yield column


def _transpose_objects(objects: _ColumnValues) -> Iterator[tuple]:
    """Transpose objects to columns, batching those with the same keys to avoid a per-value Python loop."""
    indices_by_keys = defaultdict(list)
    for index, keys in enumerate(map(tuple, objects.values)):
        indices_by_keys[keys].append(index)
    values = defaultdict(list)
    row_indices = defaultdict(list)
    for keys, indices in indices_by_keys.items():
        group_row_indices = objects.rows[indices]
        for key, field_values in zip(
            keys, zip(*(objects.values[i].values() for i in indices))
        ):
            values[key] += field_values
            row_indices[key].append(group_row_indices)
    return (
        ((*objects.keys, key), values[key], np.concatenate(row_indices[key]))
        for key in values
    )


def _filter_column(column: _ColumnValues, mask: list[bool]) -> _ColumnValues:
    return column._replace(
        values=list(compress(column.values, mask)), rows=column.rows[mask]
    )


def _convert_scalars(column: _ColumnValues) -> Iterator[tuple[str, _ColumnValues]]:
    """Yield each target map name for a scalar column, with the values converted to that map's type."""
    if (
        column.kind is int
        and not -(2**63) <= min(column.values) <= max(column.values) < 2**63
    ):
        bigint_mask = list(map(json_text.is_bigint, column.values))
        yield "integers", _filter_column(column, bigint_mask)
        column = _filter_column(
            column, [not in_range for in_range in bigint_mask]
        )._replace(kind=json_text.LongInteger)
    map_name, convert = {
        bool: ("booleans", bool),
        int: ("integers", int),
        bytes: ("fractions", float),
        str: ("texts", json_text.encodable),
        json_text.LongInteger: ("texts", json_text.compact),
    }[column.kind]
    yield map_name, column._replace(values=list(map(convert, column.values)))


def _element_positions(
    array_column: _ColumnValues, parent_keys: np.ndarray
) -> np.ndarray:
    sizes = np.fromiter(map(len, array_column.values), np.int64)
    positions = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.column_stack(
        [parent_keys[np.repeat(array_column.rows, sizes)], positions.astype(np.int32)]
    )


def _to_map_array(
    columns: list[_ColumnValues], value_type: pa.DataType, num_rows: int
) -> pa.Array:
    def escape_path(keys: tuple[str, ...]) -> str:
        path = ".".join(
            re.sub(r"[\\.]", r"\\\g<0>", key) for key in keys or [SCALAR_COLUMN]
        )
        return json_text.encodable(path)

    paths = pa.array([escape_path(column.keys) for column in columns], pa.string())
    column_indices = np.repeat(
        np.arange(len(columns)), [len(column.rows) for column in columns]
    )
    row_indices = np.concatenate(
        [column_indices[:0], *(column.rows for column in columns)]
    )
    values = pa.array(
        list(chain.from_iterable(column.values for column in columns)), value_type
    )
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(num_rows + 1))
    return pa.MapArray.from_arrays(
        offsets, paths.take(column_indices[order]), values.take(order)
    )
