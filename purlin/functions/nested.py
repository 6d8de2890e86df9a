"""Nested schema traversal, schema pruning and schema-driven expressions.

A path joins keys with dots and appends ``[]`` for array elements: ``siteModel.buildings``
is an array and ``siteModel.buildings[]`` is a building.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from purlin.functions.sql import let, literal


def type_name(data_type: DataType) -> str:
    """Return ``struct``, ``array`` or the SQL name of a scalar type."""
    return data_type.simpleString().partition("<")[0]


def typed_paths(
    data_type: DataType, path: str | None = None
) -> Iterator[tuple[str, DataType]]:
    """Yield every path below the root with its type, parents first."""
    if path is not None:
        yield path, data_type
    if isinstance(data_type, ArrayType):
        yield from typed_paths(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            child_path = field.name if path is None else f"{path}.{field.name}"
            yield from typed_paths(field.dataType, child_path)


def leaves(data_type: DataType, path: str | None = None) -> list[tuple[str, DataType]]:
    """Return the path and type of every scalar leaf."""
    paths = typed_paths(data_type, path)
    return [pair for pair in paths if not isinstance(pair[1], StructType | ArrayType)]


def prune(data_type: DataType, fields: Iterable[str]) -> DataType:
    """Prune a schema to the given fields, written as dotted paths without ``[]`` for arrays."""
    fields = list(fields)
    if "" in fields:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune(data_type.elementType, fields))
    subpaths: dict[str, list[str]] = {}
    for name, _, subpath in (field.partition(".") for field in fields):
        subpaths.setdefault(name, []).append(subpath)
    return StructType(
        [
            StructField(field.name, prune(field.dataType, subpaths[field.name]))
            for field in data_type
            if field.name in subpaths
        ]
    )


def prune_to_arrays(data_type: DataType) -> DataType:
    """Prune a schema to its arrays and the structs that contain them."""
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_to_arrays(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(field.name, prune_to_arrays(field.dataType))
            for field in data_type
            if any(
                isinstance(dtype, ArrayType)
                for _, dtype in typed_paths(field.dataType, "")
            )
        ]
    )


def leaf_counts(column: str, schema: StructType) -> Column:
    """Count the struct's non-null values at each leaf, in ``leaves(schema)`` order."""

    def build_counts(values: str, data_type: DataType) -> str:
        non_null = f"filter({values}, value -> value IS NOT NULL)"
        if isinstance(data_type, StructType):
            counts = [
                build_counts(f"{values}.{field.name}", field.dataType)
                for field in data_type
            ]
            return f"concat({', '.join(counts)})" if counts else "array_repeat(0, 0)"
        if isinstance(data_type, ArrayType):
            return let(
                "elements",
                f"flatten({non_null})",
                build_counts("elements", data_type.elementType),
            )
        return f"array(size({non_null}))"

    struct, schema = _to_sql_addressable(column, schema)
    return F.expr(let("roots", f"array({struct})", build_counts("roots", schema)))


def any_text_matches(
    column: str, schema: StructType, pattern: str, key_predicate: Callable[[str], str]
) -> Column:
    """Return whether any string in the struct matches a regular expression; never null.

    A match counts only if the SQL condition returned by ``key_predicate`` for its key holds. Each
    condition is evaluated at most once, after a single pass builds a bitmask of the matching keys.
    """
    key_bits: dict[str, int] = {}

    def build_mask(
        value: str, data_type: DataType, original_type: DataType, key: str
    ) -> str:
        if isinstance(data_type, StructType):
            masks = (
                build_mask(
                    f"{value}.{field.name}",
                    field.dataType,
                    original.dataType,
                    original.name,
                )
                for field, original in zip(data_type, original_type)
            )
            return " | ".join(filter(None, masks))
        if isinstance(data_type, ArrayType):
            element_mask = build_mask(
                "element", data_type.elementType, original_type.elementType, key
            )
            array_mask = (
                f"aggregate({value}, 0L, (mask, element) -> mask | {element_mask})"
            )
            return element_mask and f"coalesce({array_mask}, 0L)"
        if not isinstance(data_type, StringType):
            return ""
        bit = key_bits.setdefault(key, 1 << len(key_bits) % 63)
        return f"if({value} RLIKE {literal(pattern)}, {bit}L, 0L)"

    struct, sql_schema = _to_sql_addressable(column, schema)
    mask = let("root", struct, build_mask("root", sql_schema, schema, "") or "0L")
    condition = " OR ".join(
        f"((keys & {bit}L) > 0 AND {key_predicate(key)})"
        for key, bit in key_bits.items()
    )
    return F.expr(let("keys", mask, condition or "false"))


def _to_sql_addressable(column: str, schema: StructType) -> tuple[str, StructType]:
    """Return a struct expression and schema whose fields can all be referenced in SQL.

    Document keys may contain any character or differ only in case. A struct with such keys is cast
    to a schema with positional field names.
    """
    structs = [
        dtype for _, dtype in typed_paths(schema, "") if isinstance(dtype, StructType)
    ]
    if all(map(_has_plain_names, structs)):
        return column, schema
    positional_schema = _with_positional_names(schema)
    return f"CAST({column} AS {positional_schema.simpleString()})", positional_schema


def _has_plain_names(struct: StructType) -> bool:
    identifiers = {
        name.lower() for name in struct.names if name.isascii() and name.isidentifier()
    }
    return len(identifiers) == len(struct)


def _with_positional_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_positional_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f"f{i}", _with_positional_names(field.dataType))
                for i, field in enumerate(data_type)
            ]
        )
    return data_type
