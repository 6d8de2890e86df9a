"""Detect schema drift in staged documents: undeclared or missing keys, and type mismatches."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from purlin.functions import json_text
from purlin.functions.strict_json import is_flawless, is_json_object
from purlin.operators.enforce import matches_type
from purlin.schema import DOCUMENT_SCHEMA

UNDECLARED, ABSENT = "undeclared", "absent"


def detect_key_drift(
    staged: DataFrame,
    schema: StructType = DOCUMENT_SCHEMA,
    columns: Sequence[str] = ("path", "drift"),
) -> DataFrame:
    """Find the keys in each document that are undeclared, or declared but missing from an object.

    Returns one row per document and distinct value of the added ``columns``, which are chosen from
    ``parent`` (the object's path, null for the root), ``key``, ``drift`` and the key's ``path``.
    Paths may collide if keys contain dots. Objects are checked only where the schema has a struct.
    """

    def compare_keys(text: str) -> list[tuple]:
        findings = []
        for path, data_type, values in _iter_declared_values(
            [json_text.parse(text)], schema, scalars=False
        ):
            if isinstance(data_type, StructType):
                declared = set(data_type.names)
                key_sets = {tuple(value) for value in values if type(value) is dict}
                extra = {key for keys in key_sets for key in keys} - declared
                missing = {
                    key for keys in key_sets for key in declared.difference(keys)
                }
                findings += [
                    (path, json_text.encodable(key), UNDECLARED) for key in extra
                ]
                findings += [(path, key, ABSENT) for key in missing]
        return findings

    def select_fields(finding: Column) -> Column:
        path = F.concat_ws(".", finding["parent"], finding["key"])
        values = (path if name == "path" else finding[name] for name in columns)
        return F.struct(*(value.alias(name) for name, value in zip(columns, values)))

    drift_udf = json_text.make_text_udf(
        compare_keys, "array<struct<parent: string, key: string, drift: string>>"
    )
    distinct_findings = F.array_distinct(
        F.transform(drift_udf("staged_text"), select_fields)
    )
    return staged.select("*", F.inline(distinct_findings))


def find_type_mismatches(
    staged: DataFrame, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Return the ``value_count`` of type mismatches per document, ``path`` and ``found_type``.

    A JVM-side filter selects the well-formed texts with mismatches; only those reach the UDF.
    """

    def count_mismatches(text: str) -> list[tuple]:
        counts = Counter(
            (path, json_text.JSON_TYPES[type(value)])
            for path, data_type, values in _iter_declared_values(
                [json_text.parse(text)], schema, scalars=True
            )
            for value in values
            if value is not None and not matches_type(value, data_type)
        )
        return [(*path_and_type, count) for path_and_type, count in counts.items()]

    mismatches_udf = json_text.make_text_udf(
        count_mismatches,
        "array<struct<path: string, found_type: string, value_count: bigint>>",
    )
    mismatched = staged.filter(
        ~is_flawless("staged_text", schema) & is_json_object("staged_text")
    )
    return mismatched.select("*", F.inline(mismatches_udf("staged_text")))


def _iter_declared_values(
    values: list, data_type: DataType, scalars: bool, path: str | None = None
) -> Iterator[tuple[str | None, DataType, list[Any]]]:
    """Yield each declared path with its declared type and the document's values at that path."""
    yield path, data_type, values
    if values and isinstance(data_type, ArrayType):
        elements = json_text.elements(values)
        yield from _iter_declared_values(
            elements, data_type.elementType, scalars, f"{path}[]"
        )
    elif values and isinstance(data_type, StructType):
        for field in data_type.fields:
            if scalars or isinstance(field.dataType, StructType | ArrayType):
                members = [
                    value.get(field.name) for value in values if type(value) is dict
                ]
                child_path = field.name if path is None else f"{path}.{field.name}"
                yield from _iter_declared_values(
                    members, field.dataType, scalars, child_path
                )
