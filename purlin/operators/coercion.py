"""Coerce quoted numbers in numeric fields to JSON numbers."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from purlin.functions import json_text
from purlin.functions.sql import has_unicode_escape
from purlin.operators.enforce import matches_type
from purlin.operators.frames import compute_once
from purlin.operators.repair import JSON_INTEGER, JSON_NUMBER
from purlin.schema import DOCUMENT_SCHEMA

_MAX_BIGINT_CHARS = len(str(-(2**63)))


def coerce_numbers(
    staged: DataFrame, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Unquote numbers in ``staged_text`` and add ``coerced_at``, the paths of the coerced values.

    A path looks like ``siteModel.buildings[0].mountingPlanes[2].area``. A string is coerced only
    if it is exactly a JSON number that the declared type accepts; other values are unchanged.
    Only documents that may contain a quoted number are sent to the Python UDF.
    """

    def unquote_numbers(text: str) -> tuple[str, list[str]]:
        coerced_paths: list[str] = []
        return (
            json_text.compact(
                _coerced(json_text.parse(text), schema, "", coerced_paths)
            ),
            coerced_paths,
        )

    text = F.col("staged_text")
    may_need_coercion = F.expr(has_unicode_escape("staged_text")) | text.rlike(
        f'"{JSON_NUMBER}"'
    )
    coerce_udf = json_text.make_text_udf(
        unquote_numbers, "struct<text: string, places: array<string>>"
    )
    return (
        compute_once(staged, _coerced=coerce_udf(F.when(may_need_coercion, text)))
        .withColumns(
            {
                "staged_text": F.coalesce("_coerced.text", text),
                "coerced_at": F.coalesce("_coerced.places", F.array()),
            }
        )
        .drop("_coerced")
    )


def _coerced(
    value: Any, data_type: DataType, path: str, coerced_paths: list[str]
) -> Any:
    if type(value) is dict and isinstance(data_type, StructType):
        for field in data_type.fields:
            if type(member := value.get(field.name)) in (dict, list, str):
                child_path = f"{path}.{field.name}"
                value[field.name] = _coerced(
                    member, field.dataType, child_path, coerced_paths
                )
    elif type(value) is list and isinstance(data_type, ArrayType):
        for index, element in enumerate(value):
            value[index] = _coerced(
                element, data_type.elementType, f"{path}[{index}]", coerced_paths
            )
    elif type(value) is str and isinstance(data_type, NumericType):
        if re.fullmatch(JSON_NUMBER, value):
            is_integer = len(value) <= _MAX_BIGINT_CHARS and re.fullmatch(
                JSON_INTEGER, value
            )
            number = int(value) if is_integer else value.encode()
            if matches_type(number, data_type):
                coerced_paths.append(path[1:])
                return number
    return value
