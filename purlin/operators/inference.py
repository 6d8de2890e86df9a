"""Infer a schema from a single sample document."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from purlin.functions import json_text
from purlin.operators.enforce import matches_type


def infer_schema(sample_df: DataFrame) -> StructType | None:
    """Infer the schema of a DataFrame's single staged document, or return None if it has no rows.

    Each path gets the first type that fits all its non-null values: struct, array, boolean, bigint,
    double, else string. Spark's own inference is not used, because it types very large integers
    as decimals and drops arrays of empty objects. Only the schema is collected to the driver.
    """
    schemas = sample_df.select(
        json_text.make_text_udf(_schema_of, "string")("staged_text")
    ).collect()
    return StructType.fromJson(json.loads(schemas[0][0])) if schemas else None


def _schema_of(text: str) -> str:
    return _common_type([json_text.parse(text)]).json()


def _common_type(values: list) -> DataType:
    values = [value for value in values if value is not None]
    value_types = set(map(type, values))
    if value_types == {dict}:
        keys = sorted({key for value in values for key in value})
        return StructType(
            [
                StructField(key, _common_type([value.get(key) for value in values]))
                for key in keys
            ]
        )
    if value_types == {list}:
        return ArrayType(_common_type(json_text.elements(values)))
    for scalar_type in (BooleanType(), LongType(), DoubleType()):
        if values and all(matches_type(value, scalar_type) for value in values):
            return scalar_type
    return StringType()
