"""Parse JSON texts against a schema, setting only the mismatched values to null.

A single JVM pass validates and converts a document, and sets mistyped fields to null. It mishandles
four rare cases: a mistyped array element nulls the whole array, a mistyped duplicate key keeps the
earlier value, numbers inside a string field are reformatted, and a very long key is rejected. Only
documents that may be affected are conformed to the schema in Python and parsed again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from purlin.functions import json_text, strict_json
from purlin.functions.nested import any_text_matches, prune_to_arrays
from purlin.functions.sql import literal
from purlin.operators.frames import compute_once

# Matches the start of a string that Spark may have serialized from an object, array or decimal.
_REWRITTEN_JSON = r'\A(?:["{\[]|-?\d+\.\d)'
_ACCEPTED_TYPES = {
    StructType: {dict},
    ArrayType: {list},
    BooleanType: {bool},
    DoubleType: {int, bytes, json_text.LongInteger},
}


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``document``: ``staged_text`` parsed as a struct, or null if it is null or malformed.

    Undeclared keys are dropped, and a missing or mistyped value becomes null without affecting
    other values. A string field accepts any value, as its compact JSON text.
    """
    parsed = compute_once(
        parse_first_pass(df, schema), document=parse_final_pass(schema)
    )
    return parsed.drop("_parsed", "_is_doubtful", "_is_object")


def parse_first_pass(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``staged_text`` in the JVM, adding ``_is_object`` and ``parse_final_pass``'s inputs."""
    is_reliable = F.col("_parsed.is_flawless")
    if df.sparkSession.conf.get("spark.sql.json.enablePartialResults") == "true":
        has_valid_arrays = strict_json.is_flawless(
            "staged_text", prune_to_arrays(schema)
        )
        is_reliable |= has_valid_arrays & ~strict_json.may_have_duplicate_keys(
            "staged_text"
        )
    # This is null for malformed JSON. Only texts that fail validation are parsed more than once.
    needs_reparse = F.when(
        is_reliable,
        any_text_matches(
            "_parsed.document", schema, _REWRITTEN_JSON, _may_have_non_string_value
        ),
    ).when(strict_json.is_json_object("staged_text"), True)

    parsed = compute_once(df, _parsed=strict_json.parse_object("staged_text", schema))
    flagged = compute_once(parsed, _is_doubtful=needs_reparse)
    return flagged.selectExpr("*", "_is_doubtful IS NOT NULL AS _is_object")


def parse_final_pass(schema: StructType) -> Column:
    """Return the document from ``parse_first_pass``, reparsed if ``_is_doubtful`` is true."""
    enforcer = _make_type_enforcer(schema)

    def conform_to_schema(text: str) -> str:
        return json_text.compact(enforcer(json_text.parse(text)))

    conformed = json_text.make_text_udf(conform_to_schema, "string")(
        F.expr("if(_is_doubtful, staged_text, NULL)")
    )
    return F.coalesce(
        F.expr("if(NOT _is_doubtful, _parsed.document, NULL)"),
        F.from_json(conformed, schema, strict_json.STRICT_OPTIONS),
    )


def matches_type(value: Any, data_type: DataType) -> bool:
    """Return whether a non-null value from ``json_text.parse`` is valid for the given type."""
    if isinstance(data_type, LongType):
        return json_text.is_bigint(value)
    return (
        isinstance(data_type, StringType)
        or type(value) in _ACCEPTED_TYPES[type(data_type)]
    )


def _may_have_non_string_value(key: str) -> str:
    """Build a SQL predicate for whether a key, even escaped, may hold a number, array or object."""
    key_pattern = "".join(rf"(?:{char}|\\u....)" for char in key)
    pattern = literal(rf'"{key_pattern}"\s*:\s*[-0-9{{\[]')
    return (
        f"staged_text RLIKE {pattern}"
        if key.isascii() and key.isidentifier()
        else "true"
    )


def _make_type_enforcer(data_type: DataType) -> Callable[[Any], Any]:
    """Build a function that conforms a parsed value to the type, replacing mismatches with null."""
    if isinstance(data_type, StructType):
        field_enforcers = [
            (field.name, _make_type_enforcer(field.dataType)) for field in data_type
        ]
        return lambda value: (
            {key: enforcer(value.get(key)) for key, enforcer in field_enforcers}
            if type(value) is dict
            else None
        )
    if isinstance(data_type, ArrayType):
        enforcer = _make_type_enforcer(data_type.elementType)
        return lambda value: list(map(enforcer, value)) if type(value) is list else None
    if isinstance(data_type, StringType):
        return lambda value: (
            value if isinstance(value, str | None) else json_text.compact(value)
        )
    if isinstance(data_type, LongType):
        return lambda value: value if json_text.is_bigint(value) else None
    accepted_types = _ACCEPTED_TYPES[type(data_type)]
    return lambda value: value if type(value) in accepted_types else None
