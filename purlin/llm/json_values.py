"""Strict parsing, canonical serialization and JSON Schema validation for single JSON values."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator, Mapping

TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
# Maps each constraint keyword to the types it applies to and a predicate on (value, constraint).
LIMITS = {
    "minimum": ((int, float), operator.ge),
    "maximum": ((int, float), operator.le),
    "exclusiveMinimum": ((int, float), operator.gt),
    "exclusiveMaximum": ((int, float), operator.lt),
    "minLength": ((str,), lambda value, limit: len(value) >= limit),
    "maxLength": ((str,), lambda value, limit: len(value) <= limit),
    "pattern": ((str,), lambda value, pattern: re.search(pattern, value)),
    "minItems": ((list,), lambda value, limit: len(value) >= limit),
    "maxItems": ((list,), lambda value, limit: len(value) <= limit),
    "enum": (
        TYPE_NAMES,
        lambda value, allowed: canonical(value) in map(canonical, allowed),
    ),
}
STRUCTURE = {"type", "properties", "required", "additionalProperties", "items", "anyOf"}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def parse_json(text: str) -> object:
    """Parse strict JSON, converting whole numbers to integers. Raise ``ValueError`` if invalid."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number)
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("The value is nested too deeply.") from error
    return value


def canonical(value: object) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def is_reference(value: object) -> bool:
    """Check whether the value is ``{"$ref": id}``, a reference to the result of another call."""
    return (
        type(value) is dict and list(value) == ["$ref"] and type(value["$ref"]) is str
    )


def find_references(value: object) -> set[str]:
    """Return the ids referenced by a value, at any nesting depth."""
    ref_ids, stack = set(), [value]
    while stack:
        value = stack.pop()
        if is_reference(value):
            ref_ids.add(value["$ref"])
        elif type(value) in (dict, list):
            stack.extend(value.values() if type(value) is dict else value)
    return ref_ids


def check_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that ``find_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - LIMITS.keys() - STRUCTURE - ANNOTATIONS:
        raise ValueError(
            f"Schema keywords are not supported: {', '.join(sorted(unknown))}."
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema(subschema)


def find_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each violation. References satisfy any schema but ``False``."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path} unexpected"]
        return
    if is_reference(value):
        return

    json_type = TYPE_NAMES[type(value)]
    allowed_types = schema.get("type", TYPE_NAMES.values())
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if json_type not in allowed_types and not (
        json_type == "integer" and "number" in allowed_types
    ):
        yield f"{path} type"
        return
    for keyword, (types, predicate) in LIMITS.items():
        if (
            keyword in schema
            and type(value) in types
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if all(
        any(find_violations(value, subschema, path))
        for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path} anyOf"

    if json_type == "array":
        for index, element in enumerate(value):
            yield from find_violations(
                element, schema.get("items", True), f"{path}[{index}]"
            )
    elif json_type == "object":
        missing = (name for name in schema.get("required", ()) if name not in value)
        yield from (f"{path}.{name} required" for name in missing)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from find_violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )
