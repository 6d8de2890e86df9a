"""Strict JSON validation in the JVM: the single definition of a well-formed document.

``from_json`` stops after the first value and ignores trailing content. To detect it, the input is
wrapped in an envelope, as the first value of a map whose second key is a sentinel. The sentinel is
parsed as the second key only if the input is exactly one complete value. It is random, so the
input cannot forge it.

The functions take the name of a string column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from purlin.functions.sql import has_unicode_escape, let, literal

_NO_LIMIT = str(2**31 - 1)
# The parser rejects longer keys, and Spark has no option to raise this limit.
_MAX_KEY_LENGTH = 50_000

_ENVELOPE_KEY = f"seal_{uuid.uuid4().hex}"
_CORRUPT_RECORD_COLUMN = f"fault_{uuid.uuid4().hex}"

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_DOCUMENT = f"get(map_values(parsed.{_ENVELOPE_KEY}), 0)"
# The parser's only validation gap: it accepts some non-ASCII letters as Unicode escape digits.
_INVALID_UNICODE_ESCAPE = r"(?<!\\)(?:\\\\)*+\\u(?!\p{XDigit}{4})"
# Match a valid string, or else everything after an opening quote so the object stays unclosed.
_STRING_OR_MALFORMED_TAIL = (
    r'(?s)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"|".*'
)


def is_json_object(column: str) -> Column:
    """Return whether the input is exactly one RFC 8259 JSON object, of any size and depth.

    Input that may have been rejected for an oversized key is retried with its strings emptied.
    """
    redacted = (
        f"""regexp_replace({column}, {literal(_STRING_OR_MALFORMED_TAIL)}, '""')"""
    )
    has_valid_structure = F.expr(
        let("emptied", redacted, _parses_cleanly("emptied", StructType()))
    )
    may_exceed_key_limit = (F.octet_length(column) > _MAX_KEY_LENGTH).eqNullSafe(True)
    return is_flawless(column, StructType()) | (
        may_exceed_key_limit & has_valid_structure
    )


def is_flawless(column: str, schema: StructType) -> Column:
    """Return whether the input is a well-formed object that conforms to the schema; never null."""
    return F.expr(_parses_cleanly(column, schema))


def parse_object(column: str, schema: StructType) -> Column:
    """Parse JSON into a struct of ``is_flawless`` and the possibly partial ``document``."""
    result_sql = f"struct({_is_clean_parse_result(column)} AS is_flawless, {_DOCUMENT} AS document)"
    return F.expr(let("parsed", _parse_in_envelope(column, schema), result_sql))


def may_have_duplicate_keys(column: str) -> Column:
    """Return whether the variant parser rejects the input, as it does for duplicate keys."""
    return F.expr(f"try_parse_json({column}) IS NULL")


def _parses_cleanly(column: str, schema: StructType) -> str:
    return let(
        "parsed", _parse_in_envelope(column, schema), _is_clean_parse_result(column)
    )


def _parse_in_envelope(column: str, schema: StructType) -> str:
    wrapped = f"""concat('{{"{_ENVELOPE_KEY}":{{"text":', {column}, ',"{_ENVELOPE_KEY}":null}}}}')"""
    envelope_schema = StructType(
        [
            StructField(_ENVELOPE_KEY, MapType(StringType(), schema)),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in STRICT_OPTIONS.items()
    )
    return f"from_json({wrapped}, {literal(envelope_schema.json())}, map({options}))"


def _is_clean_parse_result(column: str) -> str:
    return f"""
        parsed.{_CORRUPT_RECORD_COLUMN} IS NULL
        AND {_DOCUMENT} IS NOT NULL
        AND get(map_keys(parsed.{_ENVELOPE_KEY}), 1) <=> '{_ENVELOPE_KEY}'
        AND NOT ({has_unicode_escape(column)} AND {column} RLIKE {literal(_INVALID_UNICODE_ESCAPE)})
    """
