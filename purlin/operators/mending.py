"""Recover data from truncated or malformed JSON, and flag the truncated objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType

from purlin.operators.enforce import enforce_schema
from purlin.operators.frames import compute_once
from purlin.operators.repair import RepairRule, repaired

TRUNCATED_MARKER = "_cut"

_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
# Match strings first to preserve them; strip comments, trailing commas and an unterminated string.
_COMMENT_OR_TRAILING_COMMA = (
    rf"""(?s)({_STRING})|//[^\n]*+|/\*.*?\*/|,(?=\s*+[}}\]])|["'].*+"""
)
_THROUGH_NEXT_BRACKET = rf"""(?s)\G(?:{_STRING}|[^"'{{}}\[\]]++)*+[{{}}\[\]]"""
_LENIENT_OPTIONS = dict.fromkeys(
    [
        "allowSingleQuotes",
        "allowUnquotedFieldNames",
        "allowUnquotedControlChars",
        "allowNumericLeadingZeros",
        "allowNonNumericNumbers",
        "allowBackslashEscapingAnyCharacter",
    ],
    "true",
)


def parse_lenient_json(
    df: DataFrame, text_col: str, schema: StructType, rules: Sequence[RepairRule]
) -> DataFrame:
    """Return one row per top-level JSON object, adding ``document`` and ``document_index``.

    Text before the first brace and after the last bracket is dropped, and open brackets are
    closed. Each object is rewritten as strict JSON, then repaired and parsed as in a regular load.
    Every struct gains the field ``_cut``, which is true if the text ended inside it and otherwise
    null. Unrecoverable text produces no rows.
    """
    from_first_brace = F.regexp_extract(text_col, r"(?s)\{.*", 0)
    cleaned_text = F.regexp_replace(from_first_brace, _COMMENT_OR_TRAILING_COMMA, "$1")
    fragments_df = compute_once(
        df, _pieces=F.regexp_extract_all(cleaned_text, F.lit(_THROUGH_NEXT_BRACKET), 0)
    )

    fragments = F.col("_pieces")
    json_array = F.concat(
        F.lit("["), _join_fragments(fragments), _closing_brackets(fragments), F.lit("]")
    )
    strict_json = F.posexplode(
        F.from_json(json_array, "array<string>", _LENIENT_OPTIONS)
    )
    objects_df = fragments_df.select(
        *df.columns, strict_json.alias("document_index", "_strict")
    )
    staged_df = compute_once(objects_df, staged_text=repaired("_strict", rules))
    return enforce_schema(staged_df, _with_truncation_markers(schema)).drop(
        "_strict", "staged_text"
    )


def _join_fragments(fragments: Column) -> Column:
    """Concatenate the fragments, inserting a comma wherever one object directly follows another."""

    def add_separator(fragment: Column, index: Column) -> Column:
        follows_object = F.get(fragments, index - 1).endswith("}") & fragment.rlike(
            r"\A\s*\{"
        )
        return F.when(follows_object, F.concat(F.lit(","), fragment)).otherwise(
            fragment
        )

    return F.array_join(F.transform(fragments, add_separator), "")


def _closing_brackets(fragments: Column) -> Column:
    """Build the suffix that closes open brackets, innermost first, marking each object truncated."""

    def update_stack(stack: Column, fragment: Column) -> Column:
        return (
            F.when(fragment.endswith("{"), F.concat(F.lit("}"), stack))
            .when(fragment.endswith("["), F.concat(F.lit("]"), stack))
            .otherwise(F.substr(stack, F.lit(2)))
        )

    brackets = F.aggregate(fragments, F.lit(""), update_stack)
    suffix = F.replace(brackets, F.lit("}"), F.lit(f',"{TRUNCATED_MARKER}":true}}'))
    ends_in_empty_object = F.try_element_at(fragments, F.lit(-1)).endswith("{")
    return F.when(ends_in_empty_object, F.substr(suffix, F.lit(2))).otherwise(suffix)


def _with_truncation_markers(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_truncation_markers(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(field.name, _with_truncation_markers(field.dataType))
            for field in data_type
        ]
        return StructType([*fields, StructField(TRUNCATED_MARKER, BooleanType())])
    return data_type
