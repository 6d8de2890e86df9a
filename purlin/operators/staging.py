"""Validate and repair landed files: the first step of every job that reads raw text.

``stage`` reports the full outcome for each file. Jobs that only need the content of valid files
use the cheaper ``repair_well_formed_files`` or ``parse_documents``. All three add columns to a
DataFrame of ``file_name`` and ``file_text``, require no shuffle, and support streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purlin.functions import json_text
from purlin.functions.sql import contains, literal, quoted
from purlin.functions.strict_json import is_json_object, may_have_duplicate_keys
from purlin.operators.enforce import enforce_schema, parse_final_pass, parse_first_pass
from purlin.operators.frames import compute_once
from purlin.operators.repair import (
    DEFAULT_REPAIR_RULES,
    RepairRule,
    repaired,
    count_rule_hits,
)
from purlin.schema import DOCUMENT_SCHEMA

SUFFIX = ".json"
FIXED_SUFFIX = "_fixed.json"

# File statuses in order of precedence: a file gets the first one that applies.
IGNORED = "ignored"
REMOVED = "removed"
SKIPPED = "skipped"
FIXED = "fixed"
STAGED = "staged"

_HAS_JSON_SUFFIX_EXPR = f"endswith(file_name, '{SUFFIX}')"
_STATUS_EXPR = f"""CASE
    WHEN NOT {_HAS_JSON_SUFFIX_EXPR} THEN '{IGNORED}'
    WHEN staged_text IS NULL THEN '{REMOVED}'
    WHEN NOT _is_object THEN '{SKIPPED}'
    WHEN size(repairs) > 0 THEN '{FIXED}'
    ELSE '{STAGED}'
END"""
_STAGED_NAME_EXPR = f"""CASE status
    WHEN '{FIXED}' THEN substring_index(file_name, '.', 1) || '{FIXED_SUFFIX}'
    WHEN '{STAGED}' THEN file_name
END"""


def has_json_suffix() -> Column:
    """Check whether ``file_name`` ends with ``.json`` (case-sensitive)."""
    return F.expr(_HAS_JSON_SUFFIX_EXPR)


def has_status(*statuses: str) -> Column:
    """Check whether a row from ``stage`` has one of the given statuses."""
    return F.expr(f"status IN ({', '.join(map(literal, statuses))})")


def is_document() -> Column:
    """Check whether a row from ``stage`` holds a valid document (staged or fixed)."""
    return has_status(STAGED, FIXED)


def is_well_formed() -> Column:
    """Check whether ``file_text`` is exactly one strict JSON object; false for null."""
    return is_json_object("file_text")


def is_malformed() -> Column:
    """Check whether a row is a JSON file whose text is non-null and not well-formed."""
    return has_json_suffix() & F.isnotnull("file_text") & ~is_well_formed()


def with_repairs(
    files: DataFrame, rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES
) -> DataFrame:
    """Return the JSON files with repaired text as ``staged_text``. Malformed JSON stays malformed."""
    return compute_once(
        files.filter(has_json_suffix()), staged_text=repaired("file_text", rules)
    )


def repair_well_formed_files(
    files: DataFrame, rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES
) -> DataFrame:
    """Return the well-formed JSON files with their repaired text as ``staged_text``."""
    repaired_text = F.when(is_well_formed(), repaired("file_text", rules))
    df = compute_once(files.filter(has_json_suffix()), staged_text=repaired_text)
    return df.filter("staged_text IS NOT NULL")


def parse_documents(
    files: DataFrame,
    schema: StructType = DOCUMENT_SCHEMA,
    rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES,
) -> DataFrame:
    """Repair the well-formed JSON files and parse them with ``schema`` into a ``document`` column."""
    documents = enforce_schema(with_repairs(files, rules), schema)
    return documents.filter("document IS NOT NULL").drop("staged_text")


def find_malformed_files(files: DataFrame) -> DataFrame:
    """Return the JSON files that are not exactly one strict object, with ``reason`` and ``detail``."""
    return files.filter(is_malformed()).select(
        "*", F.inline(F.array(_problem("file_text")))
    )


def stage(
    files: DataFrame,
    rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES,
    *,
    schema: StructType | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Validate and repair every file without dropping any rows. Adds these columns:

    - ``status``: ignored (non-JSON suffix), removed (null text), skipped (not exactly one strict
      JSON object), fixed (a rule matched) or staged;
    - ``staged_name`` and ``staged_text`` (single-line JSON) for fixed and staged files;
    - ``repairs``, the matching rules and their hit counts;
    - ``reason`` (empty, not_object or syntax) and ``detail`` for skipped files;
    - if ``schema`` is given, the typed ``document``, from the same parse that validates the text.

    For duplicate keys the last value wins, here and in every downstream read. Keys are deduplicated
    in repaired documents, or in all documents with ``unique_keys``, at the cost of a second parse.

    Python UDFs receive only malformed text, for diagnosis, and text that needs key deduplication.
    """
    df = files.selectExpr("*", f"if({_HAS_JSON_SUFFIX_EXPR}, file_text, NULL) AS _text")
    df = compute_once(df, staged_text=repaired("_text", rules))
    if schema is None:
        df = compute_once(df, _is_object=is_json_object("_text"))
        parsed_columns = {}
    else:
        df = parse_first_pass(df, schema)
        parsed_columns = {"document": parse_final_pass(schema)}

    was_repaired = "_is_object AND staged_text <> _text"
    needs_duplicate_check = F.expr("_is_object" if unique_keys else was_repaired)
    # From here on, only the few repaired or malformed files also carry their raw text.
    df = compute_once(
        df,
        _faulty=F.expr(f"if({was_repaired}, _text, NULL)"),
        _malformed=F.expr("if(_is_object, NULL, _text)"),
        _has_repeats=needs_duplicate_check & may_have_duplicate_keys("staged_text"),
    )
    # Evaluate all Python UDFs in one step so that each task needs only one Python worker.
    deduplicate_keys_udf = json_text.make_text_udf(_without_repeated_keys, "string")
    df = compute_once(
        df,
        _before=F.coalesce(
            deduplicate_keys_udf(F.expr("if(_has_repeats, _faulty, NULL)")), "_faulty"
        ),
        _unique=deduplicate_keys_udf(F.expr("if(_has_repeats, staged_text, NULL)")),
        _problem=_problem("_malformed"),
        **parsed_columns,
    )
    # Count hits after deduplicating keys, so a defect overridden by a later key is not counted.
    df = compute_once(df, repairs=count_rule_hits("_before", rules))
    return df.withColumn("status", F.expr(_STATUS_EXPR)).selectExpr(
        *map(quoted, files.columns),
        "status",
        f"{_STAGED_NAME_EXPR} AS staged_name",
        f"if(_is_object, coalesce(_unique, {_strip_line_breaks('staged_text')}), NULL) AS staged_text",
        "repairs",
        "_problem.*",
        *parsed_columns,
    )


def stage_well_formed_files(
    files: DataFrame, rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES
) -> DataFrame:
    """Return the ``stage`` rows for well-formed JSON files, without the error columns."""
    return (
        stage(files.filter(has_json_suffix()), rules)
        .filter(is_document())
        .drop("reason", "detail")
    )


def _strip_line_breaks(text: str) -> str:
    """Build SQL that strips line breaks, which in valid JSON can only be whitespace between tokens."""
    has_line_breaks = " OR ".join(
        contains(text, literal(line_break)) for line_break in "\n\r"
    )
    return rf"if({has_line_breaks}, regexp_replace({text}, r'[\r\n]\s*', ''), {text})"


def _without_repeated_keys(text: str) -> str:
    return json_text.compact(json_text.parse(text))


def _problem(text_col: str) -> Column:
    return json_text.make_text_udf(_explain, "struct<reason: string, detail: string>")(
        text_col
    )


def _explain(text: str) -> tuple[str, str]:
    """Return the reason and detail for malformed text. Spark only reports parse errors by failing the job."""
    if not text.strip(" \t\r\n"):
        return "empty", "The file holds nothing but white space"
    try:
        json_text.parse(text)
    except ValueError as error:
        return "syntax", str(error)
    return "not_object", "The JSON value at the root is not an object"
