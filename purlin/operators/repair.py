"""Rules that repair known defects in raw JSON text, at any nesting depth.

In valid JSON, an unescaped quote followed by a letter always opens a string. A pattern that starts
with such a quote can therefore never match inside a string, so the repairs run as regular
expressions in the JVM without reserializing the document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from purlin.functions.sql import has_unicode_escape, contains, literal

JSON_INTEGER = r"-?(?:0|[1-9][0-9]*)"
JSON_NUMBER = JSON_INTEGER + r"(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


@dataclass(frozen=True)
class RepairRule:
    """A named regex replacement. Create one with ``rename_key`` or ``unquote_number``.

    ``clue`` is a literal substring of a match, used as a prefilter that is much cheaper than the regex.
    """

    name: str
    clue: str
    pattern: str
    replacement: str


def rename_key(name: str, wrong: str, right: str) -> RepairRule:
    """Create a rule that renames key ``wrong`` to ``right``. If an object has both, the last wins."""
    _validate_keys(wrong, right)
    return RepairRule(
        name, f'{wrong}"', rf"{_json_string_pattern(wrong)}(?=\s*:)", f'"{right}"'
    )


def unquote_number(name: str, key: str, number: str) -> RepairRule:
    """Create a rule that converts the string ``number`` under ``key`` to a JSON number."""
    _validate_keys(key)
    if not re.fullmatch(JSON_NUMBER, number):
        raise ValueError(f"{number!r} is not a JSON number")
    pattern = rf"({_json_string_pattern(key)}\s*:\s*){_json_string_pattern(number)}(?=\s*[,}}])"
    return RepairRule(name, f'{number}"', pattern, rf"$1\{number}")


def _validate_keys(*keys: str) -> None:
    for key in keys:
        if not re.fullmatch(r"\w[\w .-]*", key):
            raise ValueError(
                f"A rule's key must be a word, or words joined by ' .-', not {key!r}"
            )


def _json_string_pattern(text: str) -> str:
    """Build a regex that matches ``text`` as a JSON string, with or without Unicode escapes."""

    def build_char_pattern(character: str) -> str:
        code_units = re.findall("....", character.encode("utf-16-be").hex())
        escaped = "".join(rf"\\u(?i:{unit})" for unit in code_units)
        return f"(?:{re.escape(character)}|{escaped})"

    return r'"(?<!\\")' + "".join(map(build_char_pattern, text)) + '"'


# Known defects in data from upstream systems.
MISSPELLED_PLANES_RULE = rename_key(
    "misspelled_planes", "mountingPlaness", "mountingPlanes"
)
DEFAULT_REPAIR_RULES = (
    MISSPELLED_PLANES_RULE,
    unquote_number("quoted_pitch", "pitchAngle", "18.39688505962881"),
    unquote_number("quoted_azimuth", "azimuthAngle", "357.0"),
    unquote_number("quoted_id", "id", "33"),
)


def repaired(text_col: str, rules: Sequence[RepairRule]) -> Column:
    """Return ``text_col`` with every rule match replaced. Malformed JSON stays malformed."""
    if not rules:
        return F.col(text_col)
    apply_rule_expr = (
        "(so_far, rule) -> regexp_replace(so_far, rule.pattern, rule.replacement)"
    )
    return F.expr(
        f"aggregate({_candidate_rules(text_col, rules)}, {text_col}, {apply_rule_expr})"
    )


def count_rule_hits(text_col: str, rules: Sequence[RepairRule]) -> Column:
    """Return an array of ``rule_name`` and ``hit_count`` per matching rule; empty for null text."""
    hit_expr = f"struct(rule.name AS rule_name, bigint(regexp_count({text_col}, rule.pattern)) AS hit_count)"
    hits_expr = f"transform({_candidate_rules(text_col, rules)}, rule -> {hit_expr})"
    return F.expr(f"filter({hits_expr}, hit -> hit.hit_count > 0)")


def _candidate_rules(text_col: str, rules: Sequence[RepairRule]) -> str:
    """Build SQL that prefilters rules by ``clue``, keeping all if a Unicode escape could mask it."""
    fields_ddl = ", ".join(f"{field.name}: string" for field in fields(RepairRule))
    structs = ", ".join(
        f"struct({', '.join(map(literal, astuple(rule)))})" for rule in rules
    )
    all_rules = f"CAST(array({structs}) AS array<struct<{fields_ddl}>>)"
    filtered_rules = f"filter({all_rules}, rule -> {contains(text_col, 'rule.clue')})"
    return f"if({has_unicode_escape(text_col)}, {all_rules}, {filtered_rules})"
