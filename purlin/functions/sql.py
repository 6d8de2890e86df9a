"""Spark SQL string builders for expressions generated from rules and schemas.

A large expression takes one JVM call as a SQL string, but thousands as ``Column`` objects.
"""

from __future__ import annotations

import re


def literal(text: str) -> str:
    """Build a SQL string literal. ``$`` is also escaped, as Spark would substitute ``${name}``."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark reads it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def contains(text: str, substring: str) -> str:
    """Build a substring check on binary values, which Spark searches about twice as fast."""
    return f"contains(binary({text}), binary({substring}))"


def has_unicode_escape(text: str) -> str:
    """Build a check for whether a JSON string may contain a Unicode escape sequence."""
    return contains(text, literal("\\u"))
