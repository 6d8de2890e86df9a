"""JSON inside Python tasks, for the questions that Spark's own parsers cannot answer."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


class LongInteger(bytes):
    """The digits of an integer that has too many for Python to convert."""


# The JSON type of each kind of value that ``parse`` returns.
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    LongInteger: "integer",
    bytes: "float",
    type(None): "null",
}

_TEXT_BATCH_SIZE = 64
_MAX_DEPTH_PER_PASS = 200
_MAX_INT_DIGITS = 600
_TOKEN = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<opens>[{\[])|(?P<closes>[}\]])|(?P<word>NaN|Infinity)'
)

# The encoder writes a kept spelling as a string between these marks, and ``compact`` then removes
# the marks together with the quotes.
_RAW_NUMBER_MARKER = uuid.uuid4().hex
_ENCODER = json.JSONEncoder(
    separators=(",", ":"),
    ensure_ascii=False,
    check_circular=False,
    default=lambda spelling: f"{_RAW_NUMBER_MARKER}{spelling.decode()}{_RAW_NUMBER_MARKER}",
)


def make_text_udf(
    function: Callable[[Any], Any], returns: str
) -> Callable[[Column | str], Column]:
    """Make an Arrow-batched column function from a function of one text. Null gives null."""
    return_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for some in few_at_a_time(texts):
            values = [None if text is None else function(text) for text in some]
            results.append(pa.array(values, arrow_type))
        return pa.concat_arrays(results)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type)


def few_at_a_time(texts: pa.Array) -> Iterator[list[str | None]]:
    """A batch as short lists, so that it is never held as Python objects all at once."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        yield texts.slice(start, _TEXT_BATCH_SIZE).to_pylist()


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON number")


def parse(text: str) -> Any:
    """Parse exactly one RFC 8259 value, of any depth; of repeated keys the last wins.

    A number with a fraction or exponent is kept as the ``bytes`` of its spelling, so that
    ``compact`` writes it back digit for digit.
    """
    try:
        return json.loads(text, parse_float=str.encode, parse_constant=_refuse)
    except json.JSONDecodeError:
        raise
    except (RecursionError, ValueError):
        return _parse_deeply_nested(text)


def _parse_deeply_nested(text: str) -> Any:
    """Python's parser recurses, so deep values are parsed first and handed to it as constants."""

    def integer(digits: str) -> int | LongInteger:
        is_short = len(digits) <= _MAX_INT_DIGITS
        return int(digits) if is_short else LongInteger(digits.encode())

    def close_layer(rest: str) -> Any:
        pieces, values = layers.pop()
        inner = iter(values)
        hooks = {"parse_int": integer, "parse_constant": lambda _: next(inner)}
        return json.loads("NaN".join([*pieces, rest]), parse_float=str.encode, **hooks)

    layers, depth, done = [([], [])], 0, 0
    for token in _TOKEN.finditer(text):
        if token["word"]:
            _refuse(token[0])
        depth += bool(token["opens"])
        if depth > 0 and depth % _MAX_DEPTH_PER_PASS == 0:
            if token["opens"]:
                layers[-1][0].append(text[done : token.start()])
                layers.append(([], []))
                done = token.start()
            elif token["closes"]:
                value = close_layer(text[done : token.end()])
                done = token.end()
                layers[-1][1].append(value)
        depth -= bool(token["closes"])
    return close_layer(text[done:])


def compact(value: Any) -> str:
    """A value from ``parse`` as JSON without white space, keys in their order."""
    try:
        text = _ENCODER.encode(value)
    except RecursionError:
        text = "".join(_encode_without_recursion(value))
    return encodable(
        text.replace(f'"{_RAW_NUMBER_MARKER}', "").replace(f'{_RAW_NUMBER_MARKER}"', "")
    )


def _encode_without_recursion(value: Any) -> Iterator[str]:
    """Each waiting entry is some punctuation, and perhaps the value that follows it."""
    waiting = [("", value)]
    while waiting:
        punctuation, *following = waiting.pop()
        yield punctuation
        match following:
            case [dict(members)]:
                brackets, inner = "{}", [
                    (f"{_ENCODER.encode(k)}:", v) for k, v in members.items()
                ]
            case [list(values)]:
                brackets, inner = "[]", [("", element) for element in values]
            case _:
                yield from map(_ENCODER.encode, following)
                continue
        separated = [
            ("," * bool(at) + key, member) for at, (key, member) in enumerate(inner)
        ]
        waiting += [(brackets[1],), *reversed(separated), (brackets[0],)]


def encodable(text: str) -> str:
    """Escape unpaired surrogates, which JSON can express and UTF-8 cannot."""
    return text if text.isascii() else text.encode(errors="backslashreplace").decode()


def is_bigint(value: Any) -> bool:
    """Whether the value was written as an integer and fits 64 bits."""
    return type(value) is int and -(2**63) <= value < 2**63


def elements(values: list) -> list:
    """The elements of those parsed values that are lists."""
    return [element for value in values if type(value) is list for element in value]
