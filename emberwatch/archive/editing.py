"""Parse JSON of any size and depth in Python, and edit individual members while preserving all other text."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple, NoReturn

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_TOKEN_SEPARATORS = re.compile(r"[ \t\r\n,:]*")


class JsonMember(NamedTuple):
    """A JSON object member, with the spans of its name and value in the source text."""

    name: str
    value: object
    name_span: slice
    value_span: slice


def parse_json_object(text: str | None) -> dict | None:
    """Parse ``text`` if it is exactly one complete JSON object, else return None. Integers may be ``Decimal``."""
    try:
        value, end = _parse_value(text or "", _WHITESPACE.match(text or "").end())
    except ValueError:
        return None
    return (
        value if isinstance(value, dict) and _WHITESPACE.fullmatch(text, end) else None
    )


def members(text: str) -> Iterator[JsonMember]:
    """Yield the top-level members of a valid JSON object."""
    pos = _TOKEN_SEPARATORS.match(text, text.index("{") + 1).end()
    while text[pos] != "}":
        name, name_end = _parse_value(text, pos)
        value_start = _TOKEN_SEPARATORS.match(text, name_end).end()
        value, value_end = _parse_value(text, value_start)
        yield JsonMember(
            name, value, slice(pos, name_end), slice(value_start, value_end)
        )
        pos = _TOKEN_SEPARATORS.match(text, value_end).end()


def edit_members(text: str, edit: Callable[[str, str], tuple[str, str]]) -> str:
    """Apply ``edit`` to the name and raw value text of each top-level member of a valid JSON object."""
    parts, pos = [], 0
    for name, _, name_span, value_span in members(text):
        new_name, new_value = edit(name, text[value_span])
        name_json = (
            text[name_span]
            if new_name == name
            else json.dumps(new_name, ensure_ascii=False)
        )
        parts += [
            text[pos : name_span.start],
            name_json,
            text[name_span.stop : value_span.start],
            new_value,
        ]
        pos = value_span.stop
    return "".join(parts) + text[pos:]


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _parse_value(text: str, pos: int) -> tuple[object, int]:
    """Return the JSON value at ``pos`` and its end offset. Long inputs use ``Decimal`` to avoid the ``int`` digit limit."""
    int_type = Decimal if len(text) > sys.get_int_max_str_digits() else int
    decode = json.JSONDecoder(
        parse_int=int_type, parse_constant=_reject_json_constant
    ).raw_decode
    try:
        return decode(text, pos)
    except RecursionError:
        return _parse_nested_value(text, pos, decode)


def _parse_nested_value(
    text: str, pos: int, decode: Callable[[str, int], tuple[object, int]]
) -> tuple[object, int]:
    """Parse an array or object iteratively, decoding each level with ``[]`` placeholders for nested containers."""
    stack: list[tuple[list[str], list[object]]] = []
    for token in re.compile(r'"(?:[^"\\]++|\\.)*+"|([\[{])|([\]}])').finditer(
        text, pos
    ):
        if token[1]:
            if stack:
                stack[-1][0].append(text[pos : token.start()] + "[]")
            stack.append(([], []))
            pos = token.start()
        elif token[2]:
            parts, children = stack.pop()
            value = decode("".join(parts) + text[pos : token.end()], 0)[0]
            keys = value if isinstance(value, dict) else range(len(value))
            for key, child in zip(
                [key for key in keys if value[key] == []], children, strict=True
            ):
                value[key] = child
            pos = token.end()
            if not stack:
                return value, pos
            stack[-1][1].append(value)
    raise ValueError("the text ends inside a value")
