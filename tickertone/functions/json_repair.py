"""Repair the minority of search responses that contain malformed JSON."""

from __future__ import annotations

import json
import re

_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f]")
_SCALAR = re.compile(r"true|false|null|-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
_SCALAR_PREFIX = re.compile(
    r"t|tr|tru|true|f|fa|fal|fals|false|n|nu|nul|null|-|-?(0|[1-9]\d*)(\.\d*|(\.\d+)?[eE][+-]?\d*)?",
    re.ASCII,
)
_VALUE_START = '{["-0123456789tfn'


def parse_with_repair(body: str) -> tuple[str, dict | None]:
    """Parse `body` as a JSON object, applying only as much repair as needed.

    Return (status, object), where status is 'clean', 'cleaned', 'repaired' or 'rejected'.
    """
    if (parsed := _parse_object_strict(body)) is not None:
        return "clean", parsed
    cleaned = body.translate({ord("\\"): "\\\\", ord("\n"): None})
    if (parsed := _parse_object_strict(cleaned)) is not None:
        return "cleaned", parsed
    parsed = _parse_object_strict(drop_invalid_characters(cleaned))
    return ("rejected" if parsed is None else "repaired"), parsed


def _parse_object_strict(text: str) -> dict | None:
    """Parse a JSON object, returning None for any other input.

    Numbers are kept as strings because all fields are strings. `int` raises on NaN and Infinity, which are not
    valid JSON.
    """
    try:
        value = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def drop_invalid_characters(text: str) -> str:
    """Drop characters that are invalid at their position in a JSON object, in a single pass.

    All backslashes in `text` must be doubled, so that every quote opens or closes a string.
    """
    output, bracket_stack = [], []
    allowed_chars = "{"
    expects_key = False
    scalar = ""
    chars = iter(text)
    for char in chars:
        if scalar:
            if _SCALAR_PREFIX.fullmatch(scalar + char):
                scalar += char
                continue
            if not _SCALAR.fullmatch(scalar) or char not in allowed_chars + " \t\r\n":
                continue
            output.append(scalar)
            scalar = ""
        if char not in allowed_chars:
            continue
        if char == "{":
            bracket_stack.append("}")
            allowed_chars, expects_key = '"}', True
        elif char == "[":
            bracket_stack.append("]")
            allowed_chars = _VALUE_START + "]"
        elif char in ":,":
            expects_key = char == "," and bracket_stack[-1] == "}"
            allowed_chars = '"' if expects_key else _VALUE_START
        elif char in "}]":
            bracket_stack.pop()
            allowed_chars = "," + bracket_stack[-1] if bracket_stack else ""
        elif char == '"':
            content = "".join(iter(lambda: next(chars, '"'), '"'))
            output.append('"' + _CONTROL_CHARACTERS.sub("", content))
            allowed_chars = ":" if expects_key else "," + bracket_stack[-1]
        else:
            scalar = char
            allowed_chars = "," + bracket_stack[-1]
            continue
        output.append(char)
    return "".join(output)
