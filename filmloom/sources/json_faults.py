"""Diagnose why text is not a single strict JSON object (RFC 8259). Runs on executors and has no project imports."""

from __future__ import annotations

import re

NOT_AN_OBJECT = "not_an_object"
CUT_OFF = "cut_off"
TRAILING_TEXT = "trailing_text"
BAD_SYNTAX = "bad_syntax"

_SPACE = re.compile(r"[ \t\r\n]*")
_OPEN_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_WHOLE_NUMBER = r"-?(?:0|[1-9][0-9]*+)"
_DECIMAL = rf"{_WHOLE_NUMBER}(?:\.[0-9]++)?"
# The token type is "s" for a string, "v" for any other scalar, or the punctuation character itself.
_TOKEN = re.compile(
    rf'(?P<s>{_OPEN_STRING}")|(?P<v>{_DECIMAL}(?:[eE][+-]?[0-9]++)?|true|false|null)|[][{{}}:,]'
)
_UNFINISHED_TOKEN = re.compile(
    rf"(?P<s>{_OPEN_STRING}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?)"
    rf"|(?P<v>-|{_WHOLE_NUMBER}\.|{_DECIMAL}[eE][+-]?|t|tr|tru|f|fa|fal|fals|n|nu|nul)"
)
_VALUE = "sv[{"


def find_json_error(text: str) -> tuple[str, int | None]:
    """Return the error reason and its code point offset, or None for the offset if there is no syntax error.

    A well-formed object may still exceed a parser's limits, so it is reported as bad syntax at the end of the text.
    """
    bracket_stack = []
    expected_types = _VALUE
    expects_key = False
    position = _SPACE.match(text).end()
    is_object = text.startswith("{", position)
    while expected_types:
        partial_token = _UNFINISHED_TOKEN.fullmatch(text, position)
        token = _TOKEN.match(text, position)
        if position == len(text) or (
            partial_token and partial_token.lastgroup in expected_types
        ):
            return CUT_OFF, len(text)
        if (
            not token
            or (token_type := token.lastgroup or token[0]) not in expected_types
        ):
            return BAD_SYNTAX, position
        if token_type in "[{":
            bracket_stack.append("]" if token_type == "[" else "}")
        elif token_type in "]}":
            bracket_stack.pop()
        if token_type in "[{,":
            expects_key = bracket_stack[-1] == "}"
            expected_types = ("s" if expects_key else _VALUE) + (
                "" if token_type == "," else bracket_stack[-1]
            )
        elif token_type == "s" and expects_key:
            expected_types = ":"
        elif token_type == ":":
            expected_types, expects_key = _VALUE, False
        else:
            expected_types = "," + bracket_stack[-1] if bracket_stack else ""
        position = _SPACE.match(text, token.end()).end()
    if position < len(text):
        return TRAILING_TEXT if is_object else BAD_SYNTAX, position
    return (BAD_SYNTAX, position) if is_object else (NOT_AN_OBJECT, None)
