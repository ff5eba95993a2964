"""Executor-side helpers for inspecting the structure of arbitrarily nested JSON."""

import json
import re

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]|[^][{}",:\s]+')
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def parse_json_structure(valid_json: str) -> object:
    """Parse valid JSON of any nesting depth, converting all numbers to floats."""
    try:
        return json.loads(valid_json, parse_int=float)
    except RecursionError:
        return _parse_iteratively(valid_json)


def json_type(value: object) -> str:
    return _JSON_TYPES[type(value)]


def sanitize_key(key: str) -> str:
    """Replace unpaired surrogates in a key, since UTF-8 can't encode them."""
    return key.encode(errors="replace").decode()


def _parse_iteratively(valid_json: str) -> object:
    stack: list[list] = [[]]
    for token in _TOKEN_PATTERN.findall(valid_json):
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            items = stack.pop()
            stack[-1].append(
                items if token == "]" else dict(zip(items[::2], items[1::2]))
            )
        else:
            stack[-1].append(json.loads(token, parse_int=float))
    return stack[0][0]
