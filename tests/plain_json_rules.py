"""Plain-Python statement of the JSON rules, used as a brute-force check.

A parse succeeds only when the whole text is one JSON value without NaN,
infinities or repeated object keys. Canonical text sorts keys, drops whitespace,
writes numbers in shortest form without an exponent and leaves non-ASCII unescaped.
"""

from __future__ import annotations

import json
from decimal import Decimal


class ParseError(ValueError):
    pass


def _no_constants(name):
    raise ParseError(name)


def _unique_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ParseError("repeated key")
    return dict(pairs)


def strict_loads(text: str):
    try:
        return json.loads(text, parse_constant=_no_constants, object_pairs_hook=_unique_pairs)
    except (ValueError, RecursionError) as exc:
        raise ParseError(str(exc)) from exc


def canonical(v) -> str:
    if isinstance(v, float):
        text = format(Decimal(repr(v)), "f")
        text = text.rstrip("0").rstrip(".") if "." in text else text
        return "0" if text == "-0" else text
    if isinstance(v, list):
        return "[" + ",".join(map(canonical, v)) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{canonical(x)}" for k, x in sorted(v.items())) + "}"
    return json.dumps(v, ensure_ascii=False)


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def unwrap(text, max_parses: int = 8) -> str:
    if text is None or text == "NaN":
        return "null"
    value = text
    for _ in range(max_parses):
        try:
            value = strict_loads(value)
        except ParseError:
            return "{}"
        if not isinstance(value, str):
            return canonical(value)
    return "{}"


def repair(text) -> str:
    if text is None or text == "NaN":
        return "null"
    try:
        value = strict_loads(text)
        if isinstance(value, str):
            value = strict_loads(value)
    except ParseError:
        return json.dumps(text, ensure_ascii=False)
    return canonical(value)


def parse_once(text):
    """(kind, canonical) or (None, None) for missing, invalid, NaN or null."""
    if text is None:
        return None, None
    try:
        value = strict_loads(text)
    except ParseError:
        return None, None
    if value is None:
        return None, None
    return kind(value), canonical(value)


def classify(text) -> str:
    if text is None:
        return "missing"
    if text == "NaN":
        return "null"
    try:
        return kind(strict_loads(text))
    except ParseError:
        return "invalid"


def depth(text):
    """(state, depth) as counted by the encoding-depth report."""
    if text is None:
        return "missing", None
    if text == "NaN":
        return "nan", None
    value, parses = text, 0
    while isinstance(value, str):
        try:
            value = strict_loads(value)
        except ParseError:
            return "invalid", parses
        parses += 1
    return "ok", parses
