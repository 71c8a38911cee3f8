"""Plain-Python models of the JSON rules, used as brute-force references."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

INVALID = object()

def _texts(v):
    """Every string in a parsed value, keys included."""
    if isinstance(v, str):
        yield v
    elif isinstance(v, dict):
        for k, x in v.items():
            yield k
            yield from _texts(x)
    elif isinstance(v, list):
        for x in v:
            yield from _texts(x)


def _reject(name):
    raise ValueError(name)


def parse(text):
    """The parsed value, or INVALID unless the text is exactly one RFC 8259 value."""
    if text is None:
        return INVALID
    t = text.strip(" \t\r\n")
    if not t:
        return INVALID
    try:
        value = json.loads(t, parse_constant=_reject)
    except ValueError:
        return INVALID
    return INVALID if any(re.search("[\0\ud800-\udfff]", x) for x in _texts(value)) else value


def kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def scalar_eq(a, b) -> bool:
    if kind(a) != kind(b) or kind(a) in ("object", "array"):
        return False
    return a == b


def contains(doc, pat, top: bool = True) -> bool:
    if isinstance(pat, dict):
        return isinstance(doc, dict) and all(
            k in doc and contains(doc[k], v, False) for k, v in pat.items())
    if isinstance(pat, list):
        return isinstance(doc, list) and all(
            any(contains(d, p, False) for d in doc) for p in pat)
    if top and isinstance(doc, list):
        return any(scalar_eq(d, pat) for d in doc)
    return scalar_eq(doc, pat)


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def canon(text):
    """Parsed JSON text for comparing values (key order and spelling ignored)."""
    return None if text is None else json.loads(text)
