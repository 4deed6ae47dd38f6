"""A plain-Python decoder of feed lines, the brute-force reference for the Spark decoder.

Numbers are kept as their literal text (json hooks), unquoted field names
are quoted first, and a line is good only when it parses to one object.
"""

from __future__ import annotations

import json
import re

_UNQUOTED = re.compile(r'([{,]\s*)([A-Za-z_$][A-Za-z0-9_$]*)(\s*:)')


class Literal(str):
    """A JSON number, kept as written."""


def load(line: str):
    hooks = dict(parse_float=Literal, parse_int=Literal)
    for text in (line, _UNQUOTED.sub(r'\1"\2"\3', line)):
        try:
            obj = json.loads(text, **hooks)
        except ValueError:
            continue
        return obj if isinstance(obj, dict) else None
    return None


def unwrap(v):
    if isinstance(v, dict):
        for k in ("$numberLong", "$oid"):
            if k in v:
                return v[k]
    return v


def text(v):
    v = unwrap(v)
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def integer(v):
    w = unwrap(v)
    if isinstance(v, str) and not isinstance(v, Literal):
        return int(v) if re.fullmatch(r"[0-9]+", v) else None
    if isinstance(w, str) and re.fullmatch(r"-?[0-9]+", w):
        return int(w)
    return None


def record(line: str):
    """``(comment_id, reference_name, time_stamp)`` of a good line, else None."""
    obj = load(line)
    if obj is None:
        return None
    return text(obj.get("comment_id")), text(obj.get("reference_name")), integer(obj.get("time_stamp"))


def document(line: str):
    """All ten document fields of a good line, else None."""
    obj = load(line)
    if obj is None:
        return None

    def plain(v):
        return v if isinstance(v, str) and not isinstance(v, Literal) else None

    images = obj.get("images")
    attrs = obj.get("product_attrs")
    score = integer(obj.get("score"))
    return (
        text(obj.get("_id")),
        text(obj.get("comment_id")),
        integer(obj.get("reference_id")),
        text(obj.get("reference_name")),
        integer(obj.get("time_stamp")),
        plain(obj.get("content")),
        score if score is not None and -2**31 <= score < 2**31 else None,
        plain(obj.get("nickname")),
        images if isinstance(images, list) and all(plain(x) is not None for x in images) else None,
        (plain(attrs.get("color")), plain(attrs.get("spec"))) if isinstance(attrs, dict) else None,
    )
