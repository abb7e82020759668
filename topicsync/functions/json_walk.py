"""Small per-record JSON walks that need a body's written form.

Spark's JSON and variant readers normalize numbers (``2.10`` reads as ``2.1``,
``1.0`` as ``1``), so questions about the exact written value, or about the
type of every node of a body, are answered by walking the body with Python's
JSON reader. These functions run inside Arrow-batched pandas UDFs; Spark
partitions the records and aggregates the results.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Number(str):
    """A JSON number keeping its written text."""

    is_integer = False


class _Integer(_Number):
    is_integer = True


def _reject(name):
    raise ValueError(f"not JSON: {name}")


def load(text: str):
    """Parse JSON keeping number texts; repeated field names: the last wins."""
    return json.loads(text, parse_int=_Integer, parse_float=_Number, parse_constant=_reject)


def json_type(node) -> str:
    if node is None:
        return "null"
    if isinstance(node, bool):
        return "boolean"
    if isinstance(node, _Number):
        return "integer" if node.is_integer else "decimal"
    if isinstance(node, str):
        return "string"
    if isinstance(node, dict):
        return "object"
    return "array"


def path_types(text: str) -> list[tuple[str, str]]:
    """Every (path, type) of a body, once each. Fields join with ``.``, array
    elements add ``[]``; the root's path is empty."""
    found = set()
    stack = [("", load(text))]
    while stack:
        path, node = stack.pop()
        found.add((path, json_type(node)))
        if isinstance(node, dict):
            for k, v in node.items():
                stack.append((f"{path}.{k}" if path else k, v))
        elif isinstance(node, list):
            for v in node:
                stack.append((f"{path}[]", v))
    return sorted(found)


def _at(node, path: str):
    for seg in path.split("."):
        if isinstance(node, dict) and seg in node:
            node = node[seg]
        elif isinstance(node, list) and seg.isdigit() and int(seg) < len(node):
            node = node[int(seg)]
        else:
            return _MISSING
    return node


_MISSING = object()


def dump(node) -> str:
    """Compact JSON text of a parsed node, numbers as written."""
    if isinstance(node, _Number):
        return str(node)
    if isinstance(node, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + dump(v) for k, v in node.items()) + "}"
    if isinstance(node, list):
        return "[" + ",".join(dump(v) for v in node) + "]"
    return json.dumps(node, ensure_ascii=False)


def raw_value(node) -> list:
    """[kind, exact JSON text] of a value, kinds as for key texts."""
    if node is _MISSING:
        return ["missing", ""]
    kind = json_type(node)
    return ["container" if kind in ("object", "array") else kind, dump(node)]


def raw_tuple(text: str | None, paths: list[str]) -> str:
    """The written values at ``paths`` as one JSON text, for exact comparison."""
    body = None if text is None else load(text)
    return json.dumps([raw_value(_MISSING if body is None else _at(body, p)) for p in paths],
                      ensure_ascii=False)


def _as_text(text: str) -> str:
    """Half of a surrogate pair, which an escape can spell, is no character: it becomes a question mark."""
    return text.encode("utf-8", "replace").decode("utf-8")


PATH_TYPES = T.ArrayType(T.StructType([T.StructField("path", T.StringType()),
                                       T.StructField("json_type", T.StringType())]))


@F.pandas_udf(PATH_TYPES)
def path_types_udf(bodies: pd.Series) -> pd.Series:
    """The paths and types of each body, once each; none where there is no body."""
    def found(body):
        return [] if pd.isna(body) else sorted({(_as_text(p), t) for p, t in path_types(body)})

    return bodies.map(lambda b: [{"path": p, "json_type": t} for p, t in found(b)])


def raw_tuple_udf(left_topic: str, left_paths: list[str], right_paths: list[str]):
    """A pandas UDF of ``(topic, body)`` giving ``raw_tuple`` of the body at its
    side's paths (the left topic's paths, else the right's)."""
    lp, rp = list(left_paths), list(right_paths)

    @F.pandas_udf(T.StringType())
    def udf(topics: pd.Series, bodies: pd.Series) -> pd.Series:
        return pd.Series([_as_text(raw_tuple(None if pd.isna(b) else b, lp if t == left_topic else rp))
                          for t, b in zip(topics, bodies)])

    return udf
