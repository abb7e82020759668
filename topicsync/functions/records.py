"""JSON text of output records, built by splicing.

Bodies are carried as the JSON text of the message (without byte-order mark)
and spliced unchanged into the output, so no body is re-serialized: numbers
keep their written form and field order is preserved. Keys and topic names are
escaped by Spark's JSON writer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(value: Column) -> Column:
    """A string column as a JSON string literal (quoted and escaped)."""
    wrapped = F.to_json(F.struct(value.alias("v")))  # {"v":...}
    return F.substr(wrapped, F.lit(6), F.length(wrapped) - F.lit(6))


def body_or_null(body: Column) -> Column:
    """A body's JSON text, or ``null`` for a NULL message value."""
    return F.coalesce(body, F.lit("null"))


def json_object(fields: list[tuple[Column, Column]]) -> Column:
    """``{name: value, ...}`` from (JSON name text, JSON value text) pairs, in order."""
    parts = [F.lit("{")]
    for i, (name, value) in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.extend([name, F.lit(":"), value])
    parts.append(F.lit("}"))
    return F.concat(*parts)
