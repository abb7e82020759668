"""Reading message bodies: strict JSON checks and key text at dotted paths.

All of this is built from Spark's own JSON and variant expressions, so it runs
inside whole-stage code generation. Bodies are parsed once per record into a
variant; every key path is then a cheap lookup into that binary value.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# A byte-order mark may lead a message; it is not part of the JSON text.
BOM = "﻿"

# Kinds of value a key path can hold.
KINDS = ("string", "integer", "decimal", "boolean", "null", "missing", "container")


def raw_text(value: Column) -> Column:
    """Message bytes as text, without a leading byte-order mark."""
    text = value.cast("string")
    return F.when(F.startswith(text, F.lit(BOM)), F.substring(text, 2, 2_147_483_647)).otherwise(text)


# Deepest nesting that is read. Parsing descends a level per call, so a few
# thousand levels would exhaust an executor's default stack and end its process.
# Copying a parsed value or asking for its schema takes several calls per level,
# so neither is done with objects and arrays.
MAX_DEPTH = 1100

# Where a parsed message has its body: it is read as the first element of an array.
ROOT = "$[0]"

# A message of any size that the job accepts may be one long value. The array
# that messages are wrapped in adds a level.
PARSER_OPTIONS = {"maxStringLen": "2147483647", "maxNestingDepth": str(MAX_DEPTH + 1), "maxNumLen": "2147483647",
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped(text: Column) -> tuple[Column, Column]:
    """An array of the text's value and the text's hash, and that hash.

    A reader stops after the first value. Only a text that is exactly one value
    leaves the hash as the second and last element, whatever brackets or commas
    it holds.
    """
    mark = F.xxhash64(text)
    return F.from_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")), "variant", PARSER_OPTIONS), mark


def _too_deep(text: Column) -> Column:
    """Whether a text that was not read is JSON with more than ``MAX_DEPTH`` levels.

    The text stands for a field that is not asked for, which the parser skips
    without descending into it.
    """
    brackets = F.length(text) - F.length(F.translate(text, "[{", ""))
    options = {**PARSER_OPTIONS, "maxNestingDepth": "2147483647", "columnNameOfCorruptRecord": "bad"}
    skipped = F.from_json(F.concat(F.lit('{"m":'), text, F.lit("}")), "none int, bad string", options)
    return F.when(brackets > MAX_DEPTH, skipped["bad"].isNull()).otherwise(False)


def decode_columns(value: Column) -> dict[str, Column]:
    """Expressions that decode one message value.

    Returns ``text`` (value without byte-order mark), ``ok``, ``reason``,
    ``body`` and ``variant``. ``ok`` is true for a NULL value and for valid
    UTF-8 holding exactly one JSON value of up to ``MAX_DEPTH`` levels after an
    optional byte-order mark; repeated field names are allowed (the session must set
    ``spark.sql.variant.allowDuplicateKeys``; the last occurrence wins).
    ``reason`` says why a value is not ok: ``invalid_utf8``, ``too_deep`` or ``invalid_json``.
    ``body`` is the JSON text without the mark and ``variant`` holds its parsed
    form at ``ROOT``; both are NULL for NULL or unreadable values.
    """
    text = raw_text(value)
    utf8 = F.is_valid_utf8(value.cast("string"))
    wrapped, mark = _wrapped(text)
    marked = F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == mark, F.lit(False))
    readable = utf8 & marked & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    ok = value.isNull() | F.coalesce(readable, F.lit(False))
    return {
        "text": text,
        "ok": ok,
        "reason": F.when(~ok, F.when(~utf8, "invalid_utf8").when(_too_deep(text), "too_deep").otherwise("invalid_json")),
        "body": F.when(readable, text),
        "variant": F.when(readable, wrapped),
    }


def split_path(path: str) -> list[str]:
    """Split a dotted key path. Only ``.`` separates; ``a/b`` is one field name."""
    return path.split(".")


def _segment(seg: str, as_index: bool) -> str:
    if as_index:
        return f"[{int(seg)}]"
    if '"' not in seg:
        return f'["{seg}"]'
    if "'" not in seg:
        return f"['{seg}']"
    raise ValueError(f"field name {seg!r} holds both quote characters")


def variant_paths(path: str) -> list[str]:
    """Variant extraction paths for a dotted path.

    A segment of digits names a field of an object or an element of an array,
    whichever the body holds there, so every reading is listed.
    """
    readings = [""]
    for seg in split_path(path):
        options = [False, True] if seg.isdigit() else [False]
        readings = [r + _segment(seg, idx) for r in readings for idx in options]
    return [ROOT + r for r in readings]


def is_object(variant: Column, path: str) -> Column:
    """Whether there is a JSON object at a variant path, told without reading its fields."""
    return F.try_variant_get(variant, path, "struct<_: boolean>").isNotNull()


def is_container(variant: Column, path: str) -> Column:
    """Whether a dotted path leads to an object or array."""
    return reduce(or_, (is_object(variant, p) | F.try_variant_get(variant, p, "array<boolean>").isNotNull()
                        for p in variant_paths(path)))


def found_at(variant: Column, path: str) -> Column:
    """What a dotted path leads to, NULL when absent."""
    return F.coalesce(*(F.try_variant_get(variant, p, "variant") for p in variant_paths(path)))


def value_at(variant: Column, path: str) -> tuple[Column, Column]:
    """Whether a dotted path leads to an object or array, and otherwise the value there, NULL when absent."""
    container = is_container(variant, path)
    return container, F.when(~container, found_at(variant, path))


def kind_of(node: Column) -> Column:
    """Kind of a variant value that is no container: string, integer, decimal, boolean, null, missing."""
    sch = F.schema_of_variant(node)
    # Parsing keeps a number's digits but not its written form: "1.0" becomes
    # DECIMAL(1,0). A scale-0 decimal of up to 18 digits was therefore written
    # with a fraction or exponent; longer ones are integers beyond BIGINT.
    dec_digits = F.regexp_extract(sch, r"^DECIMAL\((\d+),0\)$", 1)
    return (
        F.when(node.isNull(), F.lit("missing"))
        .when(F.is_variant_null(node), F.lit("null"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .when(sch.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when((dec_digits != "") & (dec_digits.cast("int") > 18), F.lit("integer"))
        .otherwise(F.lit("decimal"))
    )


def text_of(node: Column, kind: Column) -> Column:
    """Key text of a variant value given its kind.

    Strings exactly; integers and booleans as JSON text; decimals as the
    shortest double text, keeping ``.0`` (2.10 gives 2.1, 1e3 gives 1000.0);
    ``null`` for JSON null; empty for a missing value or a container.
    """
    as_string = F.try_variant_get(node, "$", "string")
    return (
        F.when(kind.isin("string", "integer", "boolean"), as_string)
        .when(kind == "decimal", F.try_variant_get(node, "$", "double").cast("string"))
        .when(kind == "null", F.lit("null"))
        .otherwise(F.lit(""))
    )


def doubtful_number(node: Column) -> Column:
    """Whether a variant number no longer tells how it was written: a double may
    have been a long integer, a long decimal without a fraction either kind, and
    a decimal zero has lost its sign."""
    sch = F.schema_of_variant(node)
    digits = F.regexp_extract(sch, r"^DECIMAL\((\d+),0\)$", 1)
    zero = F.try_variant_get(node, "$", "double") == 0
    return (sch == "DOUBLE") | ((digits != "") & ((digits.cast("int") > 18) | zero))


def written_number(body: Column, path: str) -> Column:
    """The number at ``path`` as a body's text has it. Only paths of field names
    are followed; others give NULL."""
    fields = split_path(path)
    schema = StringType()
    for name in reversed(fields):
        schema = StructType().add(name, schema)
    found = F.from_json(body, schema, PARSER_OPTIONS)
    for name in fields:
        found = found.getField(name)
    return found


def number_text(found: Column) -> Column:
    """Key text of a number from ``written_number``: integers digit by digit,
    decimals as the shortest double text."""
    # Doubles are sometimes printed with a digit more than the 17 that always suffice.
    short = F.translate(F.format_string("%.16E", found.cast("double")), "+", "")
    short = F.regexp_replace(short, r"E(-?)0+(?=\d)", "E$1")
    found = F.when(found.rlike(r"^-?\d\.\d{17,}E"), short).otherwise(found)
    return F.translate(found, '"', "")  # numbers beyond all doubles come as "Infinity"


def path_kind_text(variant: Column, path: str, body: Column) -> tuple[Column, Column]:
    """``(kind, text)`` of the value at ``path`` of a parsed body; ``body`` is its
    text, which is read again only for the rare numbers that need it."""
    container, node = value_at(variant, path)
    kind = F.when(container, "container").otherwise(kind_of(node))
    written = F.when(doubtful_number(node), number_text(written_number(body, path)))
    exact = F.when(written.isNull(), kind).when(written.rlike(r"^-?\d+$"), F.lit("integer")).otherwise(F.lit("decimal"))
    return exact, F.coalesce(written, text_of(node, kind), F.lit(""))


def path_values(variant: Column, paths: tuple[str, ...] | list[str], body: Column) -> Column:
    """``array<struct<kind, text>>``: the value at each path, in list order."""
    items = []
    for p in paths:
        kind, text = path_kind_text(variant, p, body)
        items.append(F.struct(kind.alias("kind"), text.alias("text")))
    return F.array(*items)


def join_texts(values: Column) -> Column:
    """Join key from ``path_values``: the texts joined by ``:``."""
    return F.array_join(F.transform(values, lambda v: v["text"]), ":")


def key_text(variant: Column, paths: tuple[str, ...] | list[str], body: Column) -> Column:
    """Join key of a body: the texts at ``paths`` joined by ``:``, never NULL.

    Colons inside values are not escaped, so ``("a:b", "c")`` and
    ``("a", "b:c")`` give the same key, and a body without any of three paths
    gives ``::``.
    """
    return join_texts(path_values(variant, paths, body))


def with_side_values(decoded: DataFrame, side: Column, left_paths: tuple[str, ...] | list[str],
                     right_paths: tuple[str, ...] | list[str]) -> tuple[DataFrame, Column, Column]:
    """Decoded messages with the values at the key paths of their side (0: left):
    the table, whether these hold no key value at all, and the join key.

    Every step names its results. As a single expression, each mention of a value
    would repeat all that leads to it, which takes seconds to plan.
    """
    def chosen(left: Column | None, right: Column | None) -> Column:
        if left is None or right is None:
            return left if right is None else right
        return F.when(F.col("_side") == 0, left).otherwise(right)

    number = range(max(len(left_paths), len(right_paths)))
    own = [[paths[i] if i < len(paths) else None for paths in (left_paths, right_paths)] for i in number]

    def each(of) -> list[Column]:
        return [chosen(*(None if p is None else of(p) for p in pair)) for pair in own]

    variant, body = F.col("variant"), F.col("body")
    rows = decoded.withColumn("_side", side)
    rows = rows.withColumns({
        **{f"_container_{i}": c for i, c in enumerate(each(lambda p: is_container(variant, p)))},
        **{f"_found_{i}": c for i, c in enumerate(each(lambda p: found_at(variant, p)))}})
    rows = rows.withColumns({f"_node_{i}": F.when(~F.col(f"_container_{i}"), F.col(f"_found_{i}")) for i in number})
    rows = rows.withColumns({f"_written_{i}": F.when(doubtful_number(F.col(f"_node_{i}")), c)
                             for i, c in enumerate(each(lambda p: written_number(body, p)))})
    rows = rows.withColumns({f"_kind_{i}": F.when(F.col(f"_container_{i}"), "container").otherwise(kind_of(F.col(f"_node_{i}")))
                             for i in number})
    texts = [F.coalesce(number_text(F.col(f"_written_{i}")), text_of(F.col(f"_node_{i}"), F.col(f"_kind_{i}")), F.lit("")) for i in number]
    empty = [F.col(f"_kind_{i}").isin("missing", "null", "container") for i in number]

    def by_side(join) -> Column:
        if len(left_paths) == len(right_paths):
            return join(len(left_paths))
        return chosen(join(len(left_paths)), join(len(right_paths)))

    return (rows, by_side(lambda n: reduce(and_, empty[:n], F.lit(True))), by_side(lambda n: F.concat_ws(":", *texts[:n])))
