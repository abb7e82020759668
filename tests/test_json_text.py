"""Key text rules and strict body decoding, against the Python model."""

import json

import pytest
from pyspark.sql import functions as F

import model
from topicsync.functions.json_text import MAX_DEPTH, decode_columns, key_text, path_kind_text

BODIES = [
    '{"a":{"v":"x"}}', '{"a":{"v":2.10}}', '{"a":{"v":1.0}}', '{"a":{"v":1e3}}', '{"a":{"v":7}}',
    '{"a":{"v":true}}', '{"a":{"v":false}}', '{"a":{"v":null}}', '{"a":{}}', '{"a":{"v":{"z":1}}}',
    '{"a":{"v":[1]}}', '{"a":{"v":"1","v":"2"}}', '{"a":{"v":" Café​\U0001F600 "}}',
    '{"a":{"v":"a:b"}}', '{"a":{"v":-3}}', '{"a":{"v":1.5e7}}', '{"a":{"v":0.001}}', '{"a":["idx"]}',
    '{"a":{"0":"zero"}}', '{"a/b":{"v":"slash"}}', '"just text"', '[1,2]', 'null', '{"a":{"v":12.50}}',
    '{"a":{"v":%s}}' % ("1" * 40), '{"a":{"v":1234567890123456789.0}}', '{"a":{"v":-0.0}}', '{"a":{"v":0.0}}',
    '{"a":{"v":12345678901234567890}}', '{"a":{"v":1e400}}', '{"a":{"v":1,"v":-0.0}}',
]
# Made-up broken messages, as a topic log may hold them.
BROKEN = [b'{"a":1', b'{"a":1} x', b'{"a":1}{"b":2}', b'{"a":1},{"b":2}', b'', b'   ', b"{'a':1}",
          b'{"a":NaN}', b'\xff\xfe{"a":1}', '{"a":"é'.encode()[:-1]]


@pytest.mark.parametrize("path", ["a.v", "a.0", "a/b.v", "a"])
def test_kind_and_text_match_model(spark, path):
    df = spark.createDataFrame([(b.encode(),) for b in BODIES], "value binary")
    dec = decode_columns(F.col("value"))
    kind, text = path_kind_text(dec["variant"], path, dec["body"])
    got = [(r.kind, r.text) for r in df.select(kind.alias("kind"), text.alias("text")).collect()]
    want = [model.kind_text(model.parse(b.encode())[1], path) for b in BODIES]
    assert got == want


def test_duplicate_fields_last_wins(spark):
    df = spark.createDataFrame([(b'{"g":"a","g":"b","v":1}',)], "value binary")
    dec = decode_columns(F.col("value"))
    assert df.select(key_text(dec["variant"], ["g", "v", "missing"], dec["body"])).first()[0] == "b:1:"


def test_byte_order_mark_is_ignored(spark):
    df = spark.createDataFrame([("﻿" + '{"g":"x"}').encode()], "binary").toDF("value")
    dec = decode_columns(F.col("value"))
    row = df.select(dec["ok"].alias("ok"), dec["body"].alias("body"),
                    key_text(dec["variant"], ["g"], dec["body"]).alias("key")).first()
    assert row.ok and json.loads(row.body) == {"g": "x"} and row.key == "x"


def test_broken_values_are_unreadable(spark):
    df = spark.createDataFrame([(b,) for b in BROKEN] + [(None,)], "value binary")
    dec = decode_columns(F.col("value"))
    got = [r.ok for r in df.select(dec["ok"].alias("ok")).collect()]
    want = [model.parse(b)[0] for b in BROKEN] + [True]
    assert got == want
    assert want[:-1] == [False] * len(BROKEN)


def test_missing_paths_keep_their_separators(spark):
    df = spark.createDataFrame([(b"{}",), (None,)], "value binary")
    dec = decode_columns(F.col("value"))
    assert [r[0] for r in df.select(key_text(dec["variant"], ["a", "b", "c"], dec["body"])).collect()] == ["::", "::"]


def test_only_one_whole_value_is_readable(spark):
    """Made-up broken texts are refused; long, deep and large values are read."""
    texts = {'{"v":1}]': False, '{"v":1}] junk': False, '{"v":1}],[{"v":2}': False, "{},{}": False, "": False,
             "NaN": False, "{'v':1}": False, "null": True, ' {"v":1,"v":2} ': True,
             '{"v":"' + "x" * 21_000_000 + '"}': True, "[" * 1100 + "]" * 1100: True, '{"v":' + "1" * 1100 + "}": True}
    rows = [(n, text.encode()) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "n int, value binary")
    got = {r.n: r.ok for r in df.select("n", decode_columns(F.col("value"))["ok"].alias("ok")).collect()}
    assert got == dict(enumerate(texts.values()))


def test_deep_nesting_is_refused_and_ends_nothing(spark):
    """Made-up messages. Each runs through key lookup, which must not run out of stack."""
    def nested(levels):
        return b'{"a":' * levels + b"1" + b"}" * levels

    values = {1: (nested(1), None), 2: (nested(1000), None), 3: (nested(MAX_DEPTH), None), 4: (nested(5000), "too_deep"),
              5: (nested(200_000), "too_deep"), 6: (nested(5000)[:-1], "invalid_json"), 7: (b"[" * 5000, "invalid_json")}
    df = spark.createDataFrame([(n, value) for n, (value, _) in values.items()], "n int, value binary")
    dec = decode_columns(F.col("value"))
    rows = df.select("n", dec["reason"].alias("reason"), key_text(dec["variant"], ["a", "a.a"], dec["body"]).alias("key")).collect()
    assert {r.n: r.reason for r in rows} == {n: reason for n, (_, reason) in values.items()}
    assert {r.n: r.key for r in rows if r.reason is None} == {1: "1:", 2: ":", 3: ":"}
