"""Edge cases of the JSON column functions, checked against the documented rules."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import (
    array_length, as_text, binary_key_order, contains, element, extract_path, field, has_all_keys,
    has_any_key, has_key, json_text, kind, object_keys, parse_valid, path, text_object_keys,
)
from jsonloom.functions.text import regexp_replace_first, round_half_even, split_city_state

import models


def evaluate(spark, texts, *exprs):
    """Evaluate column expressions over the parsed ``texts``; one tuple per text."""
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    df = df.withColumn("v", parse_valid("t"))
    out = df.orderBy("i").select(*[e.alias(f"c{n}") for n, e in enumerate(exprs)]).collect()
    return [tuple(r) for r in out]


def test_validity_rules(spark):
    # Made-up inputs covering every rejection rule, and look-alikes that pass.
    cases = {
        '{"a":1}': True, '  [1, 2] \n': True, '"x"': True, "null": True, "0": True,
        '{"a":1,"a":2}': True, '"\\\\u0000"': True, '"\\ud83d\\ude00"': True,
        '{"a":': False, '{"a":1} x': False, '{"a":1}] [2': False, '{"a":1}} {"b":': False,
        "": False, "   ": False, "NaN": False, "01": False, "{'a':1}": False,
        '{"a":"\\u0000"}': False, '"\\ud800"': False, '"\\udc00"': False, "[1,]": False,
        '{"a":1}/*c*/': False, "[1] [2]": False, "<html></html>": False,
    }
    got = evaluate(spark, list(cases), F.col("v").isNotNull())
    for (text, want), (ok,) in zip(cases.items(), got):
        assert ok == want, text
        assert (models.parse(text) is not models.INVALID) == want, text


def test_null_kinds_and_navigation(spark):
    rows = evaluate(spark, ['{"a":null}', "{}", None],
                    json_text(field("v", "a")), as_text(field("v", "a")),
                    has_key("v", "a"), kind(field("v", "a")))
    assert rows[0] == ("null", None, True, "null")
    assert rows[1] == (None, None, False, None)
    assert rows[2] == (None, None, None, None)


def test_duplicate_keys_keep_last_and_special_keys(spark):
    rows = evaluate(spark, ['{"a":1,"a":2}', '{"a.b":1}', '{"2":"x"}', '[0,1,"x"]'],
                    json_text(field("v", "a")), json_text(field("v", "a.b")),
                    as_text(path("v", ["2"])))
    assert rows[0][0] == "2"
    assert rows[1][1] == "1"
    assert rows[2][2] == "x" and rows[3][2] == "x"


def test_elements_out_of_range_and_negative(spark):
    rows = evaluate(spark, ["[1,2]"], element("v", 5), element("v", -1), json_text(element("v", 1)))
    assert rows[0] == (None, None, "2")


def test_chained_path_and_variadic_agree(spark):
    text = '[{"id":"a"},{"id":"b"},{"id":"c","email":"E"}]'
    rows = evaluate(spark, [text],
                    json_text(field(element("v", 2), "id")), json_text(path("v", [2, "id"])),
                    json_text(extract_path("v", 2, "id")), as_text(extract_path("v", "2", "email")))
    assert rows[0] == ('"c"', '"c"', '"c"', "E")


def test_array_length_and_keys(spark):
    rows = evaluate(spark, ['{"bb":1,"c":2,"a":3}', "[1,[2,3],{}]"],
                    array_length("v"), object_keys("v"), text_object_keys("t"),
                    binary_key_order(text_object_keys("t")))
    assert rows[0][0] is None and rows[1][0] == 3
    assert rows[0][1] == ["a", "bb", "c"]
    assert rows[0][2] == ["bb", "c", "a"]
    assert rows[0][3] == ["a", "c", "bb"]


def test_key_existence(spark):
    rows = evaluate(spark, ['["a",1]', '{"bonus":null,"salary":1}', '"bonus"', "7"],
                    has_key("v", "a"), has_key("v", "1"), has_key("v", "bonus"),
                    has_any_key("v", ["bonus", "salary"]), has_all_keys("v", ["bonus", "salary"]))
    assert rows[0][:2] == (True, False)
    assert rows[1][2:] == (True, True, True)
    assert rows[2][2:] == (True, True, False)
    assert rows[3][2:] == (False, False, False)


@pytest.mark.parametrize("doc,pattern,want", [
    ({"a": {"b": 1}}, {"b": 1}, False),
    ({"a": {"b": 1}}, {"a": {}}, True),
    ([1, 2, 3], [3, 1, 1], True),
    ([1, 2, 3], 1, True),
    ([1, 2, 3], ["1"], False),
    ([{"a": 1}, {"b": 2}], [{"a": 1, "b": 2}], False),
    ({"n": 1.0}, {"n": 1}, True),
    ({"n": "1"}, {"n": 1}, False),
    ({"l": []}, {"l": []}, True),
    ({"l": {}}, {"l": []}, False),
])
def test_containment_cases(spark, doc, pattern, want):
    rows = evaluate(spark, [json.dumps(doc)], contains("v", pattern))
    assert rows[0][0] is want
    assert models.contains(doc, pattern) is want


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-3, 3) | st.sampled_from(["a", "b", "1"]),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from(["a", "b", "c"]), inner, max_size=3),
    max_leaves=6)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(json_values, json_values), min_size=1, max_size=25))
def test_containment_matches_model(spark, pairs):
    texts = [json.dumps(d) for d, _ in pairs]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string") \
        .withColumn("v", parse_valid("t"))
    row_sets = df.orderBy("i").select(
        *[contains("v", p).alias(f"p{n}") for n, (_, p) in enumerate(pairs)]).collect()
    for n, (doc, pattern) in enumerate(pairs):
        assert row_sets[n][n] == models.contains(doc, pattern), (doc, pattern)


def test_conversions(spark):
    texts = ['{"n":7.5}', '{"n":"7"}', '{"n":7.0}', '{"n":12345678.0}', '{"n":-1.9}',
             '{"n":true}', '{"n":3000000000}', '{"n":null}', "{}"]
    rows = evaluate(spark, texts, *convert.convert(field("v", "n"), convert.int_exact),
                    *convert.convert(field("v", "n"), convert.int_truncated))
    assert rows[0] == (None, True, 7, False)
    assert rows[1] == (7, False, 7, False)
    assert rows[2] == (None, True, 7, False)
    assert rows[3][2:] == (12345678, False)
    assert rows[4][2:] == (-1, False)
    assert rows[5] == (None, True, None, True)
    assert rows[6] == (None, True, None, True)
    assert rows[7] == (None, False, None, False)
    assert rows[8] == (None, False, None, False)


def test_dates(spark):
    rows = evaluate(spark, ['{"d":"2026-04-31"}', '{"d":"2026-04-30"}', '{"d":20260430}',
                            '{"d":"2026-4-30"}'], *convert.convert(field("v", "d"), convert.date))
    assert [r[1] for r in rows] == [True, False, True, True]


def test_text_helpers(spark):
    df = spark.createDataFrame([("Springfield, IL", 2.5), ("Remote", -33.5), ("A, B, CA", 0.5),
                                ("Dover, de", 1.5), ("x, YZ\n", None)], "loc string, x double")
    city, state = split_city_state(F.col("loc"))
    got = df.select(city, state, round_half_even(F.col("x")),
                    regexp_replace_first(F.col("loc"), ",", ";")).collect()
    assert [tuple(r)[:2] for r in got] == [("Springfield", "IL"), ("Remote", None),
                                           ("A, B", "CA"), ("Dover, de", None), ("x, YZ\n", None)]
    assert [r[2] for r in got] == [2.0, -34.0, 0.0, 2.0, None]
    assert got[2][3] == "A; B, CA"


def test_no_python_in_expressions(spark):
    df = spark.createDataFrame([('{"a":[1,{"b":2}]}',)], "t string").withColumn("v", parse_valid("t"))
    df.select(contains("v", {"a": [{"b": 2}]}).alias("c"), has_key("v", "a").alias("k")) \
        .createOrReplaceTempView("predicates")
    plan = spark.sql("EXPLAIN SELECT * FROM predicates").first()[0]
    assert "Python" not in plan
