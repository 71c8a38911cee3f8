"""Spelling and value of numbers inside JSON text."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from jsonloom.functions.json import contains, json_text, parse_valid
from jsonloom.functions.numbers import MARK, canonical_json, mark_numbers, spelled

NUMBERS = ["0", "-0", "-0.0", "12.0", "1.50", "1e2", "500", "500.0", "5e2", "5E+2", "50000e-2", "500.00000000001", "0.001",
           "1e-3", "-7", "9007199254740993", "9007199254740992", "123456789012345678901234567890.5", "100", "1e30"]
STRINGS = ["", "12.0", "a 1, 2: [3]", 'say "5" \\', "é1", "-"]


def some_value(rng, depth=3):
    kind = rng.randint(0, 6 if depth else 3)
    if kind <= 1:
        return rng.choice(NUMBERS)
    if kind == 2:
        return json.dumps(rng.choice(STRINGS), ensure_ascii=rng.random() < .5)
    if kind == 3:
        return rng.choice(["true", "false", "null"])
    if kind == 4:
        return "[" + " , ".join(some_value(rng, depth - 1) for _ in range(rng.randint(0, 3))) + "]"
    return "{" + ",".join(f'"{rng.choice("ab1")}" :{some_value(rng, depth - 1)}' for _ in range(rng.randint(0, 3))) + "}"


def test_marked_numbers_keep_their_spelling(spark):
    rng = random.Random(1)
    texts = NUMBERS + [some_value(rng) for _ in range(300)] + ['["' + "x1" * 50_000 + '",1.0]', None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", mark_numbers(F.col("t")).alias("m"), spelled(mark_numbers(F.col("t"))).alias("back"))
    for t, marked, back in rows.collect():
        assert back == t
        if t is not None:
            raw = json.loads(t, parse_int=lambda n: MARK + n, parse_float=lambda n: MARK + n)
            assert json.loads(marked) == raw


def test_canonical_text_is_equal_for_equal_values(spark):
    rng = random.Random(2)
    plain = [n for n in NUMBERS if "e" not in n.lower()] + ["5e2", "1e2", "1e-3"]
    texts = plain + ["true", '"5e2"', "null"] + [some_value(rng, 2) for _ in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", canonical_json(json_text(parse_valid("t"))).alias("c")).collect()

    def value(t):
        return json.loads(t, parse_int=Decimal, parse_float=Decimal)

    def same(a, b):
        if isinstance(a, dict) and isinstance(b, dict):
            return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
        if isinstance(a, list) and isinstance(b, list):
            return len(a) == len(b) and all(map(same, a, b))
        return type(a) is type(b) and a == b

    for t, c in rows:
        assert same(value(c), value(t)), t
        for u, d in rows:
            assert (c == d) == same(value(t), value(u)), (t, u)


def test_containment_compares_numbers_by_value(spark):
    df = spark.createDataFrame([(t,) for t in NUMBERS], "t string").select("t", parse_valid("t").alias("v"))
    for pattern in (500, 500.0, 0, 0.001, 9007199254740993, Decimal("500.00000000001")):
        got = {r.t for r in df.filter(contains("v", pattern)).collect()}
        assert got == {t for t in NUMBERS if Decimal(t) == Decimal(str(pattern))}, pattern


# People lines, a job page and conditions made up to hold numbers in several spellings.
LINES = ['[{"id":12.0,"phone":1.50,"company":1e2,"gender":"F","position":{"salary":5e2,"skills":[1.0,"1.0",7.50,null]}}]',
         '{"id":"a","id":7.10,"last_name":"12.0","position":[1.0]}']


def test_people_keep_numbers_as_written(spark):
    from jsonloom.plans.people import PEOPLE_COLUMNS, PeopleRun
    lines = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(LINES)],
                                  "line_id long, source_file string, line_no int, text_json string")
    run = PeopleRun(spark, lines)
    first, second = (r.asDict() for r in run.people.select(*PEOPLE_COLUMNS).orderBy("line_id").collect())
    assert (first["id"], first["phone"], first["company"]) == ("12.0", "1.50", "1e2")
    assert first["position"] == '{"salary":5e2,"skills":[1.0,"1.0",7.50,null]}'
    assert (second["id"], second["last_name"], second["position"]) == ("7.10", "12.0", "[1.0]")
    assert [r.person_id for r in run.persons.orderBy("line_id").collect()] == ["12.0", "7.10"]


def test_unconvertible_values_show_the_last_of_repeated_keys(spark, tmp_path):
    from jsonloom.plans.jobs import find_unconvertible_postings
    page = '[{"id":"a","minimum":1e2,"maximum":98000.50},{"id":"b","minimum":"x","minimum":98000.0},{"id":"c","end_date":20.10}]'
    spark.sql("SELECT 1L AS fetch_id, 'q' AS search_query, 0 AS page_from, 100 AS page_size, 200 AS http_status,"
              " TIMESTAMP'2024-01-01' AS captured_at, 'me' AS captured_by").withColumn("response", F.lit(page)) \
        .write.parquet(str(tmp_path / "job_pages.parquet"))
    got = {(r.posting_id, r.field): r.raw for r in find_unconvertible_postings(spark, str(tmp_path)).collect()}
    assert got == {("a", "minimum"): "1e2", ("a", "maximum"): "98000.50", ("b", "minimum"): "98000.0", ("c", "end_date"): "20.10"}


def test_conditions_are_distinct_by_value(spark):
    from jsonloom.plans.weather import WeatherRun
    listed = ['{"id":500,"icon":"a"}', '{"icon":"a","id":5e2}', '{"id":500.0,"icon":"a"}', '{"id":500.7}', '{"id":true}']
    envelope = '{"list":[{"id":1,"name":"x","coord":{"lat":1,"lon":2},"dt":5,"weather":[' + ",".join(listed) + "]}]}"
    landed = spark.sql("SELECT 1L AS fetch_id, 1D AS req_lat, 1D AS req_lon, 1 AS req_cnt,"
                       " TIMESTAMP'2024-01-01' AS captured_at, 'me' AS captured_by").withColumn("response", F.lit(envelope))
    run = WeatherRun(spark, landed)
    assert sorted((r.id or 0, r.icon_id or "") for r in run.conditions.collect()) == [(0, ""), (0, ""), (500, "a")]
    assert sorted(r.weather_forecast_id or 0 for r in run.condition_bridge.collect()) == [0, 0, 500, 500, 500]
