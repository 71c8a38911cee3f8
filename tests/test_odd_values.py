"""Values at the edges: odd escapes, long fractions, large numbers, jobs whose stages stay empty."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import contains, parse_valid
from jsonloom.functions.text import regexp_replace_first
from jsonloom.plans import jobs, people, weather


@pytest.mark.parametrize("text, valid", [
    (r'"\\ud83d\ude00"', False), (r'"\ud83d\ude00"', True), (r'"\ud83d\\\ude00"', False), (r'"\\u0000"', True),
    (r'"\u0000"', False), (r'"\ud83d"', False), (r'"\ude00\ud83d"', False)])
def test_surrogates_after_escaped_backslashes(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_valid("t").isNotNull()).first()
    assert row[0] is valid


def test_numbers_keep_their_digits(spark):
    df = spark.createDataFrame([("98000.99999999999",), ("-1.9",), ("1e2",), ("7.",)], "t string")
    assert [r[0] for r in df.select(convert.repair_integer_text(F.col("t"))).collect()] == [98000, -1, 100, 7]
    big = spark.sql("SELECT parse_json('{\"n\": 9007199254740993, \"h\": 5e2}') AS v")
    assert big.select(contains("v", {"n": 9007199254740993}), contains("v", {"n": 9007199254740992}),
                      contains("v", {"h": 500})).first() == (True, False, True)


def test_times_out_of_range_are_null(spark):
    v = spark.sql("SELECT parse_json('1700000000000000000') AS a, parse_json('1700000000') AS b")
    got = v.select(convert.convert(F.col("a"), convert.epoch_timestamp)[0], convert.convert(F.col("b"), convert.epoch_timestamp)[0]).first()
    assert got[0] is None and got[1] is not None


def test_first_match_of_alternatives(spark):
    df = spark.createDataFrame([("xbxb",)], "t string")
    assert df.select(regexp_replace_first(F.col("t"), "a|b", "-")).first()[0] == "x-xb"


PAGE = ("fetch_id long, search_query string, page_from int, page_size int, response string, http_status int, "
        "captured_at timestamp, captured_by string")


def landed(spark, folder, *responses):
    """Made-up job pages."""
    at = dt.datetime(2026, 1, 1)
    rows = [(i, "q", 0, 100, r, 200, at, "me") for i, r in enumerate(responses)]
    spark.createDataFrame(rows, PAGE).write.parquet(f"{folder}/job_pages.parquet")
    return str(folder)


@pytest.mark.parametrize("responses", [("{", "no"), ("[]",), ()])
def test_jobs_without_any_posting(spark, tmp_path, responses):
    folder = landed(spark, tmp_path, *responses)
    assert jobs.jobs_typed(spark, folder).count() == 0
    assert jobs.jobs_analysis(spark, folder).count() == 0


def test_strict_load_stops_at_a_fraction(spark, tmp_path):
    whole = '[{"id": "a", "minimum": 98000, "maximum": 99000}]'
    assert jobs.strict_jobs_load(spark, landed(spark, tmp_path / "a", whole)).first().loaded
    cut = whole.replace("98000", "98000.75")
    row = jobs.strict_jobs_load(spark, landed(spark, tmp_path / "b", cut)).first()
    assert not row.loaded and row.error


def test_people_and_weather_without_rows(spark, tmp_path):
    folder, at = str(tmp_path), dt.datetime(2026, 1, 1)
    spark.createDataFrame([(1, "f", 1, "[]"), (2, "f", 2, "")], "line_id long, source_file string, line_no int, text_json string"
                          ).write.parquet(f"{folder}/person_lines.parquet")
    assert people.people_tabular(spark, folder).count() == 0
    # One observation without a name, so that it links to no city; its time has a fraction.
    odd = '{"cod": "200", "list": [{"id": 1, "dt": 1.5, "weather": [{"id": 500, "icon": "10d"}]}]}'
    spark.createDataFrame([(1, 0.0, 0.0, 1, odd, at, "me")], "fetch_id long, req_lat double, req_lon double, req_cnt int, "
                          "response string, captured_at timestamp, captured_by string").write.parquet(f"{folder}/weather_envelopes.parquet")
    assert weather.weather_measures(spark, folder).count() == 0
    assert weather.weather_conditions(spark, folder).count() == 1
    assert weather.link_observations_to_cities(spark, folder).first().city is None
    with pytest.raises(Exception, match="whole seconds"):
        weather.observation_timestamps(spark, folder).collect()
