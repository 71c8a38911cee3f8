"""Plan checks: no Python and no cartesian product in the served views; scans read
only the columns a view needs."""

from __future__ import annotations

import pytest

from jsonloom.plans import jobs, weather


def _plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


@pytest.mark.parametrize("query", [jobs.jobs_analysis, jobs.jobs_by_closing_date,
                                   weather.weather_analysis, weather.weather_for_city,
                                   ])
def test_no_python_or_cartesian(spark, small, query):
    plan = _plan(spark, query(spark, small))
    assert "Python" not in plan
    assert "Cartesian" not in plan and "NestedLoopJoin" not in plan


def test_city_filter_reaches_the_scan(spark, small):
    plan = _plan(spark, weather.weather_for_city(spark, small))
    assert "EqualTo(city_name,Port Alderic)" in plan


def test_views_do_not_read_documents(spark, small):
    plan = _plan(spark, weather.weather_analysis(spark, small))
    assert "city_data" not in plan
