"""Stored weather tables against a Python model, loaded at once and day by day."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import models
from jsonloom.plans import weather
from jsonloom.plans.weather_tables import WeatherTables
from jsonloom.session import read_table
from test_city_weather import _typed
from test_weather_people import _observations


def _served(tables):
    return sorted((tuple(r) for r in tables.current().collect()), key=str)


@pytest.fixture(scope="module")
def loaded(spark, tables, tmp_path_factory):
    envelopes = read_table(spark, tables, "weather_envelopes")
    days = sorted(r[0] for r in envelopes.select(F.to_date("captured_at").cast("string")).distinct().collect())
    folder = tmp_path_factory.mktemp("weather")
    once, parts = (WeatherTables(spark, str(folder / name)) for name in ("once", "parts"))
    assert once.load(envelopes, days)
    for batch in filter(None, (days[:1], days[1:-1], days[-1:])):
        assert parts.load(envelopes, batch)
    assert not parts.load(envelopes, days[:1])
    return once, parts


def test_loading_in_parts_gives_the_same_tables(loaded):
    once, parts = loaded
    assert _served(once) == _served(parts)


def test_stored_observations_match_model(loaded, tables):
    envelopes = {r["fetch_id"]: r for r in models.rows(os.path.join(tables, "weather_envelopes.parquet"))}
    part = lambda e, name: e[name] if isinstance(e.get(name), dict) else {}
    latest, city, first_day = {}, {}, {}
    for _, fetch_id, _, e in _observations(tables):
        if not isinstance(e, dict):
            continue
        whole = [e.get("id"), e.get("dt"), part(e, "main").get("humidity"), part(e, "clouds").get("all")]
        if any(v is not None and type(v) is not int for v in whole) or None in whole[:2]:
            continue
        key = _typed(e)[0]
        latest[key] = (envelopes[fetch_id], e)
        city[key[0]] = e
        first_day.setdefault(key[0], envelopes[fetch_id]["captured_at"].date())
    number = {c: n for n, c in enumerate(sorted(first_day, key=lambda c: (first_day[c], c)), 1)}
    real = lambda v: None if v is None else float(v)
    want = []
    for (api_id, ts), (landed, e) in latest.items():
        main, wind, coord = part(e, "main"), part(e, "wind"), part(city[api_id], "coord")
        shown = {(c.get("main"), c.get("description"), c["icon"] and f"{weather.ICON_PREFIX}{c['icon']}.png" if c.get("icon") else None)
                 for c in e.get("weather") or [] if isinstance(c, dict)}
        for condition in shown or {(None, None, None)}:
            want.append((landed["captured_at"].replace(tzinfo=None), landed["captured_by"], ts, number[api_id], city[api_id].get("name"),
                         real(main.get("temp")), real(main.get("pressure")), main.get("humidity"), real(main.get("temp_min")),
                         real(main.get("temp_max")), real(main.get("sea_level")), real(main.get("grnd_level")), real(wind.get("deg")),
                         real(wind.get("speed")), part(e, "clouds").get("all"), api_id, real(coord.get("lat")), real(coord.get("lon")),
                         *condition))
    assert _served(loaded[0]) == sorted(want, key=str)
