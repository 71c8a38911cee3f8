"""Kept search tables against a scan in Python, loaded at once and day by day."""

from __future__ import annotations

import models
from pyspark.sql import functions as F

from jsonloom.plans import message_search
from jsonloom.plans.weather import WeatherRun
from jsonloom.session import read_table
from test_observations_streams import _documents
from test_weather_people import _observations


def test_lookups_equal_a_scan(spark, tables, tmp_path):
    wanted = set()
    for *_, e in _observations(tables):
        if isinstance(e, dict) and isinstance(e.get("sys"), dict) and isinstance(e["sys"].get("country"), str):
            for c in e["weather"] if isinstance(e.get("weather"), list) else []:
                if isinstance(c, dict) and models.kind(c.get("id")) == "number" and c["id"] == int(c["id"]) \
                        and isinstance(c.get("icon"), str):
                    wanted.add((e["sys"]["country"], int(c["id"]), c["icon"]))
    want = {(country, i, icon, m) for m, d in _documents(tables).items() for country, i, icon in wanted
            if models.contains(d, {"sys": {"country": country}, "weather": [{"id": i, "icon": icon}]})}

    messages = read_table(spark, tables, "observation_messages")
    days = sorted(r[0] for r in messages.select(F.to_date("received_at").cast("string")).distinct().collect())
    lookups = message_search.area_lookups(WeatherRun.from_dir(spark, tables))
    found = []
    for name, batches in (("once", [days]), ("parts", [days[:20], days[20:21], days[21:]])):
        search = message_search.MessageSearch(spark, str(tmp_path / name))
        for batch in batches:
            assert search.load(messages, batch)
        assert not search.load(messages, days)
        found.append([tuple(r) for r in search.conditions_in_countries(lookups).collect()])
    assert len(found[0]) == len(want) and {r[:4] for r in found[0]} == want
    assert sorted(found[0]) == sorted(found[1])
