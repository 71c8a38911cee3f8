"""Observations of both feeds, hourly series, city names and merged persons against Python models."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

import models
from jsonloom.plans import city_weather, people
from test_observations_streams import _documents
from test_weather_people import _observations, _persons


def _received(data_dir):
    first = {}
    for r in models.rows(os.path.join(data_dir, "observation_messages.parquet")):
        first[r["msg_id"]] = min(first.get(r["msg_id"], r["received_at"]), r["received_at"])
    return first


def _number(v, pattern, to):
    if isinstance(v, str):
        return to(v) if re.fullmatch(pattern, v.strip() if to is float else v) else None
    return to(v) if models.kind(v) == "number" and (to is float or isinstance(v, int)) else None


def _typed(e):
    """Key and values of an observation."""
    whole, real = r"[+-]?[0-9]+", r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    part = lambda name: e[name] if isinstance(e.get(name), dict) else {}
    seconds = _number(e.get("dt"), whole, int)
    ts = None if seconds is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)
    values = [_number(part(p).get(k), real, float)
              for p, k in (("coord", "lat"), ("coord", "lon"), ("main", "temp"), ("main", "pressure"), ("main", "humidity"))]
    return (_number(e.get("id"), whole, int), ts), (e.get("name"), part("sys").get("country"), *values)


@pytest.fixture(scope="module")
def history(spark, tables):
    return city_weather.observation_history(spark, tables).cache()


def test_history_keeps_the_last_copy(history, tables):
    received = _received(tables)
    envelopes = {r["fetch_id"]: r["captured_at"] for r in models.rows(os.path.join(tables, "weather_envelopes.parquet"))}
    copies = defaultdict(list)
    for n, fetch_id, _, e in _observations(tables):
        if isinstance(e, dict):
            key, values = _typed(e)
            copies[key].append((envelopes[fetch_id], False, n, values))
    for m, e in _documents(tables).items():
        if isinstance(e, dict):
            key, values = _typed(e)
            copies[key].append((received[m], True, m, values))
    want = {}
    for key, rows in copies.items():
        if None not in key:
            at, stream, _, values = max(rows, key=lambda r: r[:3])
            want[key] = (*values, "stream" if stream else "area", at.replace(tzinfo=None), len(rows))
    assert {(r[0], r[1]): tuple(r[2:]) for r in history.collect()} == want


def test_hourly_series(history):
    groups = defaultdict(list)
    for r in history.collect():
        groups[r.city_api_id, r.obs_ts.replace(minute=0, second=0, microsecond=0)].append(r)
    got = {(r.city_api_id, r.hour): r for r in city_weather.hourly(history).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        temps = [r.temp for r in rows if r.temp is not None]
        assert (got[key].n_observations, got[key].temp_min, got[key].temp_max) == \
            (len(rows), min(temps, default=None), max(temps, default=None))
        for name in ("temp", "pressure", "humidity"):
            values = [r[name] for r in rows if r[name] is not None]
            mean = got[key][f"{name}_mean"]
            assert mean == pytest.approx(sum(values) / len(values)) if values else mean is None


def test_city_name_variants(spark, tables):
    feeds = {"n_area": [e for *_, e in _observations(tables)], "n_stream": _documents(tables).values(),
             "n_list": [models.parse(r["entry_json"]) for r in models.rows(os.path.join(tables, "city_list.parquet"))]}
    names = defaultdict(lambda: defaultdict(Counter))
    for feed, docs in feeds.items():
        for e in docs:
            if isinstance(e, dict) and models.kind(e.get("id")) == "number" and e["id"] == int(e["id"]) \
                    and isinstance(e.get("name"), str):
                names[int(e["id"])][e["name"]][feed] += 1
    want = {(i, name, n["n_area"], n["n_stream"], n["n_list"])
            for i, found in names.items() if len(found) > 1 for name, n in found.items()}
    rows = city_weather.city_name_variants(spark, tables).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_merged_persons(spark, tables):
    last, n = {}, Counter()
    for line_id, pos, e, _ in sorted(_persons(tables), key=lambda p: p[:2]):
        if e.get("id") is not None and not (isinstance(e.get("gender"), str) and len(e["gender"]) > 1):
            last[e["id"]] = e
            n[e["id"]] += 1

    def whole(v):
        return int(v) if models.kind(v) == "number" and v == int(v) else None

    run = people.PeopleRun.from_dir(spark, tables)
    got = {r.id: r for r in people.person_table(run.people).collect()}
    assert got.keys() == last.keys()
    for i, e in last.items():
        p = e["position"] if isinstance(e.get("position"), dict) else {}
        skills = sorted({s for s in p["skills"] if isinstance(s, str)}, key=str.encode) \
            if isinstance(p.get("skills"), list) else None
        r = got[i]
        assert (r.last_name, r.email, r.gender, r.title, r.salary, r.bonus, r.skills, r.n_rows) == (
            e.get("last_name"), e.get("email"), e.get("gender"), p.get("title") if isinstance(p.get("title"), str) else None,
            whole(p.get("salary")), whole(p.get("bonus")), skills, n[i])
