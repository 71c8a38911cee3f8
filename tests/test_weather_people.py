"""Weather and people jobs against brute-force Python over the landed tables."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jsonloom.plans import people, weather

import models


def _observations(data_dir):
    good = []
    for r in models.rows(os.path.join(data_dir, "weather_envelopes.parquet")):
        v = models.parse(r["response"])
        if isinstance(v, dict) and isinstance(v.get("list"), list):
            good.append((r["captured_at"], r["fetch_id"], v["list"]))
    out, n = [], 0
    for cap, fid, lst in sorted(good, key=lambda g: (g[0], g[1])):
        for pos, e in enumerate(lst):
            n += 1
            out.append((n, fid, pos, e))
    return out


@pytest.fixture(scope="module")
def wrun(spark, tables):
    return weather.WeatherRun.from_dir(spark, tables)


def test_observation_numbering(wrun, tables):
    got = {r.id: (r.fetch_id, r.pos) for r in wrun.observations.collect()}
    assert got == {n: (fid, pos) for n, fid, pos, _ in _observations(tables)}


def test_city_link_is_lowest_matching_id(wrun, tables):
    obs = _observations(tables)

    def key(e):
        if not isinstance(e, dict):
            return None
        c = e.get("coord") if isinstance(e.get("coord"), dict) else {}
        k = (e.get("name"), c.get("lat"), c.get("lon"))
        return None if None in k or not isinstance(k[0], str) else (k[0], float(k[1]), float(k[2]))
    first = {}
    for n, _, _, e in obs:
        if key(e) is not None:
            first.setdefault(key(e), n)
    want = {n: (first[key(e)] if key(e) is not None else None) for n, _, _, e in obs}
    assert {r.id: r.city for r in wrun.linked.select("id", "city").collect()} == want


def test_measures_quarantine_decimal_integers(wrun, tables):
    def written_as_int(text_num):
        return text_num is None or isinstance(text_num, int) and not isinstance(text_num, bool)
    linked = {r.id: r.city for r in wrun.linked.select("id", "city").collect()}
    want = set()
    for n, _, _, e in _observations(tables):
        if linked[n] is None:
            continue
        main, clouds = e.get("main") or {}, e.get("clouds") or {}
        if written_as_int(main.get("humidity")) and written_as_int(clouds.get("all")):
            want.add(n)
    # Python parses 71.0 as a float, so the model sees the written spelling.
    assert {r.weather_api_data_id for r in wrun.measures.collect()} == want
    ids = sorted(r.id for r in wrun.measures.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_analysis_and_city_filter(spark, tables, wrun):
    view = wrun.analysis
    assert len(view.columns) == 21
    name = "Port Alderic"
    assert weather.weather_for_city(spark, tables, name).count() == \
        view.filter(view.city_name == name).count()
    rules = {r.rule: r.n_violations for r in weather.weather_key_audit(spark, tables).collect()}
    assert rules["city_id_unique"] == 0 and rules["observation_city_orphans"] == 0


def test_analysis_of_a_city_with_many_observations_is_spread(spark):
    def seen(name, conditions):
        return {"id": 1, "name": name, "coord": {"lat": 1.5, "lon": 2.5}, "dt": 1767225600, "main": {"temp": 1.5}, "weather": conditions}
    icons = [{"id": 500, "main": "Rain", "description": "light rain", "icon": i} for i in ("10d", "10n")]
    often = [seen("Often", [icons[i % 2]] * (i % 3)) for i in range(90)]  # 90 bridge rows, each matching two icons
    response = json.dumps({"list": [*often, seen("Dry", []), seen("Dry", [])]})
    landed = spark.createDataFrame([(1, 1.0, 2.0, 99, response)], "fetch_id long, req_lat double, req_lon double, req_cnt int, response string")
    run = weather.WeatherRun(spark, landed.selectExpr("*", "timestamp'2026-01-01' AS captured_at", "'a' AS captured_by"))
    rows = run.analysis.withColumn("task", F.spark_partition_id()).groupBy("city_name", "forecast_icon_url", "task").count().collect()
    total, per_task = Counter(), Counter()
    for r in rows:
        total[r.city_name, r.forecast_icon_url and r.forecast_icon_url[-7:]] += r["count"]
        per_task[r.task] += r["count"]
    assert total == {("Often", "10d.png"): 90 * 90, ("Often", "10n.png"): 90 * 90, ("Dry", None): 2}
    assert max(per_task.values()) <= 90 * 90


def test_pattern_search_matches_model(spark, tables):
    pattern = {"sys": {"country": "DK"}, "weather": [{"main": "Rain"}]}
    got = {r.id for r in weather.observations_containing_pattern(spark, tables, pattern).collect()}
    assert got == {n for n, _, _, e in _observations(tables) if models.contains(e, pattern)}


def _persons(data_dir):
    out = []
    for r in models.rows(os.path.join(data_dir, "person_lines.parquet")):
        v = models.parse(r["text_json"])
        if isinstance(v, list):
            out += [(r["line_id"], p, e, r["text_json"]) for p, e in enumerate(v) if isinstance(e, dict)]
        elif isinstance(v, dict):
            out.append((r["line_id"], 0, v, r["text_json"]))
    return out


def test_person_documents_and_key_orders(spark, tables):
    persons = _persons(tables)
    got = {(r.line_id, r.pos) for r in people.person_documents(spark, tables).collect()}
    assert got == {(lid, pos) for lid, pos, _, _ in persons}
    orders = {}
    for r in people.person_key_orders(spark, tables).collect():
        orders.setdefault((r.line_id, r.pos), []).append((r.n, r.text_key, r.binary_key))
    for lid, pos, e, text in persons[:200]:
        doc = json.loads(text.strip(), object_pairs_hook=lambda kv: kv)
        element = doc[pos] if isinstance(models.parse(text), list) else doc
        text_keys = list(dict.fromkeys(k for k, _ in element))
        binary = sorted(text_keys, key=lambda k: (len(k.encode()), k.encode()))
        assert sorted(orders.get((lid, pos), [])) == \
            [(i + 1, a, b) for i, (a, b) in enumerate(zip(text_keys, binary))]


def test_people_table_and_flags(spark, tables):
    persons = _persons(tables)

    def wide(e):
        return isinstance(e.get("gender"), str) and len(e["gender"]) > 1
    got = {(r.line_id, r.pos): r for r in people.people_tabular(spark, tables).collect()}
    assert set(got) == {(lid, pos) for lid, pos, e, _ in persons if not wide(e)}
    flags = {(r.line_id, r.pos): (r.has_bonus, r.has_any, r.has_all)
             for r in people.position_key_flags(spark, tables).collect()}
    for lid, pos, e, _ in persons:
        if wide(e):
            continue
        p = e.get("position")
        if p is None:
            assert flags[(lid, pos)] == (None, None, None)
        elif isinstance(p, dict):
            assert flags[(lid, pos)] == ("bonus" in p, "bonus" in p or "salary" in p,
                                         "bonus" in p and "salary" in p)


def test_line_checks(spark, tables):
    got = {r.line_id: (r.valid, r.kind) for r in people.parse_person_lines(spark, tables).collect()}
    for r in models.rows(os.path.join(tables, "person_lines.parquet")):
        v = models.parse(r["text_json"])
        assert got[r["line_id"]] == ((False, None) if v is models.INVALID else (True, models.kind(v)))


def _json_equal(text, value):
    return text is not None and models.canon(text) == value


def test_third_element_navigation(spark, tables):
    got = {r.line_id: r for r in people.third_person_fields(spark, tables).collect()}
    for r in models.rows(os.path.join(tables, "person_lines.parquet")):
        v = models.parse(r["text_json"])
        if not isinstance(v, list):
            assert r["line_id"] not in got
            continue
        row = got[r["line_id"]]
        e = v[2] if len(v) > 2 else None
        if len(v) <= 2:
            assert row.element is None
        else:
            assert _json_equal(row.element, e)
        if isinstance(e, dict) and "id" in e:
            assert _json_equal(row.id_json, e["id"])
        else:
            assert row.id_json is None
        if isinstance(e, dict) and isinstance(e.get("email"), str):
            assert row.email_text == e["email"]
        elif not isinstance(e, dict) or e.get("email") is None:
            assert row.email_text is None


def test_skills_bonus_kinds_and_eav(spark, tables):
    persons = {(lid, pos): e for lid, pos, e, _ in _persons(tables)}
    typed = {(r.line_id, r.pos) for r in people.people_tabular(spark, tables).collect()}
    skills = sorted((r.line_id, r.pos, r.n, r.skill) for r in people.person_skills(spark, tables).collect())
    want = []
    kinds = {}
    for key in typed:
        p = persons[key].get("position")
        kinds[key] = models.kind(p["bonus"]) if isinstance(p, dict) and "bonus" in p else None
        if isinstance(p, dict) and isinstance(p.get("skills"), list):
            for n, s in enumerate(p["skills"]):
                text = None if s is None else s if isinstance(s, str) else json.dumps(s)
                want.append((key[0], key[1], n, text))
    assert skills == sorted(want)
    got_kinds = {(r.line_id, r.pos): r.bonus_kind for r in people.bonus_value_kinds(spark, tables).collect()}
    assert got_kinds == kinds
    eav = {(r.line_id, r.pos, r.attr): r.val for r in people.people_eav(spark, tables).collect()}
    assert len(eav) == sum(len(e) for e in persons.values())
    for (lid, pos, attr), val in eav.items():
        assert models.canon(val) == persons[(lid, pos)][attr]


def test_envelope_checks_and_conditions(spark, tables):
    got = {r.fetch_id: (r.reason, r.n_observations)
           for r in weather.validate_weather_envelopes(spark, tables).collect()}
    for r in models.rows(os.path.join(tables, "weather_envelopes.parquet")):
        v = models.parse(r["response"])
        if r["response"] is None:
            want = ("no_response", None)
        elif v is models.INVALID:
            want = ("not_json", None)
        elif not (isinstance(v, dict) and isinstance(v.get("list"), list)):
            want = ("no_list", None)
        else:
            want = (None, len(v["list"]))
        assert got[r["fetch_id"]] == want
    conds = {json.dumps(c, sort_keys=True) for _, _, _, e in _observations(tables)
             if isinstance(e, dict) and isinstance(e.get("weather"), list) for c in e["weather"]}
    rows = weather.weather_conditions(spark, tables).collect()
    assert len(rows) == len(conds)
    for r in rows:
        if r.icon_id is not None:
            assert r.icon_url == weather.ICON_PREFIX + r.icon_id + ".png"
