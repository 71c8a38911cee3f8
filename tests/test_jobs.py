"""The jobs job against brute-force Python over the landed pages."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import pytest

from jsonloom.plans import jobs

import models


def _good_pages(data_dir, table="job_pages"):
    seen, out = set(), []
    for r in models.rows(os.path.join(data_dir, f"{table}.parquet")):
        if r["fetch_id"] in seen:
            continue
        seen.add(r["fetch_id"])
        v = models.parse(r["response"])
        reason = ("no_response" if r["response"] is None else "http_error" if r["http_status"] != 200
                  else "not_json" if v is models.INVALID else "not_array" if not isinstance(v, list)
                  else None)
        out.append((r, v, reason))
    return out


def _postings(data_dir, table="job_pages"):
    return [(r["fetch_id"], pos, e) for r, v, reason in _good_pages(data_dir, table) if reason is None
            for pos, e in enumerate(v)]


def _int_truncated(v):
    if v is None:
        return None, False
    if isinstance(v, bool) or isinstance(v, (list, dict)):
        return None, True
    if isinstance(v, str):
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v.strip()):
            return None, True
        try:
            v = Decimal(v.strip())
        except InvalidOperation:
            return None, True
    n = int(Decimal(str(v)))
    return (n, False) if -2**31 <= n < 2**31 else (None, True)


def _date(v):
    if v is None:
        return None, False
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None, True
    try:
        return dt.date.fromisoformat(v), False
    except ValueError:
        return None, True


def _typed(data_dir, table="job_pages"):
    out = []
    for fid, pos, e in _postings(data_dir, table):
        if not isinstance(e, dict):
            continue
        conv = {"minimum": _int_truncated(e.get("minimum")), "maximum": _int_truncated(e.get("maximum")),
                "start_date": _date(e.get("start_date")), "end_date": _date(e.get("end_date"))}
        if any(bad for _, bad in conv.values()):
            continue
        text = {k: (None if e.get(k) is None else e[k] if isinstance(e[k], str) else None)
                for k in ("id", "url", "position_title")}
        out.append(dict(fetch_id=fid, pos=pos, **text, **{k: v for k, (v, _) in conv.items()},
                        locations=e.get("locations")))
    return out


@pytest.fixture(scope="module")
def run(spark, tables):
    return jobs.JobsRun.from_dir(spark, tables)


def test_validation_reasons(run, tables):
    got = {(r.fetch_id, r.reason, r.n_postings) for r in run.validated.select(
        "fetch_id", "reason", "n_postings").collect()}
    want = {(r["fetch_id"], reason, len(v) if reason is None else None)
            for r, v, reason in _good_pages(tables)}
    assert got == want


def test_postings_and_typed_rows(run, tables):
    assert run.postings.count() == len(_postings(tables))
    got = {(r.fetch_id, r.pos): (r.id, r.minimum, r.maximum, r.start_date, r.end_date)
           for r in run.jobs.collect()}
    want = {(t["fetch_id"], t["pos"]): (t["id"], t["minimum"], t["maximum"], t["start_date"],
                                        t["end_date"]) for t in _typed(tables)}
    assert got == want


def test_analysis_rows_follow_the_join_rule(run, tables):
    typed = _typed(tables)
    per_id = Counter()
    for t in typed:
        if t["id"] is not None and isinstance(t["locations"], list):
            per_id[t["id"]] += sum(1 for x in t["locations"] if isinstance(x, str))
    want = sum(per_id[t["id"]] if t["id"] is not None and per_id[t["id"]] else 1 for t in typed)
    assert run.analysis.count() == want


def test_distinct_locations_and_location_search(spark, tables):
    typed = _typed(tables)
    values = {repr(x) for t in typed if isinstance(t["locations"], list) for x in t["locations"]}
    assert jobs.count_distinct_locations(spark, tables).first()[0] == len(values)
    est = jobs.approx_distinct_locations(spark, tables).first()[0]
    assert abs(est - len(values)) <= 0.05 * len(values)
    hits = {(r.fetch_id, r.pos) for r in jobs.jobs_in_location(spark, tables).collect()}
    assert hits == {(t["fetch_id"], t["pos"]) for t in typed
                    if isinstance(t["locations"], list) and "Fort Calder, MD" in t["locations"]}


def test_closing_date_rank(spark, tables):
    rows = jobs.jobs_by_closing_date(spark, tables).collect()

    def key(r):
        return (r.end_date is not None, -(r.end_date or dt.date.min).toordinal(),
                r.start_date is not None, -(r.start_date or dt.date.min).toordinal(),
                r.id is None, (r.id or "").encode())
    keys = sorted(key(r) for r in rows)
    for r in rows:
        assert r.rank == 1 + keys.index(key(r))


def test_numbering_continues_on_append(spark, tables):
    whole = {(r.fetch_id, r.pos): r.row_id for r in jobs.number_job_postings(spark, tables).collect()}
    assert sorted(whole.values()) == list(range(1, len(whole) + 1))
    split = sorted(r["captured_at"] for r in models.rows(os.path.join(tables, "job_pages.parquet")))
    pieces = jobs.jobs_with_numbering_append(spark, tables, split[len(split) // 2])
    assert {(r.fetch_id, r.pos): r.row_id for r in pieces.collect()} == whole


def test_audit_and_purge(spark, tables):
    rules = {r.rule: r.n_violations for r in jobs.job_tables_audit(spark, tables).collect()}
    assert set(rules) == {"job_id_not_null", "job_id_unique", "state_width", "location_unique",
                          "bridge_orphans", "bridge_unmatched"}
    assert rules["bridge_orphans"] == 0 and rules["state_width"] == 0
    clean = jobs.purge_invalid_landing_rows(spark, tables)
    want = {r["fetch_id"] for r, v, reason in _good_pages(tables)
            if r["response"] is not None and r["http_status"] == 200 and v is not models.INVALID}
    assert {r.fetch_id for r in clean.collect()} == want


def _needs_repair(v):
    """Whether a salary is not an integer as written."""
    return (_int_truncated(v)[1] or isinstance(v, float)
            or isinstance(v, str) and not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v))


def test_strict_load_reports_failure(spark, tables):
    row = jobs.strict_jobs_load(spark, tables).first()
    bad = any(_needs_repair(e.get(k)) or _date(e.get(d))[1]
              for _, _, e in _postings(tables) if isinstance(e, dict)
              for k, d in (("minimum", "start_date"), ("maximum", "end_date")))
    assert row.loaded is (not bad)


def test_csv_round_trip(spark, tables):
    back = jobs.export_jobs_analysis_csv(spark, tables)
    view = jobs.jobs_analysis(spark, tables)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, view.collect()), key=repr)


def test_dimension_and_bridge(run, tables):
    typed = _typed(tables)
    texts = [x for t in typed if isinstance(t["locations"], list) for x in t["locations"]
             if isinstance(x, str)]
    locs = {r.loc: (r.id, r.city, r.state) for r in run.locations.collect()}
    assert set(locs) == set(texts)
    assert sorted(i for i, _, _ in locs.values()) == list(range(1, len(locs) + 1))
    bridge = run.bridge.collect()
    assert sorted(r.id for r in bridge) == list(range(1, len(texts) + 1))
    for r in bridge:
        city_state = re.fullmatch(r"(?s)(.*), ([A-Z]{2})", r.loc)
        assert (r.location_id is None) == (city_state is None)
        if city_state:
            assert locs[r.loc][1:] == city_state.groups()


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    from jsonloom.sources.csv import read_csv, write_csv
    # Made-up rows with quotes, commas, line breaks, outer spaces and empty text.
    rows = [("a", ""), (None, " x, y "), ('q"r', "line\nbreak"), ("", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), "a string, b string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
