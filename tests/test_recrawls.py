"""Stored job tables and posting revisions against Python models."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

import models
from jsonloom.operators.history import revisions
from jsonloom.plans import recrawls
from jsonloom.session import read_table
from test_jobs import _postings, _typed


def _captured(data_dir):
    return {r["fetch_id"]: r for r in models.rows(os.path.join(data_dir, "job_recrawls.parquet"))}


def _comparable(v):
    """A value whose ``==`` tells booleans from numbers."""
    if isinstance(v, dict):
        return {k: _comparable(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_comparable(x) for x in v]
    return (models.kind(v), v)


def test_revisions_match_model(spark, tables):
    pages, found = _captured(tables), {}
    for fetch_id, pos, e in _postings(tables, "job_recrawls"):
        if isinstance(e, dict) and e.get("id") is not None:
            found.setdefault(str(e["id"]), []).append((pages[fetch_id]["captured_at"], fetch_id, pos, e))
    want = {}
    for posting_id, rows in found.items():
        before, n = None, 0
        for _, fetch_id, pos, e in sorted(rows, key=lambda r: r[:3]):
            now = _comparable(e)
            if now != before:
                n += 1
                keys = None if before is None else sorted(
                    (k for k in now.keys() | before.keys() if k not in now or k not in before or now[k] != before[k]),
                    key=str.encode)
                want[posting_id, n] = (fetch_id, pos, pages[fetch_id]["search_query"], keys, now)
            before = now
    got = {(r.posting_id, r.revision): (r.fetch_id, r.pos, r.search_query, r.changed_keys, _comparable(json.loads(r.posting)))
           for r in recrawls.posting_revisions(spark, tables).collect()}
    assert got == want


def test_a_busy_key_is_counted_across_partitions(spark):
    """One key with most rows, whose value changes now and then and returns to earlier values."""
    rows = [("hot", i, "ab"[(i // 7) % 2]) for i in range(2000)] + [(f"k{i}", j, "x") for i in range(50) for j in range(3)]
    df = spark.createDataFrame(rows, "key string, at int, value string").repartition(5)
    got = {(r.key, r.at): (r.revision, r.previous and r.previous["at"]) for r in revisions(df, "key", ["at"], "value").collect()}
    want = {("hot", i): (i // 7 + 1, i - 1 if i else None) for i in range(0, 2000, 7)}
    assert got == want | {(f"k{i}", 0): (1, None) for i in range(50)}


def _served(tables):
    return sorted((tuple(r) for r in tables.current().collect()), key=str)


@pytest.fixture(scope="module")
def loaded(spark, tables, tmp_path_factory):
    """The recrawls loaded at once, and in three parts with one of them loaded twice."""
    pages = read_table(spark, tables, "job_recrawls")
    days = sorted(r[0] for r in pages.select(F.to_date("captured_at").cast("string")).distinct().collect())
    folder = tmp_path_factory.mktemp("stores")
    once, parts = (recrawls.JobTables(spark, str(folder / name)) for name in ("once", "parts"))
    assert once.load(pages, days)
    for batch in (days[:3], days[3:-1], days[-1:]):
        assert parts.load(pages, batch)
    assert not parts.load(pages, days[3:-1])
    return once, parts


def test_loading_in_parts_gives_the_same_tables(loaded):
    once, parts = loaded
    assert _served(once) == _served(parts)
    parts.store.compact("jobs", ["id"])
    assert _served(once) == _served(parts)


def test_stored_jobs_match_model(loaded, tables):
    pages = _captured(tables)
    typed = [t for t in _typed(tables, "job_recrawls") if t["id"] is not None]
    version = lambda t: (pages[t["fetch_id"]]["captured_at"], t["fetch_id"], t["pos"])
    current, first_day = {}, {}
    for t in sorted(typed, key=version):
        current[t["id"]] = t
        for loc in t["locations"] if isinstance(t["locations"], list) else []:
            if isinstance(loc, str):
                first_day.setdefault(loc, version(t)[0].date())
    number = {loc: i for i, loc in enumerate(sorted(first_day, key=lambda x: (first_day[x], x.encode())), 1)}
    want = []
    for t in current.values():
        head = tuple(t[c] for c in ("id", "position_title", "minimum", "maximum", "start_date", "end_date"))
        listed = t["locations"] if isinstance(t["locations"], list) else []
        places = {x for x in listed if isinstance(x, str)}
        for loc in places or {None}:
            parts = re.fullmatch(r"(?s)(.*), ([A-Z]{2})", loc or "")
            city, state = parts.groups() if parts else (loc, None)
            want.append((*head, number.get(loc), city, state, t["url"]))
    assert _served(loaded[0]) == sorted(want, key=str)


def test_days_load_in_order_and_staging_is_dropped(spark, small, tmp_path):
    from jsonloom.session import shared_root
    pages = read_table(spark, small, "job_recrawls")
    days = sorted(r[0] for r in pages.select(F.to_date("captured_at").cast("string")).distinct().collect())
    tables = recrawls.JobTables(spark, str(tmp_path / "store"))
    assert tables.load(pages, days[1:2])
    with pytest.raises(ValueError, match="before a day already loaded"):
        tables.load(pages, days[:1])
    runs = os.path.join(shared_root(spark), "runs")
    assert not os.path.isdir(runs) or not [f for f in os.listdir(runs) if f.startswith("staging-")]


def test_upserted_jobs_match_model(spark, tables):
    from jsonloom.plans.jobs import upsert_jobs_by_id
    captured = {r["fetch_id"]: r["captured_at"] for r in models.rows(os.path.join(tables, "job_pages.parquet"))}
    want = {}
    for t in sorted(_typed(tables), key=lambda t: (captured[t["fetch_id"]], t["fetch_id"], t["pos"])):
        if t["id"] is not None:
            want[t["id"]] = (t["url"], t["minimum"], t["end_date"], t["locations"], t["fetch_id"])
    rows = upsert_jobs_by_id(spark, tables).collect()
    assert {r.id: (r.url, r.minimum, r.end_date, models.canon(r.locations), r.last_fetch_id) for r in rows} == want
    assert len(rows) == len(want)


def test_listing_periods_match_model(spark, tables):
    searches, want = {}, set()
    for r in _captured(tables).values():
        v = models.parse(r["response"])
        if r["http_status"] == 200 and isinstance(v, list):
            searches.setdefault(r["search_query"], []).append((r["captured_at"], r["fetch_id"], r["page_from"], v))
    for search, pages in searches.items():
        crawls = []
        for page in sorted(pages, key=lambda p: p[:2]):
            if page[2] == 0:
                crawls.append([])
            if crawls:
                crawls[-1].append(page)
        complete = []
        for crawl in crawls:
            starts = sorted({p[2] for p in crawl})
            if starts == list(range(0, 100 * len(starts), 100)) and any(p[2] == starts[-1] and not p[3] for p in crawl):
                ids = {str(e["id"]) for p in crawl for e in p[3] if isinstance(e, dict) and e.get("id") is not None}
                complete.append((crawl[0][0], crawl[0][1], ids))
        for posting_id in {i for c in complete for i in c[2]}:
            run = []
            for at, fetch_id, ids in [*complete, (None, None, ())]:
                if posting_id in ids:
                    run.append((at, fetch_id))
                elif run:
                    want.add((posting_id, search, run[0][1], run[0][0], run[-1][0], at, len(run)))
                    run = []
    rows = [tuple(r) for r in recrawls.posting_listing_periods(spark, tables).collect()]
    plain = lambda row: tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row)
    assert set(map(plain, rows)) == set(map(plain, want)) and len(rows) == len(want)
