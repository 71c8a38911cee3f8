"""The daily series of open jobs against a Python model that looks at every day anew."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

import models
from jsonloom.plans.open_jobs import open_jobs_by_day
from test_jobs import _postings, _typed


def test_series_matches_model(spark, tables):
    captured = {r["fetch_id"]: r["captured_at"] for r in models.rows(os.path.join(tables, "job_recrawls.parquet"))}
    rates = {(f, p): e.get("rate_interval_code") for f, p, e in _postings(tables, "job_recrawls") if isinstance(e, dict)}
    typed = sorted((t for t in _typed(tables, "job_recrawls") if t["id"] is not None),
                   key=lambda t: (captured[t["fetch_id"]], t["fetch_id"], t["pos"]))
    days = [captured[t["fetch_id"]].date() for t in typed]
    known, at, want = {}, 0, {}
    for n in range((days[-1] - days[0]).days + 1):
        day = days[0] + dt.timedelta(n)
        while at < len(typed) and days[at] <= day:
            known[typed[at]["id"]] = typed[at]
            at += 1
        groups = defaultdict(list)
        for t in known.values():
            if (t["start_date"] or day) <= day <= (t["end_date"] or day):
                listed = t["locations"] if isinstance(t["locations"], list) else []
                found = {m[1] for x in listed if isinstance(x, str) and (m := re.fullmatch(r"(?s).*, ([A-Z]{2})", x))}
                for state in found or {None}:
                    groups[day, state, rates[t["fetch_id"], t["pos"]]].append(t)
        for key, jobs in groups.items():
            pay = [[t[c] for t in jobs if t[c] is not None] for c in ("minimum", "maximum")]
            want[key] = (len(jobs), *[sum(p) / len(p) if p else None for p in pay])
    rows = open_jobs_by_day(spark, tables).collect()
    got = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(got)
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key
