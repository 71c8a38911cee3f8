"""Key discovery, type suggestions and unconvertible values against Python models."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

from jsonloom.plans import jobs

import models


class Raw(str):
    """A number as spelled in the text."""


def _raw_postings(data_dir):
    seen, out = set(), []
    for r in models.rows(os.path.join(data_dir, "job_pages.parquet")):
        if r["fetch_id"] in seen:
            continue
        seen.add(r["fetch_id"])
        v = models.parse(r["response"])
        if r["http_status"] != 200 or not isinstance(v, list):
            continue
        spelled = json.loads(r["response"].strip(), parse_float=Raw, parse_int=Raw)
        for pos, (e, raw) in enumerate(zip(v, spelled)):
            if isinstance(e, dict):
                out.append((r["fetch_id"], pos, e, raw))
    return out


def _int_fails(v) -> bool:
    if isinstance(v, bool) or isinstance(v, (list, dict)):
        return True
    if isinstance(v, str):
        return not (re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31)
    return not (isinstance(v, int) and -2**31 <= v < 2**31)


def _date_fails(v) -> bool:
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return True
    try:
        dt.date.fromisoformat(v)
        return False
    except ValueError:
        return True


def _spelled(raw):
    if isinstance(raw, Raw):
        return str(raw)
    return json.dumps(raw, ensure_ascii=False)


def test_unconvertible_values_with_page_spelling(spark, tables):
    want = {}
    for fid, pos, e, raw in _raw_postings(tables):
        for name, fails in (("minimum", _int_fails), ("maximum", _int_fails),
                            ("start_date", _date_fails), ("end_date", _date_fails)):
            if e.get(name) is not None and fails(e[name]):
                want[(fid, pos, name)] = _spelled(raw[name])
    got = {(r.fetch_id, r.pos, r.field): r.raw
           for r in jobs.find_unconvertible_postings(spark, tables).collect()}
    assert set(got) == set(want)
    # Strings compare as JSON values (escapes may differ); numbers by spelling.
    for k, raw in want.items():
        if raw.startswith('"'):
            assert json.loads(got[k]) == json.loads(raw), k
        else:
            assert got[k] == raw, k


def test_key_report_and_type_suggestions(spark, tables):
    postings = _raw_postings(tables)
    counts, kinds, values = {}, {}, {}
    for _, _, e, _ in postings:
        for k, v in e.items():
            counts[k] = counts.get(k, 0) + 1
            kinds.setdefault(k, set()).add(models.kind(v))
            if v is not None:
                values.setdefault(k, []).append(v)
    got = {r.key: (r.n_postings, r.kinds) for r in jobs.discover_posting_keys(spark, tables).collect()}
    assert got == {k: (counts[k], sorted(kinds[k])) for k in counts}

    def suggest(vs):
        if not vs:
            return None
        ks = {models.kind(v) for v in vs}
        if ks & {"object", "array"}:
            return "json"
        if ks == {"number"}:
            if all(isinstance(v, int) for v in vs):
                return "int" if all(-2**31 <= v < 2**31 for v in vs) else "bigint"
            return "double"
        if ks == {"boolean"}:
            return "boolean"
        if ks == {"string"}:
            return "date" if not any(_date_fails(v) for v in vs) else "string"
        return "string"
    types = {r.key: r.suggested for r in jobs.suggest_posting_types(spark, tables).collect()}
    assert types == {k: suggest(values.get(k, [])) for k in counts}
