"""Fetching through URLs: recorded responses replayed from files, resume after a stop."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from jsonloom.sources.fetch import HttpFetcher, ingest_paged, ingest_requests

import models


def _record(folder, pages):
    """Write each (query, page_from) response as a file, as a feed would serve it."""
    for (query, page_from), body in pages.items():
        os.makedirs(os.path.join(folder, query), exist_ok=True)
        with open(os.path.join(folder, query, f"{page_from}.json"), "w", encoding="utf-8") as fh:
            fh.write(body)


def test_paged_ingest_through_urls(spark, tmp_path):
    # Made-up feed: two searches, the first ends with an empty page, the
    # second stops at a page that is missing (a failed request).
    feed = {("a", 0): '[{"id":1}]', ("a", 100): '[{"id":2}]', ("a", 200): "[]",
            ("b", 0): '[{"id":3}]'}
    _record(str(tmp_path / "feed"), feed)
    fetcher = HttpFetcher("file://" + str(tmp_path / "feed") + "/{search_query}/{page_from}.json")
    queries = spark.createDataFrame([("a",), ("b",)], "search_query string")
    landing = str(tmp_path / "landing")
    ingest_paged(spark, queries, fetcher, landing, max_rounds=1)
    got = ingest_paged(spark, queries, fetcher, landing)
    assert sorted((r.search_query, r.page_from, r.response) for r in got.collect()) == \
        sorted((q, p, body) for (q, p), body in feed.items())
    statuses = spark.read.parquet(landing).groupBy("status").count().collect()
    assert {r.status: r["count"] for r in statuses} == {"ok": 4, "failed": 1}
    assert spark.read.parquet(landing).filter(F.col("captured_by") != "ingest").count() == 0


def test_request_ingest_retries_failures(spark, tmp_path):
    folder = tmp_path / "areas"
    folder.mkdir()
    (folder / "1.json").write_text('{"list":[]}', encoding="utf-8")
    fetcher = HttpFetcher("file://" + str(folder) + "/{fetch_id}.json")
    requests = spark.createDataFrame([(1,), (2,)], "fetch_id long")
    landing = str(tmp_path / "landing")
    first = {r.fetch_id: r.status for r in
             ingest_requests(spark, requests, "fetch_id", fetcher, landing).collect()}
    assert first == {1: "ok", 2: "failed"}
    (folder / "2.json").write_text('{"list":[1]}', encoding="utf-8")
    second = {r.fetch_id: (r.status, r.response) for r in
              ingest_requests(spark, requests, "fetch_id", fetcher, landing).collect()}
    assert second == {1: ("ok", '{"list":[]}'), 2: ("ok", '{"list":[1]}')}
    # The request landed ok the first time was not fetched again.
    assert spark.read.parquet(landing).filter(F.col("fetch_id") == 1).count() == 1
    assert models.parse(second[2][1]) == {"list": [1]}
