"""Observation stream jobs, posting-table search and the streaming versions."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from jsonloom.plans import jobs, streams, weather
from jsonloom.streaming import feeds

import models


def _documents(data_dir):
    best = {}
    for r in models.rows(os.path.join(data_dir, "observation_messages.parquet")):
        k = (r["received_at"], r["feed_partition"], r["feed_offset"])
        if r["msg_id"] not in best or k < best[r["msg_id"]][0]:
            best[r["msg_id"]] = (k, r["payload"])
    docs = {m: models.parse(p) for m, (_, p) in best.items()}
    return {m: d for m, d in docs.items() if d is not models.INVALID}


def test_streams_equal_batch(spark, small):
    batch = {(r.fetch_id, r.pos, r.posting_id) for r in jobs.job_postings(spark, small).collect()}
    stream = {(r.fetch_id, r.pos, r.posting_id) for r in streams.stream_job_postings(spark, small).collect()}
    assert stream == batch
    w_batch = {(r.id, r.fetch_id, r.pos) for r in weather.weather_observations(spark, small).collect()}
    w_stream = {(r.id, r.fetch_id, r.pos)
                for r in streams.stream_weather_observations(spark, small).collect()}
    assert w_stream == w_batch


def test_stream_restart_neither_loses_nor_repeats(spark, small, tmp_path):
    source = os.path.join(small, "observation_messages.parquet")
    folder = str(tmp_path / "landing")
    first = feeds.stream_observation_landing(spark, source, folder).count()
    again = feeds.stream_observation_landing(spark, source, folder)
    assert again.count() == first
    assert again.select("msg_id").distinct().count() == first
    docs = _documents(small)
    assert first == sum(1 for d in docs.values() if isinstance(d, dict))


def test_latest_per_city_is_batch_independent(spark, small, tmp_path):
    landing = streams.stream_observation_landing(spark, small)
    whole = feeds.latest_per_city(spark, landing, str(tmp_path / "one"))
    early = landing.filter(F.col("msg_id") % 2 == 0)
    late = landing.filter(F.col("msg_id") % 2 == 1)
    step = feeds.latest_per_city(spark, early, str(tmp_path / "a"))
    merged = feeds.latest_per_city(spark, late, str(tmp_path / "b"), stored=step)
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


@pytest.mark.parametrize("query", [
    jobs.jobs_analysis, jobs.jobs_typed, jobs.find_unconvertible_postings,
    weather.weather_analysis,
])
def test_odd_tables(spark, odd, query):
    df = query(spark, odd)
    assert df.count() >= 0


def test_weather_stream_restart_keeps_ids(spark, small, tmp_path):
    source = os.path.join(small, "weather_envelopes.parquet")
    folder = str(tmp_path / "weather")
    first = {tuple(r) for r in feeds.stream_weather_observations(spark, source, folder)
             .select("id", "fetch_id", "pos").collect()}
    again = feeds.stream_weather_observations(spark, source, folder)
    assert {tuple(r) for r in again.select("id", "fetch_id", "pos").collect()} == first
    assert again.count() == len(first)
    assert sorted(i for i, _, _ in first) == list(range(1, len(first) + 1))


def test_saved_catalog_table(spark, tmp_path):
    from jsonloom.operators.tables import save_table
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    back = save_table(spark, df, "wrangle_test", "people", str(tmp_path / "people"))
    assert [tuple(r) for r in back.collect()] == [(1, "a")]
    with pytest.raises(Exception):
        save_table(spark, df, "wrangle_test", "people", str(tmp_path / "other"))


def _land_in_parts(spark, source, target, order, parts=3):
    """Append ``source`` to ``target`` as ``parts`` files, in ``order``, one write each."""
    rows = spark.read.parquet(source).orderBy(*order).collect()
    schema = spark.read.parquet(source).schema
    step = max(1, (len(rows) + parts - 1) // parts)
    for start in range(0, len(rows), step):
        spark.createDataFrame(rows[start:start + step], schema).coalesce(1) \
            .write.mode("append").parquet(target)


def test_weather_stream_numbering_across_batches(spark, small, tmp_path):
    landing = str(tmp_path / "envelopes")
    _land_in_parts(spark, os.path.join(small, "weather_envelopes.parquet"), landing,
                   ["captured_at", "fetch_id"])
    got = {(r.fetch_id, r.pos): r.id for r in
           feeds.stream_weather_observations(spark, landing, str(tmp_path / "out"), max_files=1)
           .collect()}
    want = {(r.fetch_id, r.pos): r.id for r in weather.weather_observations(spark, small).collect()}
    assert got == want


def test_job_stream_drops_fetches_seen_in_earlier_batches(spark, small, tmp_path):
    landing = str(tmp_path / "pages")
    source = os.path.join(small, "job_pages.parquet")
    _land_in_parts(spark, source, landing, ["fetch_id"])
    # A page landed again later, as a re-appended copy.
    spark.read.parquet(source).orderBy("fetch_id").limit(1).coalesce(1) \
        .write.mode("append").parquet(landing)
    got = sorted((r.fetch_id, r.pos) for r in
                 feeds.stream_job_postings(spark, landing, str(tmp_path / "out"), max_files=1)
                 .collect())
    want = sorted((r.fetch_id, r.pos) for r in jobs.job_postings(spark, small).collect())
    assert got == want


def test_current_conditions_maintained_batch_by_batch(spark, small, tmp_path):
    source = os.path.join(small, "observation_messages.parquet")
    landing = feeds.stream_observation_landing(spark, source, str(tmp_path / "land"))
    landing.write.parquet(str(tmp_path / "typed"))
    parts = str(tmp_path / "parts")
    # The typed rows arrive in several files, newest observations first.
    _land_in_parts(spark, str(tmp_path / "typed"), parts,
                   [F.col("obs_ts").desc_nulls_last(), "msg_id"], parts=4)
    got = feeds.maintain_latest_per_city(spark, parts, str(tmp_path / "current"),
                                         str(tmp_path / "cp"), max_files=1)
    want = feeds.latest_per_city(spark, landing, str(tmp_path / "once"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    again = feeds.maintain_latest_per_city(spark, parts, str(tmp_path / "current"),
                                           str(tmp_path / "cp"), max_files=1)
    assert again.count() == got.count()
