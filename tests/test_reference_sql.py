"""Queries whose answer plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from jsonloom.plans import jobs, people, streams
from jsonloom.streaming import feeds


def reference_rows(data_dir, table, sql):
    """Column names and rows of ``sql`` run by DuckDB over ``table`` of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    source = os.path.join(data_dir, f"{table}.parquet").replace("'", "''")
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')")
    res = con.execute(sql)
    return [c[0] for c in res.description], sorted((_plain(r) for r in res.fetchall()), key=repr)


def _plain(row):
    # DuckDB hands back UTC-tagged timestamps, Spark naive UTC ones.
    return tuple(v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v for v in row)


def test_landing_keeps_earliest_copy_in_any_arrival_order(spark, odd, tmp_path):
    """Later-received copies (some with other payloads) arrive in earlier batches."""
    source = os.path.join(odd, "observation_messages.parquet")
    parts = str(tmp_path / "messages")
    rows = spark.read.parquet(source).orderBy(
        F.col("received_at").desc_nulls_first(), F.col("feed_partition").desc(),
        F.col("feed_offset").desc()).collect()
    schema = spark.read.parquet(source).schema
    step = (len(rows) + 3) // 4
    for start in range(0, len(rows), step):
        spark.createDataFrame(rows[start:start + step], schema).coalesce(1) \
            .write.mode("append").parquet(parts)
    got_df = feeds.stream_observation_landing(spark, parts, str(tmp_path / "land"), max_files=1)
    _, want = reference_rows(odd, "observation_messages", streams.LANDED_OBSERVATIONS_SQL)
    assert sorted((_plain(tuple(r)) for r in got_df.collect()), key=repr) == want
