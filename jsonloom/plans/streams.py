"""Streaming queries over the landing tables, each into a fresh run folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jsonloom.functions.json import TRIM_SQL, VALID_JSON_SQL
from jsonloom.session import Run
from jsonloom.streaming import feeds


def _source(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job pages read as a stream and unnested into postings."""
    run = Run(spark, "job_stream")
    return feeds.stream_job_postings(spark, _source(data_dir, "job_pages"), run.folder)


# The landing and current-conditions results in DuckDB SQL over the message
# table, as a reference for tests.  Members convert as in the stream: numbers
# and numeric text to doubles, integers and integer text to longs.
def _double(p):
    k = f"json_type(t, '{p}')"; s = f"json_extract_string(t, '{p}')"
    return (f"CASE WHEN {k} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE)"
            f" WHEN {k} = 'VARCHAR' AND regexp_full_match(trim({s}),"
            f" '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
            f" THEN TRY_CAST(trim({s}) AS DOUBLE) END")

def _long(p):
    k = f"json_type(t, '{p}')"; s = f"json_extract_string(t, '{p}')"
    return (f"CASE WHEN {k} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT)"
            f" WHEN {k} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+')"
            f" THEN TRY_CAST({s} AS BIGINT) END")

def _text(p):
    return f"CASE WHEN json_type(t, '{p}') <> 'NULL' THEN json_extract_string(t, '{p}') END"

LANDED_OBSERVATIONS_SQL = f"""
WITH copies AS (
  SELECT msg_id, payload, published_at FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id
                                 ORDER BY received_at, feed_partition, feed_offset) AS copy_rank
    FROM observation_messages) AS ranked
  WHERE copy_rank = 1
), docs AS (
  SELECT msg_id, published_at, t
  FROM (SELECT msg_id, published_at, {TRIM_SQL.format('payload')} AS t FROM copies) AS trimmed
  WHERE {VALID_JSON_SQL} AND json_type(t) = 'OBJECT'
)
SELECT msg_id,
       {_long('$.id')} AS city_api_id,
       {_text('$.name')} AS city_name,
       {_text('$.sys.country')} AS country,
       {_double('$.coord.lat')} AS lat,
       {_double('$.coord.lon')} AS lon,
       {_double('$.main.temp')} AS temp,
       {_double('$.main.pressure')} AS pressure,
       {_double('$.main.humidity')} AS humidity,
       make_timestamp({_long('$.dt')} * 1000000) AS obs_ts,
       published_at
FROM docs
"""

LATEST_PER_CITY_SQL = f"""
SELECT msg_id, city_api_id, city_name, country, lat, lon, temp, pressure, humidity, obs_ts,
       published_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_api_id
                               ORDER BY obs_ts DESC NULLS LAST, msg_id DESC) AS latest_rank
  FROM ({LANDED_OBSERVATIONS_SQL}) AS landed
  WHERE city_api_id IS NOT NULL
) AS ranked
WHERE latest_rank = 1
"""


def stream_observation_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation messages consumed as a stream into the typed observation table."""
    run = Run(spark, "observation_stream")
    return feeds.stream_observation_landing(spark, _source(data_dir, "observation_messages"),
                                            run.folder)


def latest_observation_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current conditions: each city's latest observation, maintained from the stream."""
    run = Run(spark, "current_conditions")
    landed = feeds.stream_observation_landing(spark, _source(data_dir, "observation_messages"),
                                              run.folder)
    run.write(landed, "observations")
    return feeds.maintain_latest_per_city(spark, run.path("observations"),
                                          run.path("current_conditions"),
                                          run.path("_cp_current"))


def stream_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather envelopes read as a stream and unwrapped into numbered observations."""
    run = Run(spark, "weather_stream")
    return feeds.stream_weather_observations(spark, _source(data_dir, "weather_envelopes"),
                                             run.folder)
