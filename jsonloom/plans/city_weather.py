"""Weather of cities from both feeds: the area envelopes and the stream of single observations.

``merge_observations`` makes one history of the two, whatever arrived through which feed and in which order; the
hourly series and the name report build on what the feeds hold together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import field, kind, parse_valid
from jsonloom.operators.merge import pick_per_key
from jsonloom.operators.nearest import nearest, on_sphere
from jsonloom.plans.observations import ObservationRun
from jsonloom.plans.weather import WeatherRun
from jsonloom.session import Run, materialize, read_table
from jsonloom.streaming.feeds import type_observation

HISTORY_COLUMNS = ("city_api_id", "obs_ts", "city_name", "country", "lat", "lon", "temp", "pressure", "humidity",
                   "source", "arrived_at", "n_copies")


def area_observations(run: WeatherRun) -> DataFrame:
    """Typed observations of the area feed, arrived when their envelope was captured."""
    docs = run.observations.where(kind("city_data") == "object").select(
        F.col("id").alias("msg_id"), F.col("city_data").alias("doc"), F.col("captured_at").alias("published_at"))
    return type_observation(docs).withColumnRenamed("published_at", "arrived_at").withColumn("source", F.lit("area"))


def stream_observations(run: ObservationRun) -> DataFrame:
    """Typed observations of the stream, arrived when their message was first received."""
    parsed = materialize(run.deduped.select("msg_id", "published_at", "received_at", parse_valid("payload").alias("doc")))
    docs = parsed.where(kind("doc") == "object")
    return (type_observation(docs, keep=("received_at",)).drop("published_at")
            .withColumnRenamed("received_at", "arrived_at").withColumn("source", F.lit("stream")))


def merge_observations(*feeds: DataFrame) -> DataFrame:
    """One row per city and observation time, taken whole from the copy that arrived last.

    Ties go to the stream, then to the higher id.  ``n_copies`` counts the copies of all feeds.  A city with very
    many observations is no hot key, as each of its times is a key of its own.  The typed rows are written first: the
    filter and the comparisons would convert their members again.
    """
    rows = materialize(reduce(DataFrame.unionByName, feeds)).where("city_api_id IS NOT NULL AND obs_ts IS NOT NULL")
    latest = pick_per_key(rows, ["city_api_id", "obs_ts"], [F.col("arrived_at"), F.col("source") == "stream", F.col("msg_id")],
                          highest=True, count_as="n_copies")
    return latest.select(*HISTORY_COLUMNS)


def hourly(history: DataFrame) -> DataFrame:
    """One row per city and UTC hour with observations: their number, and means and range of their measures."""
    return history.groupBy("city_api_id", F.date_trunc("hour", "obs_ts").alias("hour")).agg(
        F.count("*").alias("n_observations"), F.avg("temp").alias("temp_mean"), F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"), F.avg("pressure").alias("pressure_mean"), F.avg("humidity").alias("humidity_mean"))


def city_names(docs: DataFrame, doc: str, feed: str) -> DataFrame:
    """City ids and names of a feed's objects; the id must be a whole number, the name a string."""
    api_id = convert.convert(field(doc, "id"), convert.long_whole)[0]
    name: Column = F.when(kind(field(doc, "name")) == "string", F.try_variant_get(field(doc, "name"), "$", "string"))
    return docs.where(kind(doc) == "object").select(
        api_id.alias("api_id"), name.alias("city_name"), F.lit(feed).alias("feed")).where(
        "api_id IS NOT NULL AND city_name IS NOT NULL")


def answer_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """The current weather of the ``req_cnt`` cities nearest to the centre of each request.

    A city is where its latest observation puts it.  Cities and requests without valid coordinates are left out.
    Each centre is searched once, for the most cities that any request wants there.
    """
    cities = pick_per_key(history, ["city_api_id"], [F.col("obs_ts")], highest=True).where(on_sphere("lat", "lon")).select(
        "city_api_id", "city_name", "lat", "lon", "obs_ts", "temp", "pressure", "humidity")
    requests = requests.where(on_sphere("req_lat", "req_lon")).select(
        "fetch_id", F.col("req_lat").alias("q_lat"), F.col("req_lon").alias("q_lon"), "req_cnt")
    centres = requests.groupBy("q_lat", "q_lon").agg(F.max("req_cnt").alias("n_wanted"))
    answers = nearest(centres, cities, "city_api_id", "n_wanted")
    return requests.join(answers, ["q_lat", "q_lon"]).where("rank <= req_cnt").select(
        "fetch_id", "rank", "city_api_id", "city_name", "distance_m", "obs_ts", "temp", "pressure", "humidity")


# ---------------------------------------------------------------- queries ---

def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation of both feeds once, in its last copy."""
    merged = merge_observations(area_observations(WeatherRun.from_dir(spark, data_dir)),
                                stream_observations(ObservationRun.from_dir(spark, data_dir)))
    return Run(spark, "observation_history").write(merged, "observations")


def hourly_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather of every city."""
    return hourly(observation_history(spark, data_dir))


def answer_area_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area request answered from stored observations instead of the feed."""
    return answer_requests(read_table(spark, data_dir, "weather_envelopes"), observation_history(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the cities that have several, and how often each feed uses them."""
    listed = read_table(spark, data_dir, "city_list").select(parse_valid("entry_json").alias("doc"))
    names = (city_names(WeatherRun.from_dir(spark, data_dir).observation_docs, "city_data", "n_area")
             .unionByName(city_names(ObservationRun.from_dir(spark, data_dir).documents, "doc", "n_stream"))
             .unionByName(city_names(listed, "doc", "n_list")))
    feeds = ("n_area", "n_stream", "n_list")
    counts = names.groupBy("api_id", "city_name").agg(*[F.count_if(F.col("feed") == f).alias(f) for f in feeds])
    spellings = F.struct("city_name", *feeds)
    return (counts.groupBy("api_id").agg(F.collect_list(spellings).alias("names"))  # a city's distinct names are few
            .where(F.size("names") > 1).select("api_id", F.inline("names")))
