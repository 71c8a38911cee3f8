"""The weather job: area envelopes to a normalised schema and an analysis view.

Stages, each a table written to the run folder:

1. ``envelopes``     every landed response validated: good envelopes hold an
                     object with a ``list`` member that is a JSON list; the rest
                     go to ``envelopes_quarantine`` with a reason.
2. ``observations``  one row per list element, numbered 1..n in load order
                     (captured_at, fetch_id, position).
3. ``cities``        one row per observation (not de-duplicated): name, feed
                     city id, coordinates, country.
4. ``linked``        observations with their city reference (lowest matching
                     city id) and event time.
5. ``measures``      typed measurements of observations that have a city; wind
                     and cloud columns are back-filled from the observations.
6. ``conditions``    distinct condition objects, with icon URLs.
7. ``condition_bridge``  the observation's city to each listed condition id.
8. the ``weather_analysis`` view over all of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import (
    TRIM_SQL, VALID_JSON_SQL,
    array_length, contains, field, json_text, kind, parse_valid,
)
from jsonloom.functions.numbers import canonical_json
from jsonloom.functions.text import round_half_even
from jsonloom.operators import audit
from jsonloom.operators.ids import dense_ids, prefix_sum, rank_by
from jsonloom.operators.merge import add_columns, pick_per_key, update_from
from jsonloom.operators.records import Field, populate, populate_strict
from jsonloom.operators.unnest import elements, members
from jsonloom.session import Run, read_table
from jsonloom.sources.tables import broadcast_if_small

ICON_PREFIX = "http://icons.example.org/img/w/"
ROWS_PER_TASK = 2_000_000  # of the analysis view
MAX_TASKS = 20_000

CITY_FIELDS = (
    Field.of("city_name", "name"),
    Field.of("api_id", "id", to=convert.long_written),
    Field.of("lat", "coord.lat", to=convert.double),
    Field.of("lon", "coord.lon", to=convert.double),
    Field.of("country", "sys.country"),
)

MAIN_MEASURES = (
    Field.of("temperature", "main.temp", to=convert.double),
    Field.of("pressure", "main.pressure", to=convert.double),
    Field.of("humidity", "main.humidity", to=convert.int_written),
    Field.of("temp_min", "main.temp_min", to=convert.double),
    Field.of("temp_max", "main.temp_max", to=convert.double),
    Field.of("sea_level", "main.sea_level", to=convert.double),
    Field.of("ground_level", "main.grnd_level", to=convert.double),
)

LATER_MEASURES = (
    Field.of("wind_deg", "wind.deg", to=convert.double),
    Field.of("wind_speed", "wind.speed", to=convert.double),
    Field.of("cloudiness_pct", "clouds.all", to=convert.int_written),
)

MEASURE_COLUMNS = ("id", "city_id", "weather_api_data_id", "temperature", "pressure", "humidity",
                   "temp_min", "temp_max", "sea_level", "ground_level", "wind_deg", "wind_speed",
                   "cloudiness_pct")

ANALYSIS_COLUMNS = ("captured_at", "captured_by", "forecast_timestamp", "city_id", "city_name",
                    "temperature", "pressure", "humidity", "temp_min", "temp_max", "sea_level",
                    "ground_level", "wind_deg", "wind_speed", "cloudiness_pct", "api_city_id",
                    "latitude", "longitude", "forecast", "forecast_description",
                    "forecast_icon_url")


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Reason (no_response, not_json, no_list) or the observation count per envelope."""
    checked = envelopes.select("fetch_id", "req_lat", "req_lon", "req_cnt", "response",
                               "captured_at", "captured_by", parse_valid("response").alias("doc"))
    obs_list = field("doc", "list")
    has_list = (kind("doc") == "object") & (kind(obs_list) == "array")
    reason = (F.when(F.col("response").isNull(), "no_response")
              .when(F.col("doc").isNull(), "not_json")
              .when(~F.coalesce(has_list, F.lit(False)), "no_list"))
    return checked.withColumn("reason", reason).withColumn(
        "n_observations", F.when(F.col("reason").isNull(), array_length(obs_list)))


def event_time(ts: Column, bad: Column) -> Column:
    """Instant of an observation's ``dt`` member; the job fails if it isn't whole seconds."""
    return F.when(bad, F.raise_error(F.concat(F.lit("dt is not whole seconds in observation "),
                                              F.col("id").cast("string")))).otherwise(ts)


def condition_id(cond: str) -> Column:
    """The condition's id as an integer; NULL unless it is a number with a whole value."""
    return convert.convert(field(cond, "id"), convert.long_whole)[0].try_cast("int")


class WeatherRun:
    """One run of the weather job over a landing table of envelopes."""

    def __init__(self, spark: SparkSession, envelopes: DataFrame, run: Run | None = None):
        self.spark = spark
        self.landed = envelopes
        self.run = run or Run(spark, "weather")

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "WeatherRun":
        return cls(spark, read_table(spark, data_dir, "weather_envelopes"))

    @cached_property
    def envelopes(self) -> DataFrame:
        checked = validate_envelopes(self.landed).withColumn("bad", F.col("reason").isNotNull())
        good, bad = self.run.write_split(
            checked.withColumn("response", F.when(F.col("bad"), F.col("response"))),
            "envelopes", "bad")
        self._good = good
        return good.unionByName(bad)

    @cached_property
    def good(self) -> DataFrame:
        self.envelopes
        return self._good

    @cached_property
    def observation_docs(self) -> DataFrame:
        """Observations of good envelopes, by (fetch_id, pos), without numbering."""
        return elements(self.good, field("doc", "list"), keep=["fetch_id"], value="city_data")

    @cached_property
    def observations(self) -> DataFrame:
        return self.run.write(unwrap_observations(self.good, start=0), "observations")

    @cached_property
    def cities(self) -> DataFrame:
        typed = populate_strict(self.observations, "city_data", CITY_FIELDS,
                                keep=["id", "captured_at", "captured_by"], label=["id"])
        return self.run.write(typed.select("id", "city_name", "api_id", "lat", "lon", "country",
                                           "captured_at", "captured_by"), "cities")

    @cached_property
    def linked(self) -> DataFrame:
        """Observations with ``city``, matched by name and coordinates."""
        first_city = pick_per_key(
            self.cities.filter(F.col("city_name").isNotNull() & F.col("lat").isNotNull()
                               & F.col("lon").isNotNull())
            .select("city_name", "lat", "lon", F.col("id").alias("city")),
            ["city_name", "lat", "lon"], [F.col("city")], highest=False)
        obs = self.observations.select(
            "id", "fetch_id", "pos", "city_data", "captured_at", "captured_by",
            convert.convert(field("city_data", "name"), convert.text)[0].alias("_name"),
            F.try_variant_get(field("city_data", "coord"), "$.lat", "double").alias("_lat"),
            F.try_variant_get(field("city_data", "coord"), "$.lon", "double").alias("_lon"))
        joined = obs.join(first_city, (obs["_name"] == first_city["city_name"])
                          & (obs["_lat"] == first_city["lat"]) & (obs["_lon"] == first_city["lon"]),
                          "left")
        ts, bad_ts = convert.convert(field("city_data", "dt"), convert.epoch_timestamp)
        out = joined.select("id", "fetch_id", "pos", "city_data", "captured_at", "captured_by", "city",
                            ts.alias("ts"), bad_ts.alias("bad_ts"))  # only readers of the time fail on it
        linked = self.run.write(out, "observations_linked")
        missing = audit.orphans("city", linked, "city", self.cities, "id").first()["n_violations"]
        if missing:
            raise ValueError(f"{missing} observations reference a city that does not exist")
        return linked

    @cached_property
    def measures(self) -> DataFrame:
        """Measures of observations with a city, numbered 1..n.

        The main measurements are typed and numbered first; wind and cloud
        columns are then added and back-filled from the observations by id.
        An observation with any field that does not convert is quarantined.
        """
        with_city = self.linked.filter(F.col("city").isNotNull())
        typed = populate(with_city, "city_data", MAIN_MEASURES + LATER_MEASURES,
                         keep=[F.col("id").alias("weather_api_data_id"),
                               F.col("city").alias("city_id")])
        typed = typed.withColumn("quarantined", F.size("failed_fields") > 0)
        good, _ = self.run.write_split(typed, "measures_typed", "quarantined")
        main = dense_ids(good.select("weather_api_data_id", "city_id",
                                     *[f.name for f in MAIN_MEASURES]))
        main = add_columns(main, {"wind_deg": "double", "wind_speed": "double",
                                  "cloudiness_pct": "int"})
        later = good.select("weather_api_data_id", *[f.name for f in LATER_MEASURES])
        filled = update_from(main, later, ["weather_api_data_id"],
                             {f.name: F.col(f.name) for f in LATER_MEASURES})
        return self.run.write(filled.select(*MEASURE_COLUMNS), "measures")

    def _condition_elements(self) -> DataFrame:
        return elements(self.linked, field("city_data", "weather"), keep=["id", "city"],
                        value="cond")

    @cached_property
    def conditions(self) -> DataFrame:
        distinct = (elements(self.observations, field("city_data", "weather"), keep=["id"], value="cond")
                    .select(json_text("cond").alias("_j")).groupBy(canonical_json(F.col("_j")).alias("_value"))
                    .agg(F.min("_j").alias("_j")).select(F.parse_json("_j").alias("cond")))
        icon = convert.convert(field("cond", "icon"), convert.text)[0]
        out = distinct.select(
            condition_id("cond").alias("id"),
            icon.alias("icon_id"),
            F.concat(F.lit(ICON_PREFIX), icon, F.lit(".png")).alias("icon_url"),
            convert.convert(field("cond", "main"), convert.text)[0].alias("category"),
            convert.convert(field("cond", "description"), convert.text)[0].alias("description"))
        return self.run.write(out, "conditions")

    @cached_property
    def condition_bridge(self) -> DataFrame:
        rows = self._condition_elements().select(
            F.col("city").alias("city_id"),
            condition_id("cond").alias("weather_forecast_id"))
        numbered = dense_ids(rows)
        return self.run.write(numbered.select("id", "city_id", "weather_forecast_id"),
                              "condition_bridge")

    def _city_conditions(self) -> DataFrame:
        """The conditions in each city's bridge rows, and how often each is listed there."""
        f = broadcast_if_small(self.conditions.select(
            F.col("id").alias("weather_forecast_id"), F.col("category").alias("forecast"),
            F.col("description").alias("forecast_description"),
            F.col("icon_url").alias("forecast_icon_url")))
        x = self.condition_bridge.where("city_id IS NOT NULL").groupBy(
            F.col("city_id").alias("x_city"), "weather_forecast_id").agg(F.count("*").alias("times"))
        condition = F.struct("forecast", "forecast_description", "forecast_icon_url", F.col("times").cast("int").alias("times"))
        return self.run.write(x.join(f, "weather_forecast_id", "left").groupBy("x_city").agg(
            F.collect_list(condition).alias("conditions"), F.sum("times").alias("n_rows")), "city_conditions")

    def _analysis_tasks(self, observations: DataFrame, listed: DataFrame) -> int:
        """Tasks for the analysis rows, which grow with the square of a city's observations."""
        per_city = observations.groupBy("w_city").agg(F.count("*").alias("n"))
        rows = per_city.join(listed, F.col("x_city") == F.col("w_city"), "left").agg(
            F.sum(F.col("n") * F.coalesce("n_rows", F.lit(1)))).first()[0] or 0
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), min(rows // ROWS_PER_TASK, MAX_TASKS))

    @cached_property
    def analysis(self) -> DataFrame:
        w = self.linked.select(F.col("id").alias("w_id"), "captured_at", "captured_by",
                               event_time(F.col("ts"), F.col("bad_ts")).alias("forecast_timestamp"), F.col("city").alias("w_city"))
        m = self.measures.drop("id", "city_id")
        c = self.cities.select(F.col("id").alias("city_id"), "city_name",
                               F.col("api_id").alias("api_city_id"),
                               F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
        listed = self._city_conditions()
        view = (w.join(m, w["w_id"] == m["weather_api_data_id"], "left")
                .join(c, F.col("w_city") == c["city_id"], "left")
                .join(listed, F.col("x_city") == F.col("city_id"), "left").drop("n_rows")
                .repartition(self._analysis_tasks(w, listed))
                .select("*", F.inline_outer("conditions"))
                .select("*", F.explode(F.sequence(F.lit(1), F.coalesce("times", F.lit(1)))))
                .select(*ANALYSIS_COLUMNS))
        view.createOrReplaceTempView("weather_analysis")
        return self.spark.table("weather_analysis")


def unwrap_observations(good: DataFrame, start: int | DataFrame = 0) -> DataFrame:
    """One row per observation of good envelopes, ids continuing after ``start``.

    An observation's id is ``start`` + the observations of earlier envelopes
    (by captured_at, fetch_id) + its position + 1; only envelopes are sorted.
    """
    offsets = prefix_sum(good.select("fetch_id", "captured_at", "n_observations"),
                         [F.col("captured_at"), F.col("fetch_id")],
                         weight=F.col("n_observations"), out_col="before")
    el = elements(good, field("doc", "list"), keep=["fetch_id", "captured_at", "captured_by"],
                  value="city_data")
    return el.join(broadcast_if_small(offsets.select("fetch_id", "before")), "fetch_id").select(
        (F.lit(start) + F.col("before") + F.col("pos") + 1).cast("long").alias("id"),
        "fetch_id", "pos", "city_data", "captured_at", "captured_by")


# ---------------------------------------------------------------- queries ---

# The same envelope checks in DuckDB SQL over the landing table, as a reference for tests.
ENVELOPE_CHECKS_SQL = f"""
WITH envelopes AS (
  SELECT fetch_id, response, {TRIM_SQL.format('response')} AS t FROM weather_envelopes
), checked AS (
  SELECT fetch_id, response, t, coalesce({VALID_JSON_SQL}, false) AS ok FROM envelopes
), lists AS (
  SELECT *, CASE WHEN ok AND json_type(t) = 'OBJECT' THEN json_type(t, '$.list') END AS list_kind
  FROM checked
)
SELECT fetch_id,
       CASE WHEN response IS NULL THEN 'no_response'
            WHEN NOT ok THEN 'not_json'
            WHEN list_kind IS DISTINCT FROM 'ARRAY' THEN 'no_list' END AS reason,
       CASE WHEN list_kind = 'ARRAY' THEN CAST(json_array_length(t, '$.list') AS INTEGER) END
         AS n_observations
FROM lists
"""


def validate_weather_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope checked: reason for bad ones, observation count for good ones."""
    e = WeatherRun.from_dir(spark, data_dir).envelopes
    return e.select("fetch_id", "reason", "n_observations")


def envelope_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level members of every valid envelope object, with kind and JSON value."""
    e = WeatherRun.from_dir(spark, data_dir).envelopes.filter(kind("doc") == "object")
    m = members(e, "doc", keep=["fetch_id"])
    return m.select("fetch_id", "key", kind("value").alias("kind"), json_text("value").alias("value"))


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observation, numbered in load order."""
    o = WeatherRun.from_dir(spark, data_dir).observations
    return o.select("id", "fetch_id", "pos", json_text("city_data").alias("city_data"),
                    "captured_at", "captured_by")


def discover_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level observation key with the number of observations using it."""
    from jsonloom.operators.profile import key_report
    return key_report(WeatherRun.from_dir(spark, data_dir).observations, "city_data",
                      count_as="n_observations")


def observation_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level members of every observation, with kind and JSON value."""
    o = WeatherRun.from_dir(spark, data_dir).observations
    m = members(o, "city_data", keep=["id"])
    return m.select("id", "key", kind("value").alias("kind"), json_text("value").alias("value"))


def weather_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cities table: one row per observation."""
    return WeatherRun.from_dir(spark, data_dir).cities


def link_observations_to_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation's city: the lowest city id with equal name and coordinates."""
    return WeatherRun.from_dir(spark, data_dir).linked.select("id", "city")


def observation_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation's event time from its Unix-seconds ``dt`` member."""
    time = convert.convert(field("city_data", "dt"), convert.epoch_timestamp)
    return WeatherRun.from_dir(spark, data_dir).observations.select("id", event_time(*time).alias("ts"))


def weather_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures table of observations that have a city."""
    return WeatherRun.from_dir(spark, data_dir).measures


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather-condition dimension."""
    return WeatherRun.from_dir(spark, data_dir).conditions


def weather_condition_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation's city linked to every condition id in its weather list."""
    return WeatherRun.from_dir(spark, data_dir).condition_bridge


def weather_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole weather job, ending in the 21-column analysis view."""
    return WeatherRun.from_dir(spark, data_dir).analysis


def weather_for_city(spark: SparkSession, data_dir: str, name: str = "Port Alderic") -> DataFrame:
    """Analysis rows of the city called exactly ``name``."""
    return WeatherRun.from_dir(spark, data_dir).analysis.filter(F.col("city_name") == F.lit(name))


def measures_by_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures with their city, ranked by latitude rounded half to even, then name."""
    r = WeatherRun.from_dir(spark, data_dir)
    c = r.cities.select(F.col("id").alias("c_id"), "city_name", "lat", "lon")
    m = r.measures.join(c, F.col("city_id") == F.col("c_id"), "inner").withColumn(
        "_lat_even", round_half_even(F.col("lat")))
    ranked = rank_by(m, ["_lat_even", "city_name"],
                     [F.col("_lat_even").asc_nulls_last(), F.col("city_name").asc_nulls_last()])
    return ranked.select("city_name", "lat", "lon", "temperature", "pressure", "humidity",
                         "temp_min", "temp_max", "sea_level", "ground_level", "city_id",
                         "weather_api_data_id", "rank")


def weather_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and reference rules over the weather tables."""
    r = WeatherRun.from_dir(spark, data_dir)
    return audit.report(spark, [
        audit.repeated_keys("city_id_unique", r.cities, ["id"]),
        audit.repeated_keys("condition_key_unique", r.conditions, ["id", "icon_id"], skip_null=False),
        audit.repeated_keys("city_repeats", r.cities, ["city_name", "lat", "lon"], skip_null=False),
        audit.orphans("observation_city_orphans", r.linked, "city", r.cities, "id"),
        audit.orphans("measure_city_orphans", r.measures, "city_id", r.cities, "id"),
        audit.orphans("bridge_condition_orphans", r.condition_bridge, "weather_forecast_id",
                      r.conditions, "id"),
    ])


def observations_containing_pattern(spark: SparkSession, data_dir: str,
                                    pattern: dict | None = None) -> DataFrame:
    """Observations whose document contains a JSON pattern (by default Danish rain)."""
    pattern = pattern if pattern is not None else {"sys": {"country": "DK"},
                                                   "weather": [{"main": "Rain"}]}
    o = WeatherRun.from_dir(spark, data_dir).observations
    return o.filter(contains("city_data", pattern)).select(
        "id", F.try_variant_get(field("city_data", "id"), "$", "bigint").alias("api_id"))


def observation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good envelopes' observation lists as rows (for profiling)."""
    return WeatherRun.from_dir(spark, data_dir).observations.select(
        "id", F.col("city_data").alias("doc"))


def first_envelope_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the earliest captured valid envelope: a quick look at the feed.

    The limit is the point of the query: one document is enough to see the
    envelope's shape before unwrapping the whole feed.
    """
    e = WeatherRun.from_dir(spark, data_dir).envelopes.filter(kind("doc") == "object")
    first = e.orderBy("captured_at", "fetch_id").limit(1)
    m = members(first, "doc", keep=["fetch_id"])
    return m.select("fetch_id", "key", kind("value").alias("kind"), json_text("value").alias("value"))


