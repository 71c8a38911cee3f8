"""The area weather feed as stored tables that each day's envelopes extend.

``WeatherTables`` keeps

* ``observations``  every observation once, by city and time, with its measures;
* ``cities``        the feed's city ids, under an id that never changes;
* ``city_rows``     each city's latest name and coordinates;
* ``conditions``    every weather condition seen;
* ``bridge``        the conditions of each observation's current copy.

Envelopes without an observation list and observations with a value that doesn't convert go to ``bad_envelopes`` and
``bad_observations``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import as_array, field, kind
from jsonloom.operators.records import Field, populate
from jsonloom.operators.store import LOAD, StoredTables
from jsonloom.plans.weather import ANALYSIS_COLUMNS, CITY_FIELDS, ICON_PREFIX, LATER_MEASURES, MAIN_MEASURES, WeatherRun
from jsonloom.session import Run, read_table, staging
from jsonloom.sources.tables import broadcast_if_small

VERSION = ("captured_at", "fetch_id", "pos")  # the order in which observations are numbered
CONDITION = ("forecast", "forecast_description", "forecast_icon_url")
MEASURES = MAIN_MEASURES + LATER_MEASURES
EVENT_TIME = Field.of("ts", "dt", to=convert.epoch_timestamp)


def condition_list(doc: str) -> Column:
    """Distinct conditions of an observation: category, description and icon URL of each object in its weather list."""
    text = lambda cond, key: convert.convert(field(cond, key), convert.text)[0]
    shown = lambda cond: F.struct(text(cond, "main").alias(CONDITION[0]), text(cond, "description").alias(CONDITION[1]),
                                  F.concat(F.lit(ICON_PREFIX), text(cond, "icon"), F.lit(".png")).alias(CONDITION[2]))
    objects = F.filter(as_array(field(doc, "weather")), lambda cond: kind(cond) == "object")
    return F.array_distinct(F.transform(objects, shown))


class WeatherTables:
    """The stored weather tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = StoredTables(spark, folder)

    def load(self, envelopes: DataFrame, days: list[str]) -> bool:
        """Add the envelopes captured on ``days`` (UTC dates, as text); False if all were loaded before.

        Days load in order: alone or several at once, the tables come out the same.  An observation that arrives
        again replaces the stored copy, conditions included.
        """
        load, days = self.store.begin_days(days)
        if not days:
            return False
        with staging(self.spark, "weather") as run:
            job = WeatherRun(self.spark, envelopes.where(F.to_date("captured_at").cast("string").isin(days)), run)
            self.store.add(load, "bad_envelopes", job.envelopes.where("reason IS NOT NULL").select(
                "fetch_id", "captured_at", "reason", "response"))
            docs = job.observation_docs.where(kind("city_data") == "object").join(
                job.good.select("fetch_id", "captured_at", "captured_by"), "fetch_id")
            typed = populate(docs, "city_data", (*CITY_FIELDS, EVENT_TIME, *MEASURES),
                             keep=[*VERSION, "captured_by", condition_list("city_data").alias("conditions")])
            good, bad = run.write_split(typed.withColumn("bad", F.size("failed_fields") > 0), "typed", "bad")
            self.store.add(load, "bad_observations", bad.select(*VERSION, "api_id", "ts", "failed_fields"))
            good = good.where("api_id IS NOT NULL AND ts IS NOT NULL")
            self._add_cities(good, load)
            changed = self.store.upsert(load, "observations", good.select(
                "api_id", "ts", *VERSION, "captured_by", *[f.name for f in MEASURES], "conditions"), ["api_id", "ts"], VERSION)
            self._link_conditions(changed, load)
            self.store.commit(load)
        return True

    def _add_cities(self, good: DataFrame, load) -> None:
        seen = good.select("api_id", F.to_date("captured_at").alias("first_day"))
        self.store.add(load, "cities", self.store.unseen(load, "cities", seen, ["api_id"], "city_id"))
        self.store.upsert(load, "city_rows", good.select("api_id", *VERSION, "city_name", "lat", "lon"), ["api_id"], VERSION)

    def _link_conditions(self, changed: DataFrame, load) -> None:
        """Number the conditions that are new, and link the changed observations to theirs."""
        links = changed.select("api_id", "ts", F.to_date("captured_at").alias("first_day"), F.inline("conditions"))
        self.store.add(load, "conditions", self.store.unseen(load, "conditions", links, list(CONDITION), "condition_id"))
        known = self.store.rows("conditions", load).select("condition_id", *[F.col(c).alias(f"_{c}") for c in CONDITION])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CONDITION]
        self.store.add(load, "bridge", links.join(broadcast_if_small(known), same).select("api_id", "ts", "condition_id"))

    def current(self) -> DataFrame:
        """Every observation with its city and measures, one row per condition or one without.

        A bridge row counts if the load that wrote it also wrote the observation's current copy.
        """
        state = self.store.state()
        observations = self.store.newest("observations", ["api_id", "ts"], state).drop("conditions")
        cities = self.store.rows("cities", state).select("api_id", "city_id").join(
            self.store.newest("city_rows", ["api_id"], state).select(
                "api_id", "city_name", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")), "api_id")
        conditions = self.store.rows("conditions", state).select("condition_id", *CONDITION)
        return (observations.join(self.store.rows("bridge", state), ["api_id", "ts", LOAD], "left")
                .join(broadcast_if_small(conditions), "condition_id", "left")
                .join(broadcast_if_small(cities), "api_id")
                .withColumnsRenamed({"api_id": "api_city_id", "ts": "forecast_timestamp"}).select(*ANALYSIS_COLUMNS))


# ---------------------------------------------------------------- queries ---

def refresh_weather_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all envelopes into new stored tables, the last days one by one, and serve the view ``current_weather``."""
    envelopes = read_table(spark, data_dir, "weather_envelopes")
    days = sorted(r[0] for r in envelopes.select(F.to_date("captured_at").cast("string")).distinct().collect())
    tables = WeatherTables(spark, Run(spark, "weather_tables").folder)
    for batch in (days[:-2], days[-2:-1], days[-1:]):
        if batch:
            tables.load(envelopes, batch)
    tables.current().createOrReplaceTempView("current_weather")
    return spark.table("current_weather")
